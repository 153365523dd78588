"""Helpers for running micro-batch queries and detecting keys first seen in a batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, equal_null, when
from pyspark.sql.streaming import StreamingQuery

from scoreloom.sinks.output import Output


def start(
    stream: DataFrame,
    name: str,
    output: Output,
    handler: Callable[[DataFrame, int], None],
    poll: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from any checkpoint in ``output``.

    Without ``poll`` the query processes all available input and then stops. With a trigger interval such as
    ``"500 milliseconds"`` it keeps polling for new input. A batch may be replayed after a failure.
    """
    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", output.path(f"checkpoints/{name}"))
        .foreachBatch(handler)
        .trigger(**trigger)
        .start()
    )


def aggregate_with_state(
    stream: DataFrame, key: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Maintain ``aggregates`` per key in Spark's state store; each batch emits the keys it updated.

    Aggregates may reference ``batch_time``, which is constant within a batch and stable across replays.
    It is included in the result so that ``is_new`` can detect keys first seen in this batch. Unlike
    ``dropDuplicates``, this partially aggregates duplicates before the shuffle. There is no watermark
    because rows can arrive months late and must still be counted.
    """
    timestamped = stream.withColumn("batch_time", current_timestamp())
    return timestamped.groupBy(*key).agg(
        F.max("batch_time").alias("batch_time"), *aggregates
    )


def first_seen(condition: Column | None = None) -> Column:
    """Return a key's earliest batch time among rows matching ``condition``, for use in ``aggregate_with_state``."""
    return F.min(
        "batch_time" if condition is None else when(condition, col("batch_time"))
    )


def is_new(first_seen_at: Column | str) -> Column:
    """Return whether a ``first_seen`` timestamp equals the current batch time."""
    return equal_null(first_seen_at, "batch_time")
