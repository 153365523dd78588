"""Joins that pick a strategy from runtime statistics: broadcast for small tables, salting for hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from scoreloom.session import checkpoint_with_metrics, task_count

MAX_SUMMARY_BYTES = 32 * 1024 * 1024
MAX_BROADCAST_KEYS = 1_000_000

# A key is hot if it has at least this many rows, estimated from a sample. Keys outside
# the top 1,000 each hold at most 0.1% of the rows and are joined without salting.
HOT_KEY_ROWS = 20_000
HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class Measured:
    """A DataFrame checkpointed to shared storage, with its row count and byte size as measured on the executors."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Measured":
        """Checkpoint and measure ``df`` in a single pass."""
        row_bytes = sum(map(_field_bytes, df.schema), lit(16).cast("long"))
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, count=F.count("*"), size=zeroifnull(F.sum(row_bytes))
        )
        return cls(checkpointed_df, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size <= MAX_SUMMARY_BYTES

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, otherwise with a sort-merge join hint."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def join_to(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to this table, which must have unique keys. Uses a broadcast join if small, else a salted join."""
        return (
            df.join(self.hinted, list(join_keys), how)
            if self.is_small
            else join_salted(df, self.rows, join_keys, how)
        )


def _field_bytes(field: StructField) -> Column | int:
    value = col(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    return (
        8
        if isinstance(field.dataType, AtomicType)
        else 8 + zeroifnull(octet_length(to_json(value)))
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a typically small aggregate with one row per key, by broadcast if it fits, else by ``join_salted``.

    Spark estimates an aggregate's size from its input, so it would shuffle ``df`` on the skewed join keys
    before discovering that the aggregate could have been broadcast.
    """
    return Measured.of(summary_df).join_to(df, join_keys, how)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df`` (one row per key), salting the hot keys of ``df`` to spread them across tasks.

    Spark's skew join optimisation does not apply when one side of a join is an aggregate. ``df`` is
    read twice, so it should be cheap to compute. Sampling affects only partitioning, never the result.
    """
    key_hash = xxhash64(*join_keys)
    keys_df = df.select(*join_keys)
    sample_counts = (
        keys_df.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .count()
    )
    hot_key_counts = sample_counts.filter(
        col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ).orderBy(desc("count"))
    hot_key_hashes = [row.fingerprint for row in hot_key_counts.take(MAX_HOT_KEYS)]
    if not hot_key_hashes:
        return df.join(lookup_df, list(join_keys), how)

    num_salts = when(
        key_hash.isin(hot_key_hashes), task_count(df.sparkSession)
    ).otherwise(1)
    # Salt by partition ID: unlike a random salt it is stable on task retry, and unlike a hash it spreads duplicates.
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def can_broadcast_keys(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast threshold."""
    return key_count <= MAX_BROADCAST_KEYS


def with_join_hint(keys_df: DataFrame, key_count: int) -> DataFrame:
    """Add a broadcast hint if ``key_count`` is within the threshold, otherwise a sort-merge join hint."""
    return (
        broadcast(keys_df) if can_broadcast_keys(key_count) else keys_df.hint("merge")
    )
