"""Streaming alerts, emitted as soon as all required events have arrived, however late they are."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    first,
    forall,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.results import FAIL_GRADES, clean_grade
from scoreloom.functions.text import is_non_empty, strip_to_null
from scoreloom.pages.outcomes import (
    FAILED,
    MAX_ATTEMPTS,
    RETRY,
    SKIP_REASONS,
    is_within_attempt_limit,
    classify_pages,
    is_blocked,
)
from scoreloom.schemas import KEY, RUN_KEY
from scoreloom.sinks.keyed_table import RangePartitionedTable
from scoreloom.sinks.output import Output
from scoreloom.streaming.batches import start


def _alert_table(output: Output) -> RangePartitionedTable:
    schema = (
        "arrival_seq bigint, subject_code string, program string, semester int, roll_no string, "
        "name string, captured_at timestamp"
    )
    return RangePartitionedTable(
        output.spark,
        output.path("backlog_alerts"),
        schema,
        ["arrival_seq", "subject_code"],
    )


def emit_backlog_alerts(
    records: DataFrame, marks: DataFrame, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Append one alert per failing grade once both the mark and its record have arrived.

    The two streams are unioned and aggregated into one state entry per record. This replaces a
    stream-stream join and deduplication of both inputs with a single shuffle.
    """
    students = records.filter(is_non_empty("roll_no")).select(
        "arrival_seq",
        struct(*KEY, strip_to_null("name").alias("name"), "captured_at").alias(
            "record"
        ),
    )
    failing_marks = marks.filter(clean_grade().isin(*FAIL_GRADES)).select(
        "arrival_seq", "subject_code"
    )
    record_state = (
        students.unionByName(failing_marks, allowMissingColumns=True)
        .groupBy("arrival_seq")
        .agg(
            first("record", ignorenulls=True).alias("record"),
            collect_set("subject_code").alias("failed"),
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        alerts = batch.filter(col("record").isNotNull()).withColumn(
            "subject_code", explode("failed")
        )
        _alert_table(output).merge(
            alerts.select("arrival_seq", "subject_code", "record.*")
        )

    return start(record_state, "backlog_alerts", output, process_batch, poll)


def backlog_alerts(output: Output) -> DataFrame:
    """Read all backlog alerts emitted so far."""
    return _alert_table(output).read().drop("version")


def _exhaustion_table(output: Output) -> RangePartitionedTable:
    schema = (
        "run_id bigint, program string, semester int, roll_no string, "
        "first_at timestamp, last_at timestamp, blocked_attempts bigint, reason string"
    )
    return RangePartitionedTable(
        output.spark, output.path("exhausted_keys"), schema, RUN_KEY
    )


def report_exhausted_keys(
    pages: DataFrame, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Append a run's key to the skip table once all five attempts have arrived and none returned an answer.

    Each attempt is deduplicated to the page with the lowest ``capture_id``. If that page arrives after
    the key was reported, the entry is updated, or retracted by setting its reason to null.
    """
    page = struct(
        "capture_id", (col("outcome") == RETRY).alias("retry"), "blocked", "captured_at"
    )
    first_pages = [
        F.min(when(col("attempt") == attempt, page))
        for attempt in range(1, MAX_ATTEMPTS + 1)
    ]
    attempts = (
        classify_pages(
            pages.filter(
                is_non_empty("roll_no") & is_within_attempt_limit()
            ).withColumn("blocked", is_blocked())
        )
        .groupBy(*RUN_KEY)
        .agg(array(*first_pages).alias("tries"))
    )

    def count_attempts(flag: str) -> Column:
        return size(F.filter("tries", lambda attempt: attempt[flag]))

    def process_batch(batch: DataFrame, _: int) -> None:
        summary_columns = {
            "first_at": array_min("tries.captured_at"),
            "last_at": array_max("tries.captured_at"),
            "blocked_attempts": count_attempts("blocked").cast("long"),
            "reason": when(
                count_attempts("retry") == MAX_ATTEMPTS, SKIP_REASONS[FAILED]
            ),
        }
        complete = batch.filter(
            forall("tries", lambda attempt: attempt.isNotNull())
        ).withColumns(summary_columns)
        has_changed = struct(*summary_columns) != struct(
            *[f"held.{name}" for name in summary_columns]
        )
        table = _exhaustion_table(output)
        changes = table.changes(complete.drop("tries"), replace_when=has_changed)
        table.append(
            changes.filter(col("reason").isNotNull() | col("replaced").isNotNull())
        )

    return start(attempts, "exhausted_keys", output, process_batch, poll)


def exhausted_keys(output: Output) -> DataFrame:
    """Read the keys reported as having exhausted their retries, excluding retracted entries."""
    return (
        _exhaustion_table(output)
        .read()
        .filter(col("reason").isNotNull())
        .drop("version")
    )
