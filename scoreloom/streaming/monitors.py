"""Streaming operational metrics: run progress and the rate of pages blocked by the portal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_if,
    date_format,
    greatest,
    lit,
    try_divide,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.text import is_non_empty
from scoreloom.pages.outcomes import is_blocked
from scoreloom.runs.ranges import validate_requests
from scoreloom.sinks.keyed_table import KeyedTable, RangePartitionedTable
from scoreloom.sinks.output import Output
from scoreloom.streaming.batches import first_seen, is_new, start, aggregate_with_state

PERIOD = "15 minutes"


def _increment_counts(
    table: KeyedTable, deltas: DataFrame, batch_id: int, **other_updates: Column
) -> None:
    """Add a batch's deltas to the stored counts per key, exactly once per ``batch_id``."""
    totals = {
        name: col(name) + col(f"held.{name}")
        for name in deltas.columns
        if name not in table.key
    }
    table.append(
        table.changes(deltas, lit(True), {**totals, **other_updates}), batch_id
    )


def _progress_table(output: Output) -> KeyedTable:
    schema = "run_id bigint, done bigint, queued bigint, last_seen timestamp"
    return RangePartitionedTable(
        output.spark, output.path("run_progress"), schema, ["run_id"]
    )


def track_run_progress(
    records: DataFrame, skips: DataFrame, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Count the distinct roll numbers that each run has queued or skipped across both streams."""

    def select_events(stream: DataFrame, time_col: str, queued: bool) -> DataFrame:
        valid_df = stream.filter(is_non_empty("roll_no"))
        return valid_df.select(
            "run_id",
            "roll_no",
            col(time_col).alias("seen_at"),
            lit(queued).alias("queued"),
        )

    roll_state = aggregate_with_state(
        select_events(records, "captured_at", True).union(
            select_events(skips, "logged_at", False)
        ),
        ["run_id", "roll_no"],
        first_seen().alias("first_done"),
        first_seen(col("queued")).alias("first_queued"),
        F.max("seen_at").alias("seen_at"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy("run_id").agg(
            count_if(is_new("first_done")).alias("done"),
            count_if(is_new("first_queued")).alias("queued"),
            F.max("seen_at").alias("last_seen"),
        )
        _increment_counts(
            _progress_table(output),
            deltas,
            batch_id,
            last_seen=greatest("last_seen", "held.last_seen"),
        )

    return start(roll_state, "run_progress", output, process_batch, poll)


def run_progress(output: Output, key_ranges: DataFrame) -> DataFrame:
    """Return each run's progress against its requested key count, as of the latest batch."""
    requested = validate_requests(key_ranges).select("run_id", "key_count")
    return (
        _progress_table(output)
        .read()
        .join(requested, "run_id", "left")
        .select(
            "run_id",
            zeroifnull("key_count").alias("requested"),
            "done",
            "queued",
            try_divide(col("done") * 100, "key_count").alias("done_pct"),
            "last_seen",
        )
    )


def _period_table(output: Output) -> KeyedTable:
    schema = "period_start timestamp, program string, page_count bigint, blocked bigint"
    month = date_format(convert_timezone(None, lit("UTC"), "period_start"), "yyyy-MM")
    return KeyedTable(
        output.spark,
        output.path("blocked_rate"),
        schema,
        ["period_start", "program"],
        part=month,
    )


def track_blocked_rate(
    pages: DataFrame, output: Output, poll: str | None = None
) -> StreamingQuery:
    """Count distinct pages, both total and blocked, per program and 15-minute window of capture time."""
    flagged_pages = pages.select(
        "capture_id", "program", "captured_at", is_blocked().alias("blocked")
    )
    captures = aggregate_with_state(
        flagged_pages, flagged_pages.columns, first_seen().alias("first_seen")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = (
            batch.filter(is_new("first_seen"))
            .groupBy(
                window("captured_at", PERIOD)["start"].alias("period_start"), "program"
            )
            .agg(count("*").alias("page_count"), count_if("blocked").alias("blocked"))
        )
        _increment_counts(_period_table(output), deltas, batch_id)

    return start(captures, "blocked_rate", output, process_batch, poll)


def blocked_rate(output: Output) -> DataFrame:
    """Return each window's current blocked rate. Any blocked page sets ``pause``, meaning fetching should stop."""
    blocked = col("blocked")
    periods = _period_table(output).read().drop("version")
    return periods.withColumns(
        {"blocked_rate": blocked / col("page_count"), "pause": blocked > 0}
    )
