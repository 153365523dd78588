"""End-to-end live session: ingests pages and updates workbooks, run progress and the pause signal.

Page metadata is logged to a table range-partitioned by run ID. After each micro-batch, the status is recomputed
only for the runs that the batch may have affected. No step increments a running total, so replaying a batch
after a restart is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.names import cohort_folder
from scoreloom.operators.joins import Measured, join_salted, join_summary
from scoreloom.pages.outcomes import MAX_ATTEMPTS, is_within_attempt_limit, is_answer
from scoreloom.plans.export import refresh_workbooks
from scoreloom.runs.ranges import validate_requests, requested_keys
from scoreloom.schemas import KEY, RUN_KEY
from scoreloom.session import checkpoint_with_metrics, run_concurrently
from scoreloom.sinks.keyed_table import RangePartitionedTable
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import Tables
from scoreloom.streaming.batches import start
from scoreloom.streaming.ingest import read_page_batch, store_page_batch

COUNTS = ["requested", "answered", "exhausted", "remaining", "stored", "blocked_pages"]
STATUS = [*COUNTS, "paused", "paused_since"]


def watch_session(
    pages: DataFrame,
    inputs: Tables,
    output: Output,
    poll_interval: str | None = None,
    reports: bool = True,
) -> StreamingQuery:
    """Ingest pages, refreshing ``run_status``, the workbooks and optionally the ``reports`` after each micro-batch.

    ``key_ranges`` is reloaded for each micro-batch, so runs can be added while the query is running.
    """
    scale = inputs.grade_points()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_pages = read_page_batch(batch)
        _update_page_log(parsed_pages, output)
        store_page_batch(parsed_pages, batch_id, output)
        run_concurrently(
            output.spark,
            lambda: _publish_status(
                parsed_pages.select("run_id"), inputs.optional("key_ranges"), output
            ),
            lambda: refresh_workbooks(output, scale),
            lambda: reports and output.reports().refresh(output.store(), scale),
        )

    return start(pages, "session", output, process_batch, poll_interval)


def run_status(output: Output) -> DataFrame:
    """Return the latest status of each run with at least one page. A fetcher should wait while its run is ``paused``.

    Each ``requested`` key is ``answered``, ``exhausted`` (five attempts without a definitive response) or
    ``remaining``. ``stored`` counts the records that came from the run. A run is paused if its latest page is
    blocked; ``paused_since`` is the capture time of the first page in that trailing sequence of blocked pages.
    """
    return _status_table(output).read().drop("version")


def _status_table(output: Output) -> RangePartitionedTable:
    bigint_fields = ", ".join(f"{name} bigint" for name in ["run_id", *COUNTS])
    schema = f"{bigint_fields}, paused boolean, paused_since timestamp"
    return RangePartitionedTable(
        output.spark, output.path("run_status"), schema, ["run_id"]
    )


def _page_log_table(output: Output) -> RangePartitionedTable:
    schema = (
        "run_id bigint, capture_id bigint, program string, semester int, roll_no string, attempt int, "
        "captured_at timestamp, answer boolean, blocked boolean, rival_run bigint"
    )
    return RangePartitionedTable(
        output.spark, output.path("page_notes"), schema, ["run_id", "capture_id"]
    )


def _update_page_log(parsed_pages: DataFrame, output: Output) -> None:
    """Log each page with the run whose record it may replace. Call before the store overwrites that run ID."""
    log_cols = (
        "capture_id",
        *RUN_KEY,
        "attempt",
        "captured_at",
        col("keyword").isNotNull().alias("blocked"),
    )
    cohorts = parsed_pages.agg(collect_set(cohort_folder())).first()[0]
    page_records = output.store().read(set(cohorts)).filter(col("origin") == "page")
    existing = page_records.select(
        *KEY, col("run_id").alias("rival_run"), col("capture_id").alias("rival_capture")
    )
    log_entries = join_salted(
        parsed_pages.select(*log_cols, is_answer().alias("answer")),
        existing,
        KEY,
        "left",
    )
    replaces_existing = col("answer") & (col("capture_id") < col("rival_capture"))
    _page_log_table(output).merge(
        log_entries.withColumn("rival_run", when(replaces_existing, col("rival_run")))
    )


def _read_page_log(runs: DataFrame, output: Output) -> tuple[Measured, DataFrame]:
    """Return the distinct non-null run IDs and all page log entries for those runs."""
    distinct_runs = Measured.of(runs.dropna().distinct())
    log_table = _page_log_table(output)
    partitions = distinct_runs.rows.agg(
        collect_set(log_table.range_of("run_id"))
    ).first()[0]
    return distinct_runs, distinct_runs.join_to(
        log_table.read(set(partitions)), ["run_id"]
    )


def _publish_status(
    batch_runs: DataFrame, key_ranges: DataFrame, output: Output
) -> None:
    _, batch_runs_log = _read_page_log(batch_runs, output)
    affected_runs, page_log = _read_page_log(
        batch_runs.union(batch_runs_log.select("rival_run")), output
    )
    page_log, metrics = checkpoint_with_metrics(
        page_log, cohorts=collect_set(cohort_folder())
    )
    requests = affected_runs.join_to(key_ranges, ["run_id"])

    records = (
        output.store().read(set(metrics["cohorts"])).filter(col("origin") == "page")
    )
    status = (
        _compute_pause_status(page_log)
        .join(
            validate_requests(requests)
            .groupBy("run_id")
            .agg(F.sum("key_count").alias("requested")),
            "run_id",
            "left",
        )
        .join(_compute_progress(page_log, requests), "run_id", "left")
        .join(
            records.groupBy("run_id").agg(count("*").alias("stored")), "run_id", "left"
        )
        .fillna(0)
        .withColumn("remaining", col("requested") - col("answered") - col("exhausted"))
    )
    has_changed = struct(*STATUS) != struct(*[f"held.{name}" for name in STATUS])
    _status_table(output).merge(status, replace_when=has_changed)


def _compute_progress(page_log: DataFrame, requests: DataFrame) -> DataFrame:
    attempt_mask = bit_or(
        when(is_within_attempt_limit(), call_function("shiftleft", lit(1), "attempt"))
    )
    keys = page_log.groupBy(*RUN_KEY).agg(
        bool_or("answer").alias("answer"), bit_count(attempt_mask).alias("tries")
    )
    is_exhausted = ~col("answer") & (col("tries") == MAX_ATTEMPTS)
    requested = keys.join(requested_keys(requests), RUN_KEY, "left_semi")
    return requested.groupBy("run_id").agg(
        count_if("answer").alias("answered"), count_if(is_exhausted).alias("exhausted")
    )


def _compute_pause_status(page_log: DataFrame) -> DataFrame:
    capture_order = struct("captured_at", "capture_id")
    last_unblocked = page_log.groupBy("run_id").agg(
        F.max(when(~col("blocked"), capture_order)).alias("last_clean")
    )
    is_trailing_blocked = col("last_clean").isNull() | (
        capture_order > col("last_clean")
    )
    paused_since = F.min(when(is_trailing_blocked, col("captured_at")))
    pause_cols = paused_since.isNotNull().alias("paused"), paused_since.alias(
        "paused_since"
    )
    pages_by_run = join_summary(page_log, last_unblocked, ["run_id"]).groupBy("run_id")
    return pages_by_run.agg(count_if("blocked").alias("blocked_pages"), *pause_cols)
