"""Streaming job entry points that replay a directory of input tables.

Each job processes all available input, writes to the session's ``output_folder`` and returns its final output.
"""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.results import subject_count
from scoreloom.schemas import KEY
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import Tables
from scoreloom.streaming import alerts, ingest, monitors, totals, watch
from scoreloom.streaming.inbox import replay


def _published_results(output: Output, *lineage_cols: str) -> DataFrame:
    results = output.reports().read("results")
    return results.select(
        *KEY,
        *lineage_cols,
        "rank",
        "name",
        "result_status",
        "sgpa",
        subject_count().alias("subjects")
    )


def stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the record queue, keeping the earliest record per key and refreshing reports after each micro-batch."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "stream-merge")
    ingest.merge_record_stream(
        replay(tables, "result_records"), tables, output
    ).awaitTermination()
    return _published_results(output, "arrival_seq", "run_id")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming pages into the record store, refreshing reports after each micro-batch."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "stream-pages")
    ingest.ingest_page_stream(
        replay(tables, "captured_pages"), tables.grade_points(), output
    ).awaitTermination()
    return _published_results(output, "capture_id", "outcome")


def stream_watch_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages and refresh the class workbooks; return each run's progress and pause signal."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "session")
    watch.watch_session(
        replay(tables, "captured_pages"), tables, output, reports=False
    ).awaitTermination()
    return watch.run_status(output)


def stream_subject_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate pass and fail totals per subject from the marks stream."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "stream-subjects")
    scale = tables.grade_points()
    totals.track_subject_totals(
        replay(tables, "marks"), scale, output
    ).awaitTermination()
    return totals.SubjectTotals(output, scale).figures().drop("alert")


def stream_cohort_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each cohort's summary and top three students from the record stream."""
    output = Output.fresh(spark, "stream-cohorts")
    totals.track_cohorts(
        replay(Tables(spark, data_dir), "result_records"), output
    ).awaitTermination()
    return totals.CohortDashboard(output).figures()


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per F grade as soon as both the record and the mark have arrived."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "stream-alerts")
    alerts.emit_backlog_alerts(
        replay(tables, "result_records"), replay(tables, "marks"), output
    ).awaitTermination()
    return alerts.backlog_alerts(output)


def stream_retry_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a roll number as skipped once all five fetch attempts have arrived without a definitive response."""
    output = Output.fresh(spark, "stream-retries")
    alerts.report_exhausted_keys(
        replay(Tables(spark, data_dir), "captured_pages"), output
    ).awaitTermination()
    return alerts.exhausted_keys(output)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's progress from its queued records and skip log."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "stream-progress")
    monitors.track_run_progress(
        replay(tables, "result_records"), replay(tables, "skips"), output
    ).awaitTermination()
    return monitors.run_progress(output, tables.read("key_ranges"))


def stream_blocked_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the blocked page rate and pause signal for each 15-minute window."""
    output = Output.fresh(spark, "stream-blocks")
    monitors.track_blocked_rate(
        replay(Tables(spark, data_dir), "captured_pages"), output
    ).awaitTermination()
    return monitors.blocked_rate(output)
