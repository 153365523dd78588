"""Queries about the runs in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from scoreloom.runs import accounting, debug_log
from scoreloom.runs.ranges import (
    ACCEPTED,
    validate_requests,
    merge_requested_ranges,
    requested_keys,
    with_result_form,
)
from scoreloom.schemas import COHORT, KEY
from scoreloom.session import output_folder
from scoreloom.sources.tables import Tables


def key_range_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's key range into one row per roll number."""
    return requested_keys(Tables(spark, data_dir).read("key_ranges")).select(
        "run_id", "idx", *KEY
    )


def run_parameter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults, validate each run's parameters and write the requests partitioned by accepted/rejected status."""
    validated = validate_requests(Tables(spark, data_dir).read("key_ranges"))
    status = when(col("verdict") == ACCEPTED, "accepted").otherwise("rejected")
    validated.withColumn("status", status).write.partitionBy("status").parquet(
        output_folder(spark, "requests")
    )
    return validated.select(
        "run_id", *COHORT, "threads", "verdict", "key_count", "prefix_differs"
    )


def program_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the result form endpoint and label of each run's program, falling back to the default program."""
    tables = Tables(spark, data_dir)
    runs = with_result_form(tables.read("key_ranges"), tables.read("program_dim"))
    return runs.select("run_id", "program", "known", "endpoint", "label")


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged ranges of requested roll numbers, with distinct and total key counts to show overlap."""
    return merge_requested_ranges(Tables(spark, data_dir).read("key_ranges"))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disposition of every roll number that a run requested."""
    tables = Tables(spark, data_dir)
    records, skips, pages = map(
        tables.read, ["result_records", "skips", "captured_pages"]
    )
    reconciled = accounting.reconcile(
        requested_keys(tables.read("key_ranges")), records, skips, pages
    )
    return reconciled.select("run_id", "idx", *KEY, "disposition", "reason")


def run_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's time per key and the estimated time for its unprocessed roll numbers."""
    tables = Tables(spark, data_dir)
    records, skips, pages = map(
        tables.read, ["result_records", "skips", "captured_pages"]
    )
    return accounting.compute_run_pace(
        requested_keys(tables.read("key_ranges")), records, skips, pages
    )


def run_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roll numbers each run requested, captured and skipped, with skips split by reason."""
    tables = Tables(spark, data_dir)
    return accounting.count_outcomes(
        tables.read("key_ranges"), tables.read("result_records"), tables.read("skips")
    )


def chronic_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roll numbers skipped by multiple runs and never queued, for manual follow-up."""
    tables = Tables(spark, data_dir)
    return accounting.find_chronic_skips(
        tables.read("skips"), tables.read("key_ranges"), tables.read("result_records")
    )


def debug_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the debug log lines and parse each into a typed event."""
    return debug_log.log_events(Tables(spark, data_dir).read("debug_lines").distinct())


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's workload and time per captured roll number."""
    return debug_log.compute_worker_throughput(
        Tables(spark, data_dir).read("debug_lines")
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by signature and count the affected runs and roll numbers."""
    return debug_log.group_errors_by_signature(
        Tables(spark, data_dir).read("debug_lines")
    )


def silent_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roll numbers that a worker started but that are missing from both the queue and the skip log."""
    tables = Tables(spark, data_dir)
    return debug_log.find_silent_losses(
        tables.read("debug_lines"), tables.read("result_records"), tables.read("skips")
    )
