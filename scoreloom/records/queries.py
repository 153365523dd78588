"""Queries over the queued records and saved sheets in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.records import quality
from scoreloom.records.scorecards import explode_marks, read_deduplicated_records
from scoreloom.schemas import KEY
from scoreloom.session import run_concurrently
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import Tables


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed records with their validation errors, and quarantine keyless records and orphan marks."""
    tables = Tables(spark, data_dir)
    output = Output.fresh(spark, "validation")
    records = tables.read("result_records")
    marks = tables.read("marks")
    run_concurrently(
        spark,
        lambda: output.quarantine(
            "records", quality.find_keyless_records(records), ["arrival_seq"]
        ),
        lambda: output.quarantine(
            "marks",
            quality.find_orphan_marks(marks, records),
            ["arrival_seq", "subject_code"],
        ),
    )
    return quality.validate_records(records, marks, tables.read("program_dim"))


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field and grade changes in later captures that first-wins deduplication discards."""
    tables = Tables(spark, data_dir)
    return quality.find_ignored_updates(
        tables.read("result_records"), tables.read("marks")
    )


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roll numbers with conflicting names and the display name to use for each."""
    return quality.find_name_conflicts(Tables(spark, data_dir).read("result_records"))


def double_counted_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results caused by inconsistent spellings of the roll number or program."""
    return quality.find_double_counted_results(
        read_deduplicated_records(spark, data_dir)
    )
