"""Build scorecards from queued records and their marks.

A *scorecard* is one student's result for one semester: the key, the cleaned ``name``, ``result_status``,
``sgpa`` and ``cgpa``, and ``marks``, an array of graded subjects sorted by subject code.
Reports and analyses read these denormalised rows, so per-student calculations need no further joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scoreloom.functions.numbers import parse_double
from scoreloom.functions.results import clean_grade
from scoreloom.functions.text import is_non_empty, strip_to_null
from scoreloom.operators.dedup import first_per_key
from scoreloom.schemas import KEY, MARKS_TYPE
from scoreloom.sources.tables import Tables


def empty_marks() -> Column:
    """Return an empty ``marks`` array for a scorecard with no subjects."""
    return array().cast(MARKS_TYPE)


def parse_result_fields(records: DataFrame) -> DataFrame:
    """Trim the name and result status, and parse SGPA and CGPA as doubles. Blank or unparseable values become null."""
    return records.withColumns(
        {
            "name": strip_to_null("name"),
            "result_status": strip_to_null("result_status"),
            "sgpa": parse_double("sgpa"),
            "cgpa": parse_double("cgpa"),
        }
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Parse records and keep the first to arrive for each key. Records without a roll number are dropped."""
    return first_per_key(
        parse_result_fields(records.filter(is_non_empty("roll_no"))), KEY, "arrival_seq"
    )


def collect_marks() -> Column:
    """Aggregate a record's ``subject_code`` and cleaned ``grade`` rows into a sorted ``marks`` array.

    Partial aggregation removes duplicates before the shuffle, so the array is bounded by the rows of one result page.
    """
    return sort_array(
        collect_set(when(col("grade").isNotNull(), struct("subject_code", "grade")))
    )


def with_marks(
    records: DataFrame, marks: DataFrame, only_grades: Sequence[str] | None = None
) -> DataFrame:
    """Join marks to records on ``arrival_seq``, trimming and upper-casing grades and dropping blank ones.

    If ``only_grades`` is given, all other grades are filtered out before the shuffle.
    """
    cleaned_marks = marks.select(
        "arrival_seq", "subject_code", clean_grade().alias("grade")
    )
    if only_grades is not None:
        cleaned_marks = cleaned_marks.filter(col("grade").isin(*only_grades))
    # Force a sort-merge join: marks compress so well that Spark's file-size estimate would broadcast hundreds of MB.
    record_marks = (
        cleaned_marks.groupBy("arrival_seq")
        .agg(collect_marks().alias("marks"))
        .hint("merge")
    )
    return records.join(record_marks, "arrival_seq", "left").withColumn(
        "marks", coalesce("marks", empty_marks())
    )


def get_arrival_range(records: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``arrival_seq``, or (0, 0) if there are no records.

    Marks are written in arrival order, so filtering on this range lets the scan skip most files.
    """
    return tuple(
        records.agg(
            zeroifnull(F.min("arrival_seq")), zeroifnull(F.max("arrival_seq"))
        ).first()
    )


def explode_marks(scorecards: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode scorecards into one row per mark, with ``columns`` followed by ``subject_code`` and ``grade``."""
    # Use inline_outer: with inline, Spark infers an empty-array filter that evaluates derived marks a second time.
    return scorecards.select(*columns, inline_outer("marks")).filter(
        col("subject_code").isNotNull()
    )


def read_deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the result records in an input directory."""
    return deduplicate_records(Tables(spark, data_dir).read("result_records"))


def read_scorecards(
    spark: SparkSession, data_dir: str, only_grades: Sequence[str] | None = None
) -> DataFrame:
    """Read the deduplicated records from an input directory and join their marks."""
    return with_marks(
        read_deduplicated_records(spark, data_dir),
        Tables(spark, data_dir).read("marks"),
        only_grades,
    )
