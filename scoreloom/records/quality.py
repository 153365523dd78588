"""Data quality checks for queued records, including conflicts hidden by first-wins deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    levenshtein,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    min_by,
    sort_array,
    struct,
    upper,
    when,
)

from scoreloom.functions.numbers import parse_double
from scoreloom.functions.results import GRADES, clean_grade, is_stub
from scoreloom.functions.text import (
    is_non_empty,
    collapse_whitespace,
    strip_whitespace,
    strip_to_null,
    strip_upper_to_null,
)
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.records.scorecards import parse_result_fields, with_marks
from scoreloom.schemas import KEY, RESULT_FIELDS
from scoreloom.session import checkpoint


def validate_records(
    records: DataFrame, marks: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return parsed records with ``problems``, a comma-separated list of error codes (empty if valid)."""

    def is_unparseable(col_name: str) -> Column:
        return strip_to_null(col_name).isNotNull() & parse_double(col_name).isNull()

    is_known_grade = coalesce(clean_grade().isin(*GRADES), lit(False))
    mark_checks = marks.groupBy("arrival_seq").agg(
        bool_and(is_known_grade).alias("grades_known")
    )
    flags = {
        "no_key": ~is_non_empty("roll_no"),
        "bad_sgpa": is_unparseable("sgpa"),
        "bad_cgpa": is_unparseable("cgpa"),
    }
    flagged_records = (
        parse_result_fields(records.withColumns(flags))
        .join(
            programs.select("program", lit(True).alias("program_known")),
            "program",
            "left",
        )
        .select("arrival_seq", *RESULT_FIELDS, *flags, "program_known")
        .distinct()
        .join(mark_checks, "arrival_seq", "left")
    )
    error_conditions = {
        "NO_KEY": col("no_key"),
        "UNKNOWN_PROGRAM": col("program_known").isNull(),
        "BAD_SGPA": col("bad_sgpa"),
        "BAD_CGPA": col("bad_cgpa"),
        "NO_NAME": col("name").isNull() & ~is_stub(),
        "NO_MARKS": col("grades_known").isNull() & ~is_stub(),
        "BAD_GRADE": ~col("grades_known"),
    }
    error_codes = concat_ws(
        ",", *[when(condition, code) for code, condition in error_conditions.items()]
    )
    return flagged_records.select(
        "arrival_seq", *RESULT_FIELDS, error_codes.alias("problems")
    )


def find_keyless_records(records: DataFrame) -> DataFrame:
    """Return queued records that have no roll number."""
    return records.filter(~is_non_empty("roll_no")).withColumn("reason", lit("NO_KEY"))


def find_orphan_marks(marks: DataFrame, records: DataFrame) -> DataFrame:
    """Return marks with no matching queued record. Missing records are rare, so the marks need no shuffle."""
    record_seqs = records.select("arrival_seq").distinct()
    orphan_seqs = (
        marks.select("arrival_seq")
        .distinct()
        .join(record_seqs, "arrival_seq", "left_anti")
    )
    return join_summary(marks, orphan_seqs, ["arrival_seq"]).withColumn(
        "reason", lit("NO_RECORD")
    )


def find_ignored_updates(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Return each field and grade that differs between a key's first and later captures, compared as normalised text.

    Most keys are captured only once and are filtered out before the join with marks.
    Salted joins distribute the comparisons for skewed keys across all tasks.
    """
    keyed_records = records.filter(is_non_empty("roll_no"))
    duplicate_keys = (
        keyed_records.groupBy(*KEY)
        .agg(
            F.min("arrival_seq").alias("kept_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
        .filter(col("kept_seq") < col("last_seq"))
        .drop("last_seq")
    )
    cleaned = join_salted(
        keyed_records.select("arrival_seq", *KEY, *RESULT_FIELDS), duplicate_keys, KEY
    ).withColumns({field: strip_upper_to_null(field) for field in RESULT_FIELDS})
    captures = checkpoint(with_marks(cleaned.dropDuplicates(["arrival_seq"]), marks))
    is_first = col("arrival_seq") == col("kept_seq")
    first_captures = captures.filter(is_first).select(
        "kept_seq", struct(*RESULT_FIELDS, "marks").alias("kept")
    )

    def build_pair(
        field: str, code: Column, first_value: Column, later_value: Column
    ) -> Column:
        return struct(
            lit(field).alias("field"),
            code.alias("subject_code"),
            first_value.alias("kept_value"),
            later_value.alias("later_value"),
        )

    fields = array(
        *[
            build_pair(field, lit(""), col(f"kept.{field}"), col(field))
            for field in RESULT_FIELDS
        ]
    )
    grades = map_zip_with(
        map_from_entries("kept.marks"),
        map_from_entries("marks"),
        lambda code, first_grade, later_grade: build_pair(
            "grade", code, first_grade, later_grade
        ),
    )
    return (
        join_salted(captures.filter(~is_first), first_captures, ["kept_seq"])
        .select(
            "arrival_seq", *KEY, "kept_seq", inline(concat(fields, map_values(grades)))
        )
        .filter(~col("kept_value").eqNullSafe(col("later_value")))
        .select(
            "arrival_seq",
            "field",
            "subject_code",
            *KEY,
            "kept_seq",
            "kept_value",
            "later_value",
        )
    )


def find_name_conflicts(records: DataFrame) -> DataFrame:
    """Return roll numbers with multiple names, their most common name and the maximum edit distance from it."""
    variants = checkpoint(
        records.filter(is_non_empty("roll_no"))
        .select(
            "arrival_seq",
            "roll_no",
            collapse_whitespace(strip_upper_to_null("name")).alias("name"),
        )
        .filter(col("name").isNotNull())
        .groupBy("roll_no", "name")
        .agg(count_distinct("arrival_seq").alias("records"))
    )
    conflicts = (
        variants.groupBy("roll_no")
        .agg(
            count("*").alias("variants"),
            min_by("name", struct(-col("records"), "name")).alias("usual_name"),
        )
        .filter(col("variants") > 1)
    )
    return (
        join_salted(variants, conflicts, ["roll_no"])
        .groupBy("roll_no", "variants", "usual_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.max(levenshtein("usual_name", "name")).alias("max_distance"),
        )
        .select("roll_no", "record_count", "variants", "usual_name", "max_distance")
    )


def find_double_counted_results(deduplicated_records: DataFrame) -> DataFrame:
    """Find duplicates within a semester that remain because the roll number or program is spelled differently."""

    def concat_distinct(col_name: str) -> Column:
        return array_join(sort_array(collect_set(col_name)), ", ")

    return (
        deduplicated_records.filter(~is_stub())
        .groupBy(upper(strip_whitespace("roll_no")).alias("roll_key"), "semester")
        .agg(
            count("*").alias("copies"),
            concat_distinct("program").alias("programs"),
            concat_distinct("roll_no").alias("spellings"),
            F.min("arrival_seq").alias("first_seq"),
            (~F.min("sgpa").eqNullSafe(F.max("sgpa"))).alias("sgpa_differs"),
        )
        .filter(col("copies") > 1)
    )
