"""The wide results sheet: six fixed columns, then one for each subject found in the data.

Every cohort has its own subjects, so ``pivot`` would need either one job per cohort or the columns
of all cohorts at once. Instead, each row is joined to its sheet's subject list and its cells are built from that.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    min_by,
    pmod,
    repeat,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from scoreloom.functions.names import cohort_title, normalize_subject_code
from scoreloom.functions.numbers import clamp, format_decimal
from scoreloom.operators.joins import Measured
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import COHORT, SHEET_HEADERS, SUBJECT

# Column widths in characters: the padding added to the longest value, and the lower and upper bounds.
WIDTH_PADDING = 3
MIN_WIDTH = 8
MAX_WIDTH = 40


def with_subject_columns(cards: DataFrame, by: Sequence[str] = COHORT) -> DataFrame:
    """Join each scorecard to the ``sheet_headers`` of its sheet."""
    return sheet_headers(cards, by).join_to(cards, by)


def sheet_headers(cards: DataFrame, by: Sequence[str] = COHORT) -> Measured:
    """Return each sheet's ``subject_codes`` in ascending order and their ``column_numbers``.

    Map lookups in Spark are linear scans, so the numbers are hash-bucketed into an array of small maps.
    """
    codes = cards.select(
        *by, explode_outer("marks.subject_code").alias("code")
    ).distinct()
    bucket_count = sqrt(size("subject_codes")).cast("int") + 1

    def build_bucket_map(bucket: Column) -> Column:
        def build_entry(code: Column, index: Column) -> Column:
            return when(
                pmod(F.hash(code), bucket_count) == bucket, struct(code, index + 1)
            )

        return map_from_entries(array_compact(transform("subject_codes", build_entry)))

    headers = (
        codes.groupBy(*by)
        .agg(sort_array(collect_list("code")).alias("subject_codes"))
        .withColumn(
            "column_numbers",
            transform(sequence(lit(0), bucket_count - 1), build_bucket_map),
        )
    )
    return Measured.of(headers)


def column_number(code: Column) -> Column:
    """Look up a subject's 1-based position among the columns added by ``with_subject_columns``."""
    buckets = col("column_numbers")
    return buckets[pmod(F.hash(code), size(buckets))][code]


def fixed_cells() -> list[Column]:
    """Return a ranked scorecard's fixed columns as strings, with null for missing values."""
    return [
        col("rank").cast("string"),
        col("roll_no"),
        col("name"),
        col("result_status"),
        format_decimal(col("sgpa")),
        format_decimal(col("cgpa")),
    ]


def with_grade_cells(
    wide_df: DataFrame, separator: str, render: Callable[[Column], Column] = lambda c: c
) -> DataFrame:
    """Add ``grade_cells``: for each subject column, ``separator`` followed by the rendered grade, if any.

    Rows are sparse, as a student takes few of a cohort's subjects, so consecutive empty cells are written in one step.
    """
    positions = transform("marks.subject_code", column_number)
    offsets = col("_stops")

    def render_cell(grade: Column, index: Column) -> Column:
        return concat(
            repeat(lit(separator), offsets[index + 1] - offsets[index]), render(grade)
        )

    trailing = repeat(lit(separator), size("subject_codes") - element_at(offsets, -1))
    return (
        wide_df.withColumn("_stops", array_prepend(positions, 0))
        .withColumn(
            "grade_cells",
            concat(array_join(transform("marks.grade", render_cell), ""), trailing),
        )
        .drop("_stops")
    )


def _subject_number() -> Column:
    """Return a subject's position within its cohort. Each window partition has only one row per sheet column."""
    return (
        row_number()
        .over(Window.partitionBy(*COHORT).orderBy("subject_code"))
        .cast("long")
    )


def subject_columns(cards: DataFrame) -> DataFrame:
    """Return each cohort's subject columns numbered in sheet order, with the most common spelling of each code."""
    spelling_window = Window.partitionBy(
        *COHORT, normalize_subject_code("subject_code")
    )
    most_common_code = min_by("subject_code", struct(-col("students"), "subject_code"))
    return (
        explode_marks(cards, *COHORT)
        .groupBy(*SUBJECT)
        .agg(count("*").alias("students"))
        .withColumn("column_no", _subject_number())
        .select(
            *SUBJECT,
            "column_no",
            "students",
            count("*").over(spelling_window).alias("spellings"),
            most_common_code.over(spelling_window).alias("usual_code"),
        )
    )


def column_width(max_length: Column, min_width: Column | int = MIN_WIDTH) -> Column:
    """Compute the width of a column whose longest value has ``max_length`` characters."""
    return clamp(max_length + WIDTH_PADDING, min_width, MAX_WIDTH)


def column_widths(cards: DataFrame) -> DataFrame:
    """Compute the maximum value length and the width of every column in each cohort's results sheet.

    The title is in the first column and is longer than any rank, so ranks do not need to be computed.
    """

    def measure_cell(fixed_no: int | None, header: Column, text: Column) -> Column:
        position = lit(fixed_no).cast("int")
        return struct(
            position.alias("fixed_no"),
            header.alias("header"),
            length(text).alias("length"),
        )

    texts = [cohort_title(), *fixed_cells()[1:]]
    fixed = [
        measure_cell(index, lit(header), text)
        for index, (header, text) in enumerate(zip(SHEET_HEADERS, texts))
    ]
    subjects = transform(
        "marks", lambda mark: measure_cell(None, mark["subject_code"], mark["grade"])
    )
    sheet_window = Window.partitionBy(*COHORT).orderBy(
        asc_nulls_last("fixed_no"), "header"
    )
    return (
        cards.select(*COHORT, inline(concat(array(*fixed), subjects)))
        .groupBy(*COHORT, "fixed_no", "header")
        .agg(greatest(F.max("length"), length("header")).alias("max_length"))
        .select(
            *COHORT,
            row_number().over(sheet_window).cast("long").alias("column_no"),
            "header",
            "max_length",
            column_width(col("max_length")).alias("width"),
        )
    )
