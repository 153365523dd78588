"""CSV writer for wide result sheets: a title, a header, then the students in rank order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    replace,
    transform,
    when,
)

from scoreloom.files import SMALL_FILE_OPTIONS
from scoreloom.functions.names import cohort_folder, cohort_title
from scoreloom.reports.wide import fixed_cells, with_grade_cells
from scoreloom.schemas import SHEET_HEADERS

# Each file is written and read by a single task, so this limits the work per task.
STUDENTS_PER_SHEET = 20_000


def _escape_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def write_sheet_files(
    scorecards: DataFrame, folder: str, students_per_sheet: int = STUDENTS_PER_SHEET
) -> None:
    """Write ranked scorecards with ``subject_codes`` to a new ``folder``, covering all cohorts in one job.

    Large cohorts are split across multiple sheets, each with its own title and header, so that no
    single task writes the whole cohort and every file opens in a spreadsheet program.
    """
    row_index = col("rank") - 1
    header = concat_ws(
        ",", lit(list(SHEET_HEADERS)), transform("subject_codes", _escape_csv_field)
    )
    preamble = when(
        row_index % students_per_sheet == 0,
        concat_ws("\n", _escape_csv_field(cohort_title()), header),
    )
    student_line = concat(
        concat_ws(",", *map(_escape_csv_field, fixed_cells())), col("grade_cells")
    )
    lines = with_grade_cells(scorecards, ",", _escape_csv_field).select(
        cohort_folder().alias("cohort"),
        (floor(row_index / students_per_sheet) + 1).alias("sheet"),
        "rank",
        concat_ws("\n", preamble, student_line).alias("line"),
    )
    (
        lines.repartition("cohort", "sheet")
        .sortWithinPartitions("cohort", "sheet", "rank")
        .drop("rank")
        .write.partitionBy("cohort", "sheet")
        .options(maxRecordsPerFile=0, **SMALL_FILE_OPTIONS)
        .text(folder)
    )
