"""Names derived from keys: colleges, classes, subjects, sheet titles and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    substring,
    upper,
    xxhash64,
)

from scoreloom.functions.text import SPACE_PATTERN

# The title row of a results sheet, and the regex that extracts program and semester from it.
TITLE_FORMAT = "%s — Semester %d Result Analysis"
TITLE_PATTERN = r"(?s)\A(.*) — Semester (-?[0-9]+) Result Analysis\z"
# External titles may start with an institution name, so the program is the last word before the dash.
EXTERNAL_TITLE_PATTERN = (
    rf"(?U)(?<!\S)(\S++) — Semester (-?[0-9]+) Result Analysis{SPACE_PATTERN}*\z"
)


def college(col_name: str = "roll_no") -> Column:
    """Extract the college code (first four characters) from a roll number or class code."""
    return substring(col_name, 1, 4)


def class_code() -> Column:
    """Extract the class code (college, branch and entry year) from the first eight characters of ``roll_no``."""
    return substring("roll_no", 1, 8)


def normalize_subject_code(code: Column | str) -> Column:
    """Normalize a subject code by upper-casing it and removing whitespace and hyphens."""
    return regexp_replace(upper(code), f"[{SPACE_PATTERN}-]", "")


def cohort_title() -> Column:
    """Build the results sheet title from ``program`` and ``semester``."""
    return format_string(TITLE_FORMAT, "program", "semester")


def file_name(text: Column) -> Column:
    """Sanitize text into a readable file name that is valid on any file system.

    Programs and roll numbers are entered manually, so a hash of the full text is appended to avoid
    collisions between values that differ only in case or in characters not allowed in paths.
    """
    slug = regexp_replace(substring(text, 1, 40), r"\A[^A-Za-z0-9]|[^A-Za-z0-9.]", "-")
    return concat(slug, lit("-"), F.hex(xxhash64(text)))


def cohort_folder(
    program: Column | str = "program", semester: Column | str = "semester"
) -> Column:
    """Build the folder name for a cohort's files."""
    return file_name(concat_ws("-sem", program, semester))
