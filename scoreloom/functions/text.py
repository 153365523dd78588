"""Text cleaning helpers. Whitespace always means Unicode whitespace, including the no-break space."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    greatest,
    initcap,
    length,
    lit,
    lpad,
    nullif,
    regexp_replace,
    substring,
    upper,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace and convert blank strings to null."""
    text = as_column(text)
    # Fast path: nearly all values start and end with visible ASCII, and checking is much cheaper than stripping.
    is_stripped = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_stripped, text).otherwise(null_if_empty(strip_whitespace(text)))


def strip_upper_to_null(text: Column | str) -> Column:
    """Strip and upper-case the text, converting blank strings to null."""
    return upper(strip_to_null(text))


def is_non_empty(col_name: str) -> Column:
    """Return whether the column is neither null nor empty. Supports predicate pushdown to the file scan."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def contains_any_phrase(text: Column, phrases: Sequence[str]) -> Column:
    """Return whether the text contains any of ``phrases``, ignoring ASCII case. Null text returns false.

    If every phrase contains a space, the regex anchors on spaces and checks the phrase with a lookbehind.
    On page sources this is several times faster than lower-casing the text or matching at every position.
    """
    if all(" " in phrase for phrase in phrases):
        pattern = (
            " (?i:"
            + "|".join(
                rf"\Q{phrase.partition(' ')[2]}\E(?<=\Q{phrase}\E)"
                for phrase in phrases
            )
            + ")"
        )
    else:
        pattern = "(?i)" + "|".join(rf"\Q{phrase}\E" for phrase in phrases)
    return text.isNotNull() & text.rlike(pattern)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{SPACE_PATTERN}+", " ")


def title_case(text: Column | str) -> Column:
    """Convert each run of letters to title case: ``drawing-II`` becomes ``Drawing-Ii``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run and then removed.
    This is slow, so it is skipped for plain words that are already in title case.
    """
    text = as_column(text)
    title_cased = regexp_replace(
        initcap(regexp_replace(text, r"\p{L}+", " $0")), r" (?=\p{L})", ""
    )
    return when(text.rlike(r"\A(?:[A-Z][a-z]*+(?: |\z))*+\z"), text).otherwise(
        title_cased
    )


def zero_pad(number: Column, width: Column) -> Column:
    """Left-pad a number with zeros to ``width``. Unlike ``lpad``, this never truncates longer values."""
    digits = number.cast("string")
    return lpad(digits, greatest(width, length(digits)), "0")
