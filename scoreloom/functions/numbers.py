"""Numeric parsing, exact half-even rounding and formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    rpad,
    signum,
    substring_index,
    try_divide,
    when,
)

from scoreloom.functions.text import SPACE_PATTERN, as_column, strip_whitespace

DECIMAL_PATTERN = rf"\A{SPACE_PATTERN}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{SPACE_PATTERN}*+\z"
# Fast path: nearly every grade average has this format and needs no further validation.
SIMPLE_DECIMAL_PATTERN = r"\A[0-9]\.[0-9]++\z"

# The precision is low enough for Spark to sum values and multiply them by 100 without reducing the scale.
EXACT_DECIMAL_TYPE = "decimal(22, 15)"


def parse_double(text: Column | str) -> Column:
    """Parse stripped text as a finite double. Return null for invalid input such as ``nan``, ``7,5`` or ``7.5d``."""
    text = as_column(text)
    # A failed cast throws inside the JVM, so only cast text that matches the pattern.
    parsed = when(text.rlike(DECIMAL_PATTERN), strip_whitespace(text).cast("double"))
    finite = when(F.abs(parsed) <= sys.float_info.max, parsed)
    return when(text.rlike(SIMPLE_DECIMAL_PATTERN), text.cast("double")).otherwise(
        finite
    )


def to_exact_decimal(value: Column) -> Column:
    """Cast a double back to the decimal it was parsed from. Return null for magnitudes of ten million or more."""
    return value.try_cast(EXACT_DECIMAL_TYPE)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient rounded half-even to two places, or null if the denominator is 0.

    The numerator is an integer or decimal and the denominator is a count. Using the remainder
    rounds ties such as 2.675 correctly, which binary floating point cannot do.
    """
    scaled = F.abs(numerator) * 100
    hundredths = call_function("div", scaled, denominator)
    twice_remainder = scaled % denominator * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (hundredths % 2 == 1)
    )
    return when(
        denominator > 0,
        signum(numerator).cast("long") * (hundredths + round_up.cast("long")) / 100,
    )


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two places: 1 of 32 gives 3.12."""
    return rounded_ratio(part * 100, total)


def partial_mean_aggregates(value: Column, weight: Column) -> list[Column]:
    """Build partial aggregates that can be summed across groups or batches and finalized by ``rounded_mean``.

    ``weight`` is 1 to add a value or -1 to retract it. Values that overflow the decimal type are summed separately.
    """
    signed = value * weight
    return [
        F.sum(when(value.isNotNull(), weight).otherwise(0)).alias("value_count"),
        F.sum(coalesce(to_exact_decimal(signed), to_exact_decimal(lit(0)))).alias(
            "exact_sum"
        ),
        F.sum(
            when(
                value.isNotNull() & to_exact_decimal(signed).isNull(), signed
            ).otherwise(0.0)
        ).alias("outsized_sum"),
    ]


def rounded_mean() -> Column:
    """Compute the mean from ``partial_mean_aggregates``, rounded half-even to two places; null if the count is 0."""
    count = col("value_count")
    overflow_sum = col("outsized_sum")
    exact_sum = col("exact_sum").cast("decimal(32, 15)")
    return when(overflow_sum == 0, rounded_ratio(exact_sum, count)).otherwise(
        bround(try_divide(exact_sum + overflow_sum, count), 2)
    )


def format_decimal(value: Column) -> Column:
    """Format a double in its shortest fixed-point form with at least one decimal place: 7.5, 10.0, 0.0001."""
    text = value.cast("string")
    digits = regexp_replace(text, r"\.?0?E.*|[-.]", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    unsigned = when(
        point_pos <= 0, concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    ).otherwise(overlay(padded, lit("."), point_pos + 1, 0))
    return when(
        text.contains("E"), concat(when(value < 0, "-").otherwise(""), unsigned)
    ).otherwise(text)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between ``low`` and ``high``, inclusive."""
    return least(greatest(value, lit(low)), lit(high))
