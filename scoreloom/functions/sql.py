"""DuckDB expressions for the cleaning and rounding rules.

Each package has a ``sql`` module with reference queries for its results, written for clarity
rather than scalability. The tests validate the Spark jobs against those queries.
"""

from scoreloom.functions.text import WHITE_SPACE

_SPACES = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
SPACE_CLASS = "".join(f"\\x{{{ord(character):x}}}" for character in WHITE_SPACE)

_STATUS = "upper(coalesce(result_status, ''))"
IS_STUB = f"({_STATUS} = 'NOT REGISTERED')"
STATUS_PASSES = f"regexp_matches({_STATUS}, 'PASS|CLEAR')"
STATUS_FAILS = f"({_STATUS} LIKE '%FAIL%' OR {_STATUS} = 'F')"
TITLE = "(program || ' — Semester ' || semester || ' Result Analysis')"
COHORT_RANK = "row_number() OVER (PARTITION BY program, semester ORDER BY sgpa DESC NULLS LAST, roll_no)"


def strip_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing Unicode whitespace."""
    return f"trim({expr}, {_SPACES})"


def strip_to_null(expr: str) -> str:
    """Build SQL that strips whitespace and converts blank strings to null."""
    return f"nullif({strip_whitespace(expr)}, '')"


def number(expr: str) -> str:
    """Build SQL that parses stripped text as a finite double, or null if it is invalid."""
    numeric_text = rf"regexp_extract({strip_whitespace(expr)}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
    return f"nullif(nullif(try_cast({numeric_text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio of integers half-even to two places: round half-up, then decrement odd ties."""
    dividend = f"abs({numerator})::HUGEINT * 200"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    half_up = f"(({dividend} + {divisor}) // (2 * {divisor}))"
    odd_tie = f"(({dividend} + {divisor}) % (2 * {divisor}) = 0 AND {half_up} % 2 = 1)"
    return f"(sign({numerator}) * ({half_up} - {odd_tie}::INT))::DOUBLE / 100"


def rounded_mean(expr: str) -> str:
    """Build a SQL aggregate for the exact mean of doubles parsed from decimals, rounded half-even to two places."""
    billionths = f"({expr}::VARCHAR::DECIMAL(24, 9) * 1000000000)::HUGEINT"
    return rounded_ratio(f"sum({billionths})", f"count({expr}) * 1000000000")
