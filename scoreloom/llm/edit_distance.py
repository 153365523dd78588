"""Banded bit-parallel edit distance as a Spark expression.

This is the diagonal-band form of Myers' algorithm (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein
and Damerau Edit Distances", 2003). Bit vectors encode the deltas between the cells of a matrix column that
lie within ``limit`` of the diagonal, so each character costs a few bit operations regardless of text length.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_get,
    bitwise_not,
    get,
    least,
    length,
    lit,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from scoreloom.llm.corpus import bind

MAX_LIMIT = 14


def split_code_points(text: Column | str) -> Column:
    """Split ``text`` into an array of strings, one per code point."""
    return array_remove(split(text, ""), "")


def banded_levenshtein(a: Column, b: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two texts in code points, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"The limit must be between 0 and {MAX_LIMIT}.")
    length_diff = length(a) - length(b)
    distance = bind(
        split_code_points(a),
        lambda row_chars: bind(
            length_diff,
            lambda diagonal: _scan_band(
                row_chars, split_code_points(b), diagonal, limit
            ),
        ),
    )
    return when(F.abs(length_diff) <= limit, least(distance, lit(limit + 1))).otherwise(
        limit + 1
    )


def _scan_band(
    row_chars: Column, column_chars: Column, diagonal: Column, limit: int
) -> Column:
    """Accumulate the distance along ``diagonal``. Bit ``k`` maps to the row ``k - limit`` below the main diagonal."""
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    upper_mask = (1 << limit) - 1

    def build_match_mask(character: Column, column_index: Column) -> Column:
        matches = (
            get(row_chars, column_index + (bit - limit)) == character
            for bit in range(width)
        )
        return reduce(
            add,
            [
                when(is_match, 1 << bit).otherwise(0)
                for bit, is_match in enumerate(matches)
            ],
        )

    def update_state(state: Column, match_mask: Column) -> Column:
        vertical_pos = state["up"]
        vertical_neg = state["down"]

        def compute_next_column(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted = shiftright(diagonal_zero, 1)
            return _build_scan_state(
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(bitwise_not(shifted.bitwiseOR(horizontal_pos)))
                .bitwiseAND(band_mask),
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - bit_get(diagonal_zero, diagonal + limit),
            )

        carry_bits = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )
        return bind(
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(vertical_neg)
            .bitwiseAND(band_mask),
            compute_next_column,
        )

    initial_state = _build_scan_state(
        lit(band_mask - upper_mask), lit(upper_mask), F.abs(diagonal)
    )
    return aggregate(
        transform(column_chars, build_match_mask), initial_state, update_state
    )["distance"]


def _build_scan_state(
    vertical_pos: Column, vertical_neg: Column, distance: Column
) -> Column:
    return struct(
        vertical_pos.alias("up"), vertical_neg.alias("down"), distance.alias("distance")
    )
