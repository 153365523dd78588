"""A size-bounded Bloom filter over 64-bit hashes, used to drop non-matching rows before a join's shuffle.

Each key sets three bits in one 64-bit block. The filter is capped at ``MAX_BLOCKS`` blocks, so it can
always be broadcast. It has no false negatives: a saturated filter passes more rows to the downstream
exact join but does not change the result.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, shiftright

MAX_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 2
BIT_FIELDS = (46, 52, 58)


def block_count(key_count: int) -> int:
    """Return the number of filter blocks for ``key_count`` keys, always a power of two."""
    return min(MAX_BLOCKS, 1 << (key_count // KEYS_PER_BLOCK).bit_length())


def _bits(key_col: str) -> Column:
    positions = [
        shiftright(key_col, shift).bitwiseAND(63).cast("int") for shift in BIT_FIELDS
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), masks)


def _build_filter_blocks(
    keys_df: DataFrame, key_col: str, num_blocks: int
) -> DataFrame:
    return keys_df.groupBy(col(key_col).bitwiseAND(num_blocks - 1).alias("_block")).agg(
        bit_or(_bits(key_col)).alias("_bits")
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    key_count: int,
    keep_if: Column | None = None,
) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` or that match ``keep_if``, plus false positives, without shuffling ``df``."""
    num_blocks = block_count(key_count)
    filter_df = broadcast(_build_filter_blocks(keys_df, key_col, num_blocks))
    same_block = col(key_col).bitwiseAND(num_blocks - 1) == col("_block")
    might_match = same_block & (col("_bits").bitwiseOR(_bits(key_col)) == col("_bits"))
    if keep_if is None:
        return df.join(filter_df, might_match, "left_semi")
    return (
        df.join(filter_df, might_match, "left")
        .filter(col("_bits").isNotNull() | keep_if)
        .drop(*filter_df.columns)
    )


def add_keys(blocks: np.ndarray, keys: np.ndarray) -> None:
    """Insert signed 64-bit keys in place into ``blocks``, a filter array sized by ``block_count``."""
    masks = reduce(np.bitwise_or, [1 << ((keys >> shift) & 63) for shift in BIT_FIELDS])
    np.bitwise_or.at(blocks, keys & (len(blocks) - 1), masks)


def might_contain(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each signed 64-bit key for membership. False means the key is definitely not in the filter."""
    block = blocks[keys & (len(blocks) - 1)]
    return (
        reduce(
            np.bitwise_and, [block >> ((keys >> shift) & 63) for shift in BIT_FIELDS]
        )
        & 1
        == 1
    )
