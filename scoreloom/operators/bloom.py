"""A table-backed Bloom filter that can be built, stored and probed in parallel at any size.

Each key sets one bit in each of the eight words of a single block (a split-block filter), so probing
takes one equi-join. At 16 bits per key the false positive rate is about 0.1%.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

WORDS = [f"word_{index}" for index in range(8)]
KEYS_PER_BLOCK = 32
BLOCKS_PER_FILE = 2_000_000
FILTER_SCHEMA = ", ".join(f"{name} bigint" for name in ["block_count", "block", *WORDS])


def _block(key_cols: Sequence[str], block_count: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(block_count))


def _bit_mask(key_cols: Sequence[str], word: str) -> Column:
    position = shiftrightunsigned(
        xxhash64(lit("bits"), *key_cols), 6 * WORDS.index(word)
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def write_filter(df: DataFrame, key_cols: Sequence[str], path: str) -> None:
    """Write a Bloom filter of the keys in ``df`` to the new directory ``path``, at under 3 bytes per distinct key."""
    block_count = max(
        1,
        math.ceil(
            df.agg(approx_count_distinct(xxhash64(*key_cols))).first()[0]
            / KEYS_PER_BLOCK
        ),
    )
    words = [bit_or(_bit_mask(key_cols, word)).alias(word) for word in WORDS]
    blocks = df.groupBy(_block(key_cols, block_count).alias("block")).agg(*words)
    filter_df = blocks.withColumn("block_count", lit(block_count).cast("long"))
    filter_df.repartition(
        math.ceil(block_count / BLOCKS_PER_FILE), "block"
    ).write.parquet(path)


def with_might_contain(
    df: DataFrame, key_cols: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false only if the row's key is definitely not in the filter at ``path``."""
    filter_df = df.sparkSession.read.schema(FILTER_SCHEMA).parquet(path)
    first_block = filter_df.select("block_count").first()
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(_bit_mask(key_cols, word)) != 0 for word in WORDS]
    )
    return (
        df.withColumn(
            "block", _block(key_cols, first_block.block_count if first_block else 1)
        )
        .join(filter_df, "block", "left")
        .select(*df.columns, coalesce(all_bits_set, lit(False)).alias(output_col))
    )
