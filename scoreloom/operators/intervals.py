"""Merging of overlapping or nearby intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from scoreloom.operators.ordering import (
    SLICE_COLUMNS,
    range_partition_and_sort,
    with_preceding_max,
)


def with_block_start(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add ``block_start``, the minimum ``start_col`` of the merged block containing each integer interval.

    An interval is merged into the preceding block if it starts at most ``max_gap`` after that block's end.
    Groups and blocks may be of any size, and ``group_cols`` may be empty.
    """
    prev_end_df = with_preceding_max(
        range_partition_and_sort(intervals, group_cols, [start_col, end_col]),
        group_cols,
        end_col,
        "_reached",
    )
    is_block_start = col("_reached").isNull() | (
        col(start_col) - col("_reached") > max_gap
    )
    block_starts_df = prev_end_df.withColumn(
        "_opening", when(is_block_start, col(start_col))
    )
    return (
        with_preceding_max(block_starts_df, group_cols, "_opening", "_last_opening")
        .withColumn("block_start", coalesce("_opening", "_last_opening"))
        .drop("_reached", "_opening", "_last_opening", *SLICE_COLUMNS)
    )
