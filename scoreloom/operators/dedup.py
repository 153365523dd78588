"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    For a small ``n`` Spark applies the limit in every task before the shuffle (``WindowGroupLimit``
    in the plan), so a skewed group sends only ``n`` rows per task to the window.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Tied rows must be exact duplicates."""
    return top_n_per_group(df, key_cols, order_by, 1, "_position").drop("_position")
