"""Frequent itemset mining with a per-group minimum support."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    col,
    concat,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    size,
)

from scoreloom.session import checkpoint

# Once no basket has more than this many remaining items, all their subsets are counted in one final pass.
MAX_ITEMS_AT_ONCE = 8


def frequent_itemsets(
    baskets: DataFrame,
    group_cols: Sequence[str],
    max_items_at_once: int = MAX_ITEMS_AT_ONCE,
) -> DataFrame:
    """Return each sorted itemset (``items``) found in at least ``min_count`` baskets of its group, with its ``count``.

    ``baskets`` must have ``group_cols``, ``items`` (sorted, distinct), ``count`` (the basket's frequency) and
    the group's ``min_count``. MLlib's FP-growth is not used because it supports only a global threshold.
    Itemsets are extended one item at a time and pruned once infrequent, so the cost of a long basket
    is bounded by the frequent itemsets it contains.
    """
    key_cols = [*group_cols, "min_count"]
    items, suffix = col("items"), col("rest")

    def sum_counts(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*key_cols, *columns).agg(F.sum("count").alias("count"))

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        return sum_counts(candidates, "items").filter(col("count") >= col("min_count"))

    # Each row pairs a frequent prefix (``items``) with a suffix (``rest``) that follows it in some baskets.
    prefixes = baskets.select(
        *key_cols, F.slice(items, 1, 0).alias("items"), items.alias("rest"), "count"
    )
    candidate_dfs = []
    while True:
        extensions = prefixes.select("*", posexplode(suffix)).withColumns(
            {
                "items": array_append(items, col("col")),
                "rest": F.slice(suffix, col("pos") + 2, size(suffix)),
            }
        )
        extensions = sum_counts(extensions, "items", "rest")
        prefixes = checkpoint(
            extensions.join(
                filter_frequent(extensions), [*key_cols, "items"], "left_semi"
            )
        )
        candidate_dfs.append(prefixes)
        if (prefixes.agg(F.max(size(suffix))).first()[0] or 0) <= max_items_at_once:
            break

    subset_masks = sequence(
        lit(1), call_function("shiftleft", lit(1), size(suffix)) - 1
    )
    subset = F.filter(suffix, lambda _, index: getbit("choice", index) == 1)
    subsets_df = prefixes.filter(size(suffix) > 0).withColumn(
        "choice", explode(subset_masks)
    )
    candidate_dfs.append(subsets_df.withColumn("items", concat(items, subset)))
    candidates = reduce(
        DataFrame.union,
        [df.select(*key_cols, "items", "count") for df in candidate_dfs],
    )
    return filter_frequent(candidates).drop("min_count")
