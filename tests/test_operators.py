"""Tests that the generic operators match brute-force results on random rows split across many partitions."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import HealthCheck, example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    transform,
)

from scoreloom.operators.components import component_roots
from scoreloom.operators.cross_products import cross_products
from scoreloom.operators.dedup import first_per_key
from scoreloom.operators.intervals import with_block_start
from scoreloom.operators.itemsets import frequent_itemsets
from scoreloom.operators.joins import join_salted
from scoreloom.operators.ordering import (
    range_partition_and_sort,
    with_row_number,
    with_preceding_sum,
)
from tests.compare import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")

property_test_settings = hypothesis_settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
groups = st.sampled_from(["hot", "hot", "hot", "a", "b"])


@property_test_settings
@given(rows=st.lists(st.tuples(groups, st.none() | st.integers(0, 3)), min_size=30))
@example(rows=[])
def test_row_numbers_and_running_sums(spark, rows):
    indexed_rows = [
        (group, value, tiebreaker) for tiebreaker, (group, value) in enumerate(rows)
    ]
    df = spark.createDataFrame(indexed_rows, "group string, value int, tie int")
    order_by = [desc_nulls_last("value"), "tie"]
    group_sizes = Counter(group for group, _ in rows)
    row_numbers = Counter()
    running_sums = Counter()
    expected = []
    for group, value, tiebreaker in sorted(
        indexed_rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    ):
        row_numbers[group] += 1
        expected.append(
            (tiebreaker, row_numbers[group], group_sizes[group], running_sums[group])
        )
        running_sums[group] += value or 0
    numbered_df = with_row_number(
        df, ["group"], order_by, "position", group_size="size"
    )
    summed_df = with_preceding_sum(
        range_partition_and_sort(numbered_df, ["group"], order_by),
        ["group"],
        "value",
        "before",
    )
    assert collect_sorted_tuples(
        summed_df, "tie", "position", "size", "before"
    ) == sorted(expected)


def test_skewed_group_with_constant_value_is_partitioned_evenly(spark):
    df = spark.range(80_000).withColumns(
        {"group": lit("hot"), "value": lit(None).cast("double")}
    )
    partition_sizes = collect_sorted_tuples(
        range_partition_and_sort(df, ["group"], ["value", "id"])
        .groupBy("_slice")
        .count(),
        "count",
    )
    assert len(partition_sizes) == 8 and partition_sizes[-1][0] < 15_000


@property_test_settings
@given(
    rows=st.lists(
        st.tuples(groups, st.integers(0, 200), st.sampled_from([0, 0, 1, 3, 8, 70])),
        min_size=30,
    ),
    gap=st.integers(0, 2),
)
def test_interval_blocks(spark, rows, gap):
    intervals = sorted((group, low, low + length) for group, low, length in rows)
    block_start, block_end, expected = {}, {}, []
    for group, low, high in intervals:
        if group not in block_end or low - block_end[group] > gap:
            block_start[group] = low
        block_end[group] = max(high, block_end.get(group, high))
        expected.append((group, low, high, block_start[group]))
    df = spark.createDataFrame(intervals[::-1], "group string, low long, high long")
    assert (
        collect_sorted_tuples(with_block_start(df, ["group"], "low", "high", gap))
        == expected
    )


@property_test_settings
@given(
    links=st.lists(
        st.tuples(groups, st.integers(0, 40), st.integers(0, 40)), min_size=25
    )
)
@example(
    links=[("chain", node * 37 % 101, (node + 1) * 37 % 101) for node in range(100)]
)
def test_connected_components(spark, links):
    components = {}
    for group, a, b in links:
        merged = components.get((group, a), {a}) | components.get((group, b), {b})
        components.update({(group, node): merged for node in merged})
    expected = sorted(
        (group, node, min(nodes))
        for (group, node), nodes in components.items()
        if node != min(nodes)
    )
    edges_df = spark.createDataFrame(links, "group string, a int, b int")
    assert (
        collect_sorted_tuples(
            component_roots(edges_df, ["group"], "a", "b"), "group", "node", "root"
        )
        == expected
    )


@property_test_settings
@given(
    baskets=st.lists(
        st.tuples(groups, st.sets(st.sampled_from("abcde")), st.integers(1, 3)),
        min_size=15,
    ),
    at_once=st.integers(0, 4),
)
def test_frequent_itemsets(spark, baskets, at_once):
    min_support = {"hot": 6, "a": 2, "b": 3}
    counts = Counter()
    for group, items, count in baskets:
        counts.update(
            {
                (group, subset): count
                for size in range(1, 6)
                for subset in combinations(sorted(items), size)
            }
        )
    expected = sorted(
        (group, list(subset), count)
        for (group, subset), count in counts.items()
        if count >= min_support[group]
    )
    rows = [
        (group, sorted(items), count, min_support[group])
        for group, items, count in baskets
    ]
    df = spark.createDataFrame(
        rows, "group string, items array<string>, count long, min_count long"
    )
    assert collect_sorted_tuples(frequent_itemsets(df, ["group"], at_once)) == expected


def test_large_basket_is_not_expanded_into_all_subsets(spark):
    rows = [
        (list(range(60)), 1),
        ([3, 50, 59], 2),
        *[([item], 2) for item in range(60)],
    ]
    df = spark.createDataFrame(rows, "items array<int>, count long").withColumn(
        "min_count", lit(3)
    )
    actual = collect_sorted_tuples(
        frequent_itemsets(df, []).filter(F.size("items") > 1)
    )
    assert actual == [([3, 50], 3), ([3, 50, 59], 3), ([3, 59], 3), ([50, 59], 3)]


@property_test_settings
@given(
    rows=st.lists(
        st.tuples(groups, st.dictionaries(st.sampled_from("abcd"), st.integers(-9, 9))),
        min_size=40,
    )
)
def test_cross_products(spark, settings, rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    expected = defaultdict(int)
    for group, values in rows:
        for a, b in combinations(sorted(values), 2):
            expected[group, a, b] += values[a] * (values[b] + 1)
    array_rows = [
        (group, sorted(values), [values[label] for label in sorted(values)])
        for group, values in rows
    ]
    df = spark.createDataFrame(
        array_rows, "group string, labels array<string>, x array<int>"
    ).coalesce(2)
    sums_df = cross_products(
        df.withColumn("y", transform("x", lambda x: x + 1)),
        ["group"],
        "labels",
        {"xy": ("x", "y")},
    )
    assert collect_sorted_tuples(sums_df) == sorted(
        (*pair, total) for pair, total in expected.items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 40 + ["hot and unknown"] * 20 + [None] * 5 + ["a", "b"]
    df = spark.createDataFrame(
        [(key, i % 3) for i, key in enumerate(keys)], "key string, value int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, found int"
    )
    assert collect_sorted_tuples(
        join_salted(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    df = spark.range(80_000, numPartitions=8).select(
        lit("hot").alias("key"), (col("id") * 0).alias("value")
    )
    joined_df = join_salted(df, df.groupBy("key").count(), ["key"])
    assert (
        collect_sorted_tuples(joined_df.groupBy(spark_partition_id()).count(), "count")[
            -1
        ][0]
        <= 40_000
    )


def test_first_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "late"), ("k", 1, None), ("k", 1, None)],
        "key string, turn int, value string",
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], "turn")) == [("k", 1, None)]
