"""Skew-tolerant row numbers and running aggregates within groups.

A window partitioned by cohort would sort a whole cohort in one task, and one cohort can be a
third of the data. Instead, rows are range-partitioned on the group *and* sort columns, so a large
group spans consecutive partitions. Each partition is processed independently and then adjusted for
the preceding partitions, using a summary table with only one row per group and partition.

Group columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from scoreloom.operators.joins import join_summary
from scoreloom.session import checkpoint

Order = Sequence[Column | str]

SLICE_COLUMNS = ("_slice", "_row")


def range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition and sort, adding the partition id (``_slice``) and a row id consecutive within it (``_row``).

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed to keep them stable.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    group_size: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``, and optionally the group's row count."""
    partitioned_df = range_partition_and_sort(df, group_cols, order_by)
    join_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    partition_stats = partitioned_df.groupBy(*join_keys).agg(
        count("*").alias("rows"), F.max("_row").alias("last_row")
    )
    summary_cols = [
        (F.sum("rows").over(group_window.orderBy("_slice")) - col("last_row")).alias(
            "_shift"
        )
    ]
    if group_size:
        summary_cols.append(F.sum("rows").over(group_window).alias(group_size))
    return (
        join_summary(
            partitioned_df, partition_stats.select(*join_keys, *summary_cols), join_keys
        )
        .withColumn(output_col, col("_row") + col("_shift"))
        .drop("_shift", *SLICE_COLUMNS)
    )


def with_preceding_sum(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows (0 for the first row).

    ``df`` must come from ``range_partition_and_sort``.
    """
    return _with_running_aggregate(
        df,
        group_cols,
        F.sum(value_col),
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
        output_col,
    )


def with_preceding_max(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows (null for the first row).

    ``df`` must come from ``range_partition_and_sort``.
    """
    return _with_running_aggregate(
        df, group_cols, F.max(value_col), F.max, greatest, output_col
    )


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    row_agg: Column,
    partition_agg: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    join_keys = [*group_cols, "_slice"]
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*join_keys)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        df.groupBy(*join_keys)
        .agg(row_agg.alias("_carried"))
        .withColumn("_carried", partition_agg("_carried").over(preceding_partitions))
        .filter(col("_carried").isNotNull())
    )
    # Only a group continuing from the previous partition has a carryover, so at most one row per partition is broadcast.
    return (
        df.join(broadcast(carryover_df), join_keys, "left")
        .withColumn(output_col, combine(col("_carried"), row_agg.over(preceding_rows)))
        .drop("_carried")
    )
