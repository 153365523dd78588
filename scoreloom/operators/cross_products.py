"""Sums of cross products for co-occurring label pairs, computed by matrix multiplication."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, to_json

Products = Mapping[str, tuple[str, str]]


def cross_products(
    df: DataFrame, group_cols: Sequence[str], labels_col: str, products: Products
) -> DataFrame:
    """For each product and label pair ``a`` < ``b``, sum ``left[a] * right[b]`` over the rows containing both labels.

    ``labels_col`` is a sorted array column, and each product names two integer array columns aligned
    with it. Rather than exploding rows into pairs, each task sorts rows with identical labels together
    and multiplies them as one matrix. Only partial sums are shuffled, so a skewed group stays
    distributed across its input partitions.
    """

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _batch_sums(batch, group_cols, products).to_batches()

    factor_cols = sorted({name for pair in products.values() for name in pair})
    label = col(labels_col)[0]
    total = lit(None).cast("long")
    schema_df = df.select(
        *group_cols,
        label.alias("a"),
        label.alias("b"),
        *[total.alias(name) for name in products],
    )
    return (
        df.filter(size(labels_col) > 1)
        .select(
            *group_cols,
            col(labels_col).alias("labels"),
            *factor_cols,
            to_json(struct(*group_cols, labels_col)).alias("kind"),
        )
        .sortWithinPartitions(F.hash("kind"))
        .mapInArrow(compute_partial_sums, schema_df.schema)
        .groupBy(*group_cols, "a", "b")
        .agg(*[F.sum(name).alias(name) for name in products])
    )


def _batch_sums(
    batch: pa.RecordBatch, group_cols: Sequence[str], products: Products
) -> pa.Table:
    """Compute partial sums for a batch in which rows with the same ``kind`` (group and labels) are mostly adjacent."""
    labels = batch["labels"].flatten()
    offsets = np.append(0, np.cumsum(batch["labels"].value_lengths()))
    left_factors, right_factors = (
        np.stack([batch[name].flatten().to_numpy() for name in side], dtype=np.int64)
        for side in zip(*products.values())
    )
    kind_ids = batch["kind"].dictionary_encode().indices.to_numpy()

    partial_sums = []
    for start, stop in pairwise(
        np.flatnonzero(np.diff(kind_ids, prepend=-1, append=-1))
    ):
        start_offset, end_offset = offsets[start], offsets[stop]
        left, right = (
            side[:, start_offset:end_offset].reshape(len(products), stop - start, -1)
            for side in (left_factors, right_factors)
        )
        a, b = np.triu_indices(left.shape[-1], 1)
        partial_sums.append(
            np.vstack(
                [
                    np.full(len(a), start),
                    start_offset + a,
                    start_offset + b,
                    (left.mT @ right)[:, a, b],
                ]
            )
        )
    row_indices, a, b, *sums = np.hstack(partial_sums)

    keys = {
        **{name: batch[name].take(row_indices) for name in group_cols},
        "a": labels.take(a),
        "b": labels.take(b),
    }
    pairs = pa.table({**keys, **dict(zip(products, sums))}).group_by(
        list(keys), use_threads=False
    )
    totals = pairs.aggregate([(name, "sum") for name in products])
    return totals.rename_columns({f"{name}_sum": name for name in products}).select(
        [*keys, *products]
    )
