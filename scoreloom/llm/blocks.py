"""Pack integer arrays into DataFrame rows to avoid per-row overhead when shuffling many small records."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scoreloom.llm.batches import MEGABYTE, counts_to_offsets

SCHEMA = "shard bigint, kind bigint, sender bigint, data binary"


class Block(NamedTuple):
    """A payload of int64 ``arrays`` for a target ``shard``, which receives blocks sorted by ``kind``, then ``sender``."""

    shard: int
    kind: int
    arrays: Sequence[np.ndarray]
    sender: int = 0


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition signed 64-bit hashes into ``num_shards`` equal ranges and return their shard IDs."""
    return ((hashes >> 32) + (1 << 31)) * num_shards >> 32


def in_shard_range(
    hashes: np.ndarray, shard_range: range, num_shards: int
) -> np.ndarray:
    """Return a mask of the hashes that ``hash_to_shard`` assigns to a shard in ``shard_range``."""
    low, high = (
        (-(-(shard << 32) // num_shards) - (1 << 31)) << 32
        for shard in (shard_range.start, shard_range.stop)
    )
    return (hashes >= low) & (hashes <= high - 1)


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard in ``shard_ids`` with the indices where it occurs, both in ascending order."""
    sizes = np.bincount(shard_ids)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    offsets = counts_to_offsets(sizes)
    return (
        (shard, order[offsets[shard] : offsets[shard + 1]])
        for shard in np.flatnonzero(sizes).tolist()
    )


def concat_tables(tables: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate the corresponding columns of several tables."""
    return [np.concatenate(parts) for parts in zip(*tables)]


def to_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Serialize blocks into Arrow record batches matching ``SCHEMA``."""
    rows, buffered_bytes = [], 0
    for shard, kind, arrays, sender in blocks:
        rows.append(
            {
                "shard": shard,
                "kind": kind,
                "sender": sender,
                "data": _pack_arrays(arrays),
            }
        )
        buffered_bytes += len(rows[-1]["data"])
        if buffered_bytes >= MEGABYTE:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Lazily deserialize blocks from Arrow record batches matching ``SCHEMA``."""
    for batch in batches:
        for row in batch.to_pylist():
            yield Block(
                row["shard"], row["kind"], _unpack_arrays(row["data"]), row["sender"]
            )


def collect_blocks(blocks_df: DataFrame, kind: int) -> Iterator[Block]:
    """Collect all blocks of the given ``kind`` to the driver. Their total size must be small."""
    return from_batches(blocks_df.filter(col("kind") == kind).toArrow().to_batches())


def map_shards(
    blocks_df: DataFrame,
    num_partitions: int,
    func: Callable[[int, Iterator[Block]], Iterable[Block] | Iterable[pa.RecordBatch]],
    schema: str | None = None,
) -> DataFrame:
    """Shuffle by shard and stream each shard through ``func``, which yields blocks, or batches if ``schema`` is set."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_blocks in groupby(from_batches(batches), attrgetter("shard")):
            yield from (
                func(shard, shard_blocks)
                if schema
                else to_batches(func(shard, shard_blocks))
            )

    shuffled_df = blocks_df.repartitionById(
        num_partitions, (col("shard") % num_partitions).cast("int")
    )
    return shuffled_df.sortWithinPartitions("shard", "kind", "sender").mapInArrow(
        process_partition, schema or SCHEMA
    )


def _pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays at their minimum integer width, splitting them into byte planes for better compression."""
    header, planes = [len(arrays)], []
    for array in arrays:
        width = np.min_scalar_type(int(array.view(np.uint64).max(initial=0))).itemsize
        header += [width, len(array)]
        planes += [
            plane.copy()
            for plane in array.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
        ]
    return zstandard.compress(b"".join([np.array(header, np.int64), *planes]), 1)


def _unpack_arrays(data: bytes) -> list[np.ndarray]:
    decompressed = zstandard.decompress(data)
    arrays = []
    header = np.frombuffer(
        decompressed, np.int64, 2 * np.frombuffer(decompressed, np.int64, 1)[0] + 1
    )
    offset = header.nbytes
    for width, size in batched(header[1:].tolist(), 2):
        planes = np.frombuffer(decompressed, np.uint8, width * size, offset).reshape(
            width, size
        )
        arrays.append(np.stack(planes, 1).ravel().view(f"<u{width}").astype(np.int64))
        offset += planes.size
    return arrays
