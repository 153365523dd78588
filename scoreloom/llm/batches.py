"""Vectorized helpers for processing text batches within a task using bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

MEGABYTE = 1 << 20

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Entry n is the bitmask for the lowest n bytes (0 to 8) of a 64-bit integer.
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
LONG_WORD_BYTES = 64


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    col_name: str = "text",
    row_bytes: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes``, counting ``col_name`` plus ``row_bytes`` overhead per row."""
    for batch in batches:
        for start, end in chunk_bounds(
            pc.binary_length(batch[col_name]).to_numpy() + row_bytes, max_bytes
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the bounds of consecutive chunks whose total size, excluding each one's last item, is at most ``limit``."""
    starts = np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            # Workers are reused across jobs and may still hold objects cached by an earlier job.
            gc.collect()
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element in the flattened array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must not contain nulls."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat array of 64-bit word hashes and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()[is_word]], segment_sums(
        is_word, token_lists.value_lengths().to_numpy()
    )


def hash_words_fast(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words several times faster than ``hash_words``, for callers that only compare hashes for equality.

    Hashing is vectorized across all words, eight bytes at a time. Only the rare very long words are hashed individually.
    """
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * 8, b"")
    )
    boundaries = np.flatnonzero(
        np.diff((data != 0x20) & (data - 0x09 > 0x0D - 0x09), prepend=False)
    )
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix64(
        (windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), sizes[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[pos : pos + size]) for pos, size in spans),
        np.uint64,
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
