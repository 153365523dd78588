"""Find maximal repeats in a batch of byte strings using a sparse enhanced suffix array.

Suffixes that start with the same repeat form an interval of the suffix array. These intervals form a tree that
can be traversed with a stack in one pass over the longest common prefix (LCP) array. An interval is a maximal
repeat if it is left-diverse, meaning its suffixes are not all preceded by the same byte (Abouelhoda, Kurtz and
Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from scoreloom.llm.batches import GOLDEN_GAMMA, counts_to_segment_ids, concat_ranges

# Sentinel for the preceding byte when a suffix starts its string or suffixes are preceded by different bytes.
DIVERSE = -1


class Repeat(NamedTuple):
    """An LCP interval: a tree's suffixes ``first`` through ``last``, and no others, share a ``length``-byte prefix."""

    length: int
    first: int
    last: int
    occurrences: int


class Suffix(NamedTuple):
    """A string index and offset, with the length of the longest maximal repeat starting at that offset."""

    string: int
    offset: int
    longest: int


class WindowHasher:
    """Computes polynomial rolling hashes over a byte array, caching the power tables between calls."""

    def __init__(self):
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of ``data[i : i + width]`` for each ``i``. Only the high bits are well mixed."""
        if len(data) > len(self._powers):
            self._powers = np.cumprod(np.full(len(data), GOLDEN_GAMMA))
            self._inverses = (
                np.cumprod(
                    np.full(len(data), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
                )
                * GOLDEN_GAMMA
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[width:] - prefix_sums[:-width]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def build_repeat_trees(
    data: np.ndarray,
    bounds: np.ndarray,
    copy_counts: np.ndarray,
    min_length: int,
    hasher: WindowHasher,
) -> Iterator[tuple[list[Suffix], list[Repeat]]]:
    """Yield the maximal repeats of at least ``min_length`` bytes as trees of sorted suffixes and their intervals.

    String ``i`` is ``data[bounds[i] : bounds[i + 1]]``. It must have at least ``min_length`` bytes and represents
    ``copy_counts[i]`` identical strings. Repeats never cross string boundaries.
    """
    content = data.tobytes()
    offsets = bounds.tolist()
    weights = copy_counts.tolist()
    for string_ids, positions in _bucket_candidate_suffixes(
        data, bounds, copy_counts, min_length, hasher
    ):
        suffixes = sorted(
            (content[pos : offsets[string_id + 1]], string_id, pos)
            for string_id, pos in zip(string_ids, positions)
        )
        repeats = _find_maximal_repeats(
            [suffix for suffix, _, _ in suffixes],
            [
                content[pos - 1] if pos > offsets[string_id] else DIVERSE
                for _, string_id, pos in suffixes
            ],
            [weights[string_id] for _, string_id, _ in suffixes],
            min_length,
        )
        max_lengths = [0] * len(suffixes)
        for length, first, last, _ in reversed(repeats):
            max_lengths[first : last + 1] = [length] * (last + 1 - first)
        yield [
            Suffix(i, pos - offsets[i], length)
            for (_, i, pos), length in zip(suffixes, max_lengths)
        ], repeats


def _bucket_candidate_suffixes(
    data: np.ndarray,
    bounds: np.ndarray,
    copy_counts: np.ndarray,
    min_length: int,
    hasher: WindowHasher,
) -> Iterator[tuple[list[int], list[int]]]:
    """Bucket suffixes by prefix hash, skipping buckets that cannot contain a maximal repeat.

    A bucket is skipped if it has a single occurrence or all its suffixes are preceded by the same byte.
    A hash collision can only cause a bucket to be retained unnecessarily.
    """
    window_counts = np.diff(bounds) - min_length + 1
    positions = concat_ranges(bounds[:-1], window_counts)
    hashes = hasher(data, min_length)[positions]
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = positions[order]
    string_ids = counts_to_segment_ids(window_counts)[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    ends = np.append(starts[1:], len(positions))
    left_bytes = np.where(
        positions > bounds[string_ids], data[positions - 1].astype(np.int16), DIVERSE
    )
    min_left = np.minimum.reduceat(left_bytes, starts)
    max_left = np.maximum.reduceat(left_bytes, starts)
    is_candidate = ((min_left != max_left) | (min_left == DIVERSE)) & (
        (ends - starts > 1) | (copy_counts[string_ids[starts]] > 1)
    )
    for start, end in zip(starts[is_candidate].tolist(), ends[is_candidate].tolist()):
        yield string_ids[start:end].tolist(), positions[start:end].tolist()


def _find_maximal_repeats(
    suffixes: Sequence[bytes],
    left_bytes: Sequence[int],
    copy_counts: Sequence[int],
    min_length: int,
) -> list[Repeat]:
    """Return maximal repeats by traversing the sorted suffixes' LCP interval tree bottom-up, children before parents."""
    cumulative_counts = list(accumulate(copy_counts, initial=0))
    lcp = [_common_prefix_length(a, b) for a, b in pairwise(suffixes)] + [0]
    repeats, stack = [], [(0, 0, DIVERSE)]
    for last, next_lcp in enumerate(lcp):
        first, left_byte = last, left_bytes[last]
        if copy_counts[last] > 1 and len(suffixes[last]) > stack[-1][0]:
            stack.append((len(suffixes[last]), last, left_byte))
        while stack and stack[-1][0] >= next_lcp:
            length, first, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if length > next_lcp and length >= min_length and left_byte == DIVERSE:
                repeats.append(
                    Repeat(
                        length,
                        first,
                        last,
                        cumulative_counts[last + 1] - cumulative_counts[first],
                    )
                )
        stack.append((next_lcp, first, left_byte))
    return repeats


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )
