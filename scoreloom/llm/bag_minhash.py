"""BagMinHash signatures of shingle multisets (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).

Each unit of a shingle's weight drives a Poisson process whose points are assigned to random signature components,
and each component keeps its minimum arrival time. The probability that two bags match on a component is therefore
exactly their weighted Jaccard similarity. A shingle's processes form a binary tree over its weight, and a node is
pruned when its first point is too late to affect the signature. The cost per shingle is thus roughly logarithmic
in its weight, and a long text needs little more than one hash per shingle.

All randomness comes from hashing the shingle and the tree node, and times are integers, so signatures
are deterministic regardless of how texts are batched.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    hash_words,
)

TICKS_PER_UNIT = 1 << 36
POINTS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Bags:
    """Shingle multisets for a batch of texts, stored as a flat array with ``sizes[i]`` sorted hashes for text ``i``."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Build shingles of ``shingle_size`` lower-cased words. Shorter or empty texts produce a single shingle."""
        hashes, word_counts = hash_words(pc.utf8_lower(texts))
        offsets = counts_to_offsets(word_counts + shingle_size)
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = hashes
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(shingle_size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + offsets[-1]]
        sizes = np.maximum(word_counts - shingle_size + 1, 1)
        bags = cls(rolling_hashes[concat_ranges(offsets[:-1], sizes)], sizes)
        for bag in bags.each():
            bag.sort()
        return bags

    def each(self) -> list[np.ndarray]:
        """Return a view of the shingle hashes for each text."""
        return [
            self.shingles[start:end]
            for start, end in pairwise(counts_to_offsets(self.sizes).tolist())
        ]

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and weight (occurrence count) of each distinct shingle in each text."""
        is_first = np.concatenate([[True], self.shingles[1:] != self.shingles[:-1]])
        is_first[counts_to_offsets(self.sizes)[:-1]] = True
        starts = np.flatnonzero(is_first)
        return (
            counts_to_segment_ids(self.sizes)[starts],
            self.shingles[starts],
            np.diff(starts, append=len(is_first)),
        )

    def numbered(self) -> np.ndarray:
        """Return a distinct hash per shingle occurrence, so multiset intersection reduces to set intersection."""
        return mix64(self.shingles) + concat_ranges(0, self.weighted()[2]).astype(
            np.uint64
        )


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute a signature matrix with one row of ``num_hashes`` components per bag.

    Points are sampled up to a time horizon that completes most signatures and is doubled for the incomplete ones.
    """
    bag_ids, shingles, weights = bags.weighted()
    signatures = np.full((len(bags.sizes), num_hashes), np.iinfo(np.int64).max)
    horizon = np.ceil(
        num_hashes * (np.log(num_hashes) + 2) * TICKS_PER_UNIT / bags.sizes
    ).astype(np.int64)
    while len(bag_ids):
        indices, seeds, times = _init_unit_processes(
            shingles, weights, horizon[bag_ids]
        )
        _draw_points(signatures, bag_ids[indices], seeds, times, horizon)
        is_incomplete = signatures.max(axis=1) >= horizon
        bag_ids, shingles, weights = _apply_mask(
            is_incomplete[bag_ids], bag_ids, shingles, weights
        )
        horizon[is_incomplete] *= 2
    return signatures


def _init_unit_processes(
    shingles: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the shingle index, seed and first arrival time of each unit-weight process starting before its horizon.

    Root nodes cover the weight intervals (0, 1], (1, 2], (2, 4] and so on, each with a rate equal to its width.
    On a split, a random child inherits the parent's first arrival time and the other adds an exponential wait to it.
    """
    root_counts = np.frexp(weights - 1)[1] + 1
    indices = counts_to_segment_ids(root_counts)
    high = 1 << concat_ranges(0, root_counts)
    low = high >> 1
    times = _exponential_wait_time(
        mix64(~_node_seed(shingles[indices], low, high))
    ) // (high - low)
    leaves = []
    while len(indices):
        is_active = (times < horizon[indices]) & (low < weights[indices])
        indices, low, high, times = _apply_mask(is_active, indices, low, high, times)
        seeds = _node_seed(shingles[indices], low, high)
        is_leaf = high - low == 1
        leaves.append(_apply_mask(is_leaf, indices, seeds, times))
        indices, low, high, times, seeds = _apply_mask(
            ~is_leaf, indices, low, high, times, seeds
        )
        mid, random_bits = (low + high) >> 1, mix64(seeds)
        next_times = times + _exponential_wait_time(random_bits) // (mid - low)
        left_first = random_bits & 1 == 1
        times = np.concatenate(
            [
                np.where(left_first, times, next_times),
                np.where(left_first, next_times, times),
            ]
        )
        indices = np.tile(indices, 2)
        low = np.concatenate([low, mid])
        high = np.concatenate([mid, high])
    return [np.concatenate(parts) for parts in zip(*leaves)]


def _draw_points(
    signatures: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Sample unit processes up to their bag's horizon, updating ``signatures``. The stride grows as fewer remain."""
    num_hashes, num_drawn = signatures.shape[1], 0
    while len(bag_ids):
        stride = min(max(POINTS_PER_STEP // len(bag_ids), 1), num_drawn + 1)
        random_bits = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(num_drawn, num_drawn + stride, dtype=np.uint64)[:, None]
        )
        waits = _exponential_wait_time(random_bits)
        next_times = times + np.cumsum(waits, axis=0)
        component = ((random_bits & 0xFFFF) * num_hashes >> 16).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            (bag_ids * num_hashes + component).ravel(),
            (next_times - waits).ravel(),
        )
        bag_ids, seeds, times = _apply_mask(
            next_times[-1] < horizon[bag_ids], bag_ids, seeds, next_times[-1]
        )
        num_drawn += stride


def _node_seed(shingles: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Derive a seed per shingle and tree node. Midpoints are unique, so ``low + high`` identifies the node."""
    return mix64(shingles + (low + high).view(np.uint64))


def _exponential_wait_time(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 48 bits of each value to an exponential waiting time with mean ``TICKS_PER_UNIT``."""
    return (
        np.log(((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48) * -TICKS_PER_UNIT
    ).astype(np.int64)


def _apply_mask(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [array[indices] for array in arrays]
