"""Batched Viterbi search for segmenting words into subword pieces.

A unigram model scores a path by its pieces. A BPE model has no such scores, but its output is the unique path
on which every adjacent pair, encoded on its own, yields the same two pieces (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The same search finds it by scoring all other transitions as negative infinity.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np

from scoreloom.llm.batches import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

NO_PIECE = -1
PAIR_CACHE_BITS = 20

StepScore = Callable[[np.ndarray, np.ndarray], np.ndarray]


def to_code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the words and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array(
        [*map(len, words)], np.int64
    )


def _search_sorted_keys(
    keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query key in the sorted ``keys`` and a mask of which were found."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return indices, keys[indices] == query_keys


class Lattice:
    """Finds the best segmentation into ``pieces``. ``step_score`` scores each piece given its predecessor."""

    def __init__(
        self, pieces: Mapping[str, int], unknown_id: int, step_score: StepScore
    ):
        # Index every suffix of each piece so that a right-to-left search can stop at the first miss.
        suffixes = {
            piece[start:]: NO_PIECE for piece in pieces for start in range(len(piece))
        } | dict(pieces)
        codes, lengths = to_code_points(list(suffixes))
        ends = counts_to_offsets(lengths)[1:]
        keys = np.zeros(len(suffixes), np.uint64)
        for lookback in range(lengths.max()):
            active = lengths > lookback
            keys[active] = mix64(
                keys[active] + GOLDEN_GAMMA + codes[ends[active] - 1 - lookback]
            )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = np.array(list(suffixes.values()), np.int32)[order]
        self._unknown = unknown_id
        self._step_score = step_score

    def best_paths(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ordered piece ids of non-empty words, each piece's last character index, and counts per word."""
        edges = self._edges(codes, lengths)
        starts, sizes = self._stretches(edges)
        scores = np.zeros(len(codes), np.float32)
        last_piece = np.full(len(codes), NO_PIECE, np.int32)
        piece_length = np.zeros(len(codes), np.int32)
        # Spans are sorted longest first, so those active at a position form a prefix and can be updated as one array.
        for position, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes[0])).tolist()
        ):
            cursors = starts[:n_active] + position
            candidates = edges[: position + 1, cursors]
            lookback, span = np.nonzero(candidates != NO_PIECE)
            prev_end = cursors[span] - lookback - 1
            is_first = lookback == position
            totals = np.full(candidates.shape, -np.inf, np.float32)
            step_scores = self._step_score(
                np.where(is_first, NO_PIECE, last_piece[prev_end]),
                candidates[lookback, span],
            )
            totals[lookback, span] = (
                np.where(is_first, 0, scores[prev_end]) + step_scores
            )
            best = len(totals) - 1 - totals[::-1].argmax(axis=0)
            selected = best, np.arange(n_active)
            scores[cursors], last_piece[cursors], piece_length[cursors] = (
                totals[selected],
                candidates[selected],
                best + 1,
            )

        is_piece_end = np.zeros(len(codes), bool)
        cursors = starts + sizes - 1
        while len(cursors):
            is_piece_end[cursors] = True
            cursors = cursors - piece_length[cursors]
            cursors, starts = cursors[cursors >= starts], starts[cursors >= starts]
        return (
            last_piece[is_piece_end],
            np.flatnonzero(is_piece_end),
            segment_sums(is_piece_end, lengths),
        )

    def _edges(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a matrix whose ``[k, i]`` entry is the id of the piece of length ``k + 1`` ending at index ``i``."""
        offset_in_word = concat_ranges(0, lengths)
        ends = np.arange(len(codes))
        keys, edges = np.zeros(len(codes), np.uint64), []
        while len(ends):
            keys = mix64(keys + GOLDEN_GAMMA + codes[ends - len(edges)])
            indices, found = _search_sorted_keys(self._keys, keys)
            edges.append(np.full(len(codes), NO_PIECE, np.int32))
            edges[-1][ends] = np.where(found, self._pieces[indices], NO_PIECE)
            active = np.flatnonzero(found & (offset_in_word[ends] >= len(edges)))
            ends, keys = ends[active], keys[active]
        edges[0][edges[0] == NO_PIECE] = self._unknown
        return np.stack(edges)

    @staticmethod
    def _stretches(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split words at boundaries that no piece crosses and return the span starts and sizes, longest first."""
        is_crossed = np.zeros(edges.shape[1], bool)
        has_longer_piece = np.zeros(edges.shape[1], bool)
        for lookback in range(len(edges) - 1, 0, -1):
            has_longer_piece |= edges[lookback] != NO_PIECE
            is_crossed[: len(is_crossed) - lookback + 1] |= has_longer_piece[
                lookback - 1 :
            ]
        starts = np.flatnonzero(~is_crossed)
        sizes = np.diff(starts, append=len(is_crossed))
        order = np.argsort(-sizes, kind="stable")
        return starts[order], sizes[order]


class MergeOrder:
    """Determines which BPE pieces can be adjacent by replaying their merge sequences together."""

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        max_steps = max(map(len, pieces))
        # State before each merge step of a piece: the score of that merge, and the ids of the first and last parts.
        self._next = np.full((self._size, max_steps), -np.inf, np.float32)
        self._first = np.repeat(np.arange(self._size)[:, None], max_steps, axis=1)
        self._last = self._first.copy()
        priority = {
            piece: float(scores[piece_id]) for piece, piece_id in pieces.items()
        }
        self.reachable = {
            piece: piece_id
            for piece, piece_id in pieces.items()
            if self._replay(piece, pieces, priority)
        }
        merges = {-1: -np.inf} | {
            pieces[piece[:split]] * self._size + pieces[piece[split:]]: priority[piece]
            for piece in pieces
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs, self._pair_scores = map(np.array, zip(*sorted(merges.items())))
        self._verdicts = np.full(1 << PAIR_CACHE_BITS, np.iinfo(np.int64).min)

    def _replay(
        self, piece: str, pieces: Mapping[str, int], priority: Mapping[str, float]
    ) -> bool:
        """Record the merges that build the piece from its characters. Return False if they do not produce it."""
        piece_id, parts = pieces[piece], list(piece)
        if not pieces.keys() >= set(parts):
            raise ValueError(
                f"The piece {piece!r} has a character that is no piece itself."
            )
        for step in range(len(piece) - 1):
            merge_scores = [priority.get(a + b, -np.inf) for a, b in pairwise(parts)]
            if (best_score := max(merge_scores)) == -np.inf:
                return False
            self._next[piece_id, step] = best_score
            self._first[piece_id, step], self._last[piece_id, step] = (
                pieces[parts[0]],
                pieces[parts[-1]],
            )
            i = merge_scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return True

    def step_score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where ``right`` may follow ``left``, otherwise negative infinity. Recent results are cached."""
        pairs = left.astype(np.int64) * self._size + right
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> (64 - PAIR_CACHE_BITS)).view(
            np.int64
        )
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = self._verdicts[slots[misses]] = 2 * pairs[
                misses
            ] + self._stay_apart(left[misses], right[misses])
        return np.where(entries & 1, np.float32(0), -np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True for pairs where no cross-boundary merge ever ranks first. Ties go to the leftmost merge."""
        is_valid = np.ones(len(left), bool)
        rows = np.flatnonzero(left != NO_PIECE)
        max_steps = self._next.shape[1]
        left_idx = left[rows] * max_steps
        right_idx = right[rows] * max_steps
        while len(rows):
            left_score = self._next.take(left_idx)
            right_score = self._next.take(right_idx)
            indices, found = _search_sorted_keys(
                self._pairs,
                self._last.take(left_idx) * self._size + self._first.take(right_idx),
            )
            merges_across = (
                found
                & (self._pair_scores[indices] > left_score)
                & (self._pair_scores[indices] >= right_score)
            )
            is_valid[rows[merges_across]] = False
            active = ~merges_across & (np.maximum(left_score, right_score) > -np.inf)
            left_idx = (left_idx + (left_score >= right_score))[active]
            right_idx = (right_idx + (left_score < right_score))[active]
            rows = rows[active]
        return is_valid
