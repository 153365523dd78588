"""Word-level tokenisation cache: split texts at safe token boundaries and cache the tokens of frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.batches import to_list_array, segment_sums, utf8_bytes

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 64
SPACE = ord(" ")


def split_into_words(
    texts: pa.Array, marks: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words (zero-copy and lossless) and return the words and the word count per text.

    Splits before each space that follows a non-whitespace character, so consecutive spaces stay attached
    to the next word. Also splits between an ASCII letter and any of the ASCII characters in ``marks``.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == SPACE)
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace starts with lead byte C2, E1, E2 or E3.
    is_boundary[spaces] = (
        (prev1 > SPACE) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    for mark in marks:
        positions = np.flatnonzero(data[1:] == mark)
        is_boundary[positions + 1] = (data[positions] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(boundaries, offsets))


class WordCache:
    """LFU cache around ``tokenise``, which maps each word to a token list and is applied only to cache misses."""

    def __init__(
        self, tokenise: Callable[[pa.Array], pa.ListArray], marks: bytes = b""
    ):
        self._tokenise, self._marks = tokenise, marks
        self._words = pa.array([], pa.large_string())
        self._tokens = tokenise(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return one token list per text by concatenating the tokens of its words."""
        words, word_counts = split_into_words(texts, self._marks)
        encoded = words.dictionary_encode()
        tokens = self._tokens_of(
            encoded.dictionary, np.bincount(encoded.indices.to_numpy())
        ).take(encoded.indices)
        return to_list_array(
            tokens.flatten(),
            segment_sums(tokens.value_lengths().to_numpy(), word_counts),
        )

    def _tokens_of(
        self, distinct_words: pa.Array, frequencies: np.ndarray
    ) -> pa.ListArray:
        """Return each word's tokens, caching misses. Hashes the batch, not the cache, as a smaller table is faster."""
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[hits]] = hits
        new_words = distinct_words.filter(is_miss := cache_indices < 0)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._tokens = pa.concat_arrays([self._tokens, self._tokenise(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += frequencies
        tokens = self._tokens.take(cache_indices)
        if (
            len(self._words) > MAX_CACHED_WORDS
            or self._words.nbytes > MAX_CACHED_WORDS * MAX_CACHED_WORD_BYTES
        ):
            self._forget()
        return tokens

    def _forget(self) -> None:
        """Evict oversized words, then the least frequently used until a quarter of the capacity is free."""
        keep = np.flatnonzero(
            np.diff(utf8_bytes(self._words)[1]) <= MAX_CACHED_WORD_BYTES
        )
        capacity = MAX_CACHED_WORDS
        keep = np.sort(
            keep[
                np.argsort(-self._uses[keep], kind="stable")[: capacity - capacity // 4]
            ]
        )
        self._words, self._tokens, self._uses = (
            self._words.take(keep),
            self._tokens.take(keep),
            self._uses[keep],
        )
