"""Wrapper around a ``tokenizers`` tokenizer that processes each distinct word once instead of every full text."""

import re
from collections.abc import Callable
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scoreloom.llm.batches import to_list_array, counts_to_offsets, utf8_bytes
from scoreloom.llm.word_cache import WordCache

WORDS_PER_CALL = 1_000
PUNCTUATION_MARKS = b".,\n"
VALIDATION_TEXT = "It's  12,5 words, e.g. these.\nAnd\n\n (more) \N{NO-BREAK SPACE} x"

PerWordFunction = Callable[[pa.Array], pa.ListArray]


def load_validated_tokenizer(tokenizer_file: str) -> str:
    """Return the contents of a tokenizer file, raising ``ValueError`` if its tokens can span word boundaries."""
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = WordTokenizer(content)
    added_tokens = tokenizer.whole.get_added_tokens_decoder().values()
    if (
        tokenizer.whole.pre_tokenizer is None
        or any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        or any(re.search(r"[\s.,]", token.content) for token in added_tokens)
        or tokenizer.ids(pa.array([VALIDATION_TEXT]))[0].as_py()
        != tokenizer.whole.encode(VALIDATION_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{tokenizer_file} does not tokenise each word on its own.")
    return content


class WordTokenizer:
    """Caching tokenizer. ``ids`` and ``pre_tokens`` return a list per text in a batch, without truncation or padding."""

    def __init__(self, content: str):
        self.whole = Tokenizer.from_str(content)
        self.whole.no_truncation()
        self.whole.no_padding()
        added_tokens = self.whole.get_added_tokens_decoder().values()
        self._added = {token.content for token in added_tokens}
        self._raw_added = _compile_token_pattern(
            [token.content for token in added_tokens if not token.normalized]
        )
        self._normalised_added = _compile_token_pattern(
            [token.content for token in added_tokens if token.normalized]
        )
        self._normalise = (
            self.whole.normalizer.normalize_str
            if self.whole.normalizer is not None
            else str
        )
        self._pre_tokenizer = self.whole.pre_tokenizer
        self.ids = WordCache(
            partial(self._each_word, self._encode_apart, self._encode_joined),
            PUNCTUATION_MARKS,
        )
        self.pre_tokens = WordCache(
            partial(self._each_word, self._split_apart, self._split_joined),
            PUNCTUATION_MARKS,
        )

    def piece_counts(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of subword tokens the model produces for each pre-token."""
        tokenise = self.whole.model.tokenize
        texts = pre_tokens.to_numpy(zero_copy_only=False)
        return pa.array(
            [1 if text in self._added else len(tokenise(text)) for text in texts],
            pa.int32(),
        )

    def _each_word(
        self, separate_fn: PerWordFunction, joined_fn: PerWordFunction, words: pa.Array
    ) -> pa.ListArray:
        """Tokenise words, concatenating those that cannot merge, as ``tokenizers`` is much faster on one long text."""
        is_byte_level = self.whole.normalizer is None and isinstance(
            self._pre_tokenizer, ByteLevel
        )
        if not is_byte_level or any(map(str.isalpha, self._added)):
            return separate_fn(words)
        is_joinable = np.asarray(pc.match_substring_regex(words, r"^ \pL+$"))
        tokens = pa.concat_arrays(
            [
                separate_fn(words.filter(~is_joinable)),
                joined_fn(words.filter(is_joinable)),
            ]
        )
        return tokens.take(
            np.argsort(np.argsort(is_joinable, kind="stable"), kind="stable")
        )

    def _encode_apart(self, words: pa.Array) -> pa.ListArray:
        ids, token_counts = [], []
        for batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            encoding = self.whole.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            token_counts += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, np.int32), np.array(token_counts, np.int64))

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and recover their boundaries from byte-level token lengths (one char per byte)."""
        texts = map(
            "".join, batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        )
        encodings = (
            self.whole.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_offsets = counts_to_offsets(self._token_lengths[ids])
        word_offsets = utf8_bytes(words)[1]
        if token_offsets[-1] != word_offsets[-1]:
            return self._encode_apart(words)
        return to_list_array(ids, np.diff(np.searchsorted(token_offsets, word_offsets)))

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        vocabulary = self.whole.get_vocab()
        return np.bincount(list(vocabulary.values()), [*map(len, vocabulary)]).astype(
            np.int64
        )

    def _split_joined(self, words: pa.Array) -> pa.ListArray:
        texts = map(
            "".join, batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
        )
        pre_tokens = [
            pre_token
            for text in texts
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]
        if len(pre_tokens) != len(words):
            return self._split_apart(words)
        return to_list_array(
            pa.array(pre_tokens, pa.string()), np.ones(len(words), np.int64)
        )

    def _split_apart(self, words: pa.Array) -> pa.ListArray:
        splits = [self._split(word) for word in words.to_numpy(zero_copy_only=False)]
        return to_list_array(
            pa.array([*chain.from_iterable(splits)], pa.string()),
            np.array([*map(len, splits)], np.int64),
        )

    def _split(self, word: str) -> list[str]:
        """Pre-tokenise a word. Added tokens stay intact and are matched before or after normalisation as configured."""
        pre_tokens = []
        for raw_index, raw in enumerate(self._raw_added.split(word)):
            parts = (
                ["", raw]
                if raw_index % 2
                else self._normalised_added.split(self._normalise(raw))
            )
            for part_index, part in enumerate(parts):
                if part_index % 2:
                    pre_tokens.append(part)
                elif part:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part)
                    ]
        return pre_tokens


def _compile_token_pattern(tokens: list[str]) -> re.Pattern:
    return re.compile(
        "("
        + ("|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or r"\A(?!)")
        + ")"
    )
