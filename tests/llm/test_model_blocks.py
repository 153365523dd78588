"""Test the language model's storage size, block serialization, hashing and sharding. All texts are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm.batches import hash_words_fast
from scoreloom.llm.blocks import (
    Block,
    from_batches,
    in_shard_range,
    hash_to_shard,
    to_batches,
)
from scoreloom.llm.gram_shards import WINDOWS, count
from scoreloom.llm.kneser_ney import KneserNey
from scoreloom.operators.scratch import ScratchFolder
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents

INT64_BOUNDARY_VALUES = [-(2**63), -1, 0, 1, 2**63 - 1]


def test_stored_model_uses_under_ten_bytes_per_ngram(spark):
    words = (
        np.random.default_rng(0).integers(5_000, size=(200, 1_000)).astype(str).tolist()
    )
    ngrams = {
        tuple(text[i : i + length])
        for text in words
        for length in (1, 2, 3)
        for i in range(len(text))
    }
    with ScratchFolder(spark) as scratch_dir:
        model = KneserNey.train(
            documents(spark, [" ".join(text) for text in words]), 3, scratch_dir
        )
        stored_bytes = sum(
            Path(uri.removeprefix("file:")).stat().st_size
            for uri in model.grams.inputFiles()
        )
    assert stored_bytes < 10 * len(ngrams)


def test_word_hashes_are_consistent_and_collision_free():
    similar_words = [
        "a" * i + char + "a" * (size - i)
        for size in range(70)
        for i in range(size)
        for char in "ab\0"
    ]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        " ".join(similar_words),
        "",
        "\x08\t\x0e\r\x1f !",
        "\v".join(similar_words),
        "a",
        "a",
    ]
    words = [brute_force.WORD_PATTERN.findall(text) for text in texts]
    keys, counts = hash_words_fast(pa.array(["cut off", *texts])[1:])
    pairs = set(zip(sum(words, []), keys.tolist(), strict=True))
    assert counts.tolist() == list(map(len, words))
    assert (
        len(pairs) == len({word for word, _ in pairs}) == len({key for _, key in pairs})
    )


def test_block_serialization_round_trip():
    arrays = [INT64_BOUNDARY_VALUES, [], list(range(1_000))]
    (block,) = from_batches(
        to_batches([Block(3, 2, [np.array(values, np.int64) for values in arrays], 1)])
    )
    assert (block.shard, block.kind, block.sender) == (3, 2, 1)
    assert [values.tolist() for values in block.arrays] == arrays


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_each_key_belongs_only_to_its_assigned_shard(shards):
    boundaries = [
        ((shard << 32) // shards - 2**31 + offset) << 32
        for shard in range(1, shards)
        for offset in (0, 1)
    ]
    keys = np.array(
        [
            *INT64_BOUNDARY_VALUES,
            *boundaries,
            *(boundary - 1 for boundary in boundaries),
        ],
        np.int64,
    )
    for shard in range(shards):
        assert (
            in_shard_range(keys, range(shard, shard + 1), shards).tolist()
            == (hash_to_shard(keys, shards) == shard).tolist()
        )


def test_incremental_aggregation_preserves_window_counts(monkeypatch):
    monkeypatch.setattr("scoreloom.llm.gram_shards.WINDOWS_AT_ONCE", 3)
    aggregated, _ = count(
        0, [Block(0, WINDOWS, np.array([[5, 6], [7, 7], [1, 2]]))] * 5
    )
    vocabulary, first_indices, second_indices, counts = aggregated.arrays
    assert list(zip(vocabulary[first_indices], vocabulary[second_indices], counts)) == [
        (5, 7, 5),
        (6, 7, 10),
    ]
