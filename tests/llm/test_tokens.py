"""Tests that token counts and token files match full-text encoding with the ``tokenizers`` package."""

import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from scoreloom.llm import queries
from scoreloom.llm.token_counts import count_tokens
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.word_tokenizer import WordTokenizer, load_validated_tokenizer
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [*EDGE_CASE_TEXTS, *[generate_text(seed, 150) for seed in range(20)]]
TEXT_FRAGMENTS = [
    *"ab Zé1.,'\n\t\r\x1f\x85\xa0\u2003\u3000漢",
    "'s",
    "'ll",
    "  ",
    " a",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@cache
def load(path):
    return Tokenizer.from_file(path), WordTokenizer(load_validated_tokenizer(path))


def encode_text(path, text):
    return load(path)[0].encode(text, add_special_tokens=False).ids


def write_modified_tokenizer(path, output_dir, modify_config):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    modify_config(config)
    (output_dir / "changed.json").write_text(json.dumps(config))
    return str(output_dir / "changed.json")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    path = queries.tokenizer_path(name)
    batch = pa.array(texts, pa.string())
    word_tokenizer = load(path)[1]
    expected = [encode_text(path, text) for text in texts]
    assert word_tokenizer.ids(batch).to_pylist() == expected
    counts = [
        sum(word_tokenizer.piece_counts(pre_tokens.values).to_pylist())
        for pre_tokens in word_tokenizer.pre_tokens(batch)
    ]
    assert counts == [len(ids) for ids in expected]


def test_matches_added_token_inside_word(byte_tokenizer, tmp_path):
    path = write_modified_tokenizer(
        byte_tokenizer,
        tmp_path,
        lambda config: config["added_tokens"][0].update(content="kalo"),
    )
    word_tokenizer = load(path)[1]
    text = "one mikaloren word"
    counts = word_tokenizer.piece_counts(
        word_tokenizer.pre_tokens(pa.array([text])).flatten()
    )
    assert word_tokenizer.ids(pa.array([text])).to_pylist() == [encode_text(path, text)]
    assert sum(counts.to_pylist()) == len(encode_text(path, text))


def test_rejects_tokenizer_that_crosses_word_boundaries(byte_tokenizer, tmp_path):
    path = write_modified_tokenizer(
        byte_tokenizer,
        tmp_path,
        lambda config: config["added_tokens"][0].update(lstrip=True),
    )
    with pytest.raises(ValueError, match="each word"):
        load_validated_tokenizer(path)


@pytest.mark.parametrize(
    ("name", "max_frequent"),
    [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[0], 40), (TOKENIZER_FILES[1], 9_999)],
)
def test_counts_are_independent_of_broadcast_limit(
    spark, monkeypatch, name, max_frequent
):
    monkeypatch.setattr("scoreloom.llm.token_counts.MAX_FREQUENT", max_frequent)
    path = queries.tokenizer_path(name)
    assert collect_sorted_tuples(count_tokens(documents(spark, TEXTS), path)) == [
        (doc_id, len(text.encode()), len(encode_text(path, text)))
        for doc_id, text in enumerate(TEXTS)
    ]


def test_ignores_tokenizer_truncation_config(byte_tokenizer, tmp_path):
    truncation = {
        "direction": "Right",
        "max_length": 4,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    path = write_modified_tokenizer(
        byte_tokenizer, tmp_path, lambda config: config.update(truncation=truncation)
    )
    assert load(path)[1].ids(pa.array(TEXTS[-1:])).to_pylist() == [
        encode_text(byte_tokenizer, TEXTS[-1])
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_support_numpy_memmap(
    spark, byte_tokenizer, tmp_path, as_if_large, monkeypatch, end_id, dtype
):
    monkeypatch.setattr("scoreloom.llm.token_files.BATCH_BYTES", 1_000)
    monkeypatch.setattr("scoreloom.llm.token_files.TOKENS_PER_READ", 500)
    texts = {7 - 3 * i: text for i, text in enumerate(TEXTS)}
    output_dir = tmp_path / "100% tokens"
    expected = {
        doc_id: [*encode_text(byte_tokenizer, texts[doc_id]), end_id]
        for doc_id in sorted(texts)
    }
    manifest = write_token_files(
        documents(spark, texts), str(output_dir), byte_tokenizer, end_id
    )
    assert manifest["dtype"] == dtype and len(manifest["shards"]) > 1

    actual, start_offsets = {}, []
    for shard in manifest["shards"]:
        tokens, offsets, doc_ids = (
            np.memmap(output_dir / f"{shard['name']}.{extension}", file_dtype, "r")
            for extension, file_dtype in [
                ("tokens", dtype),
                ("offsets", "<u8"),
                ("doc_ids", "<i8"),
            ]
        )
        actual |= {
            doc_id: tokens[start:end].tolist()
            for doc_id, start, end in zip(doc_ids, offsets, offsets[1:])
        }
        start_offsets += (offsets[:-1] + shard["base"]).tolist()
    assert list(actual.items()) == list(expected.items())
    assert (
        start_offsets == list(accumulate(map(len, expected.values()), initial=0))[:-1]
    )

    (output_dir / "00000000-of-a-lost-attempt.tokens").write_bytes(b"torn")
    assert (
        collect_column_by_doc_id(read_token_files(spark, str(output_dir)), "ids")
        == expected
    )


def test_rejects_overwrite_and_detects_corrupt_shard(spark, byte_tokenizer, tmp_path):
    write_token_files(documents(spark, TEXTS), str(tmp_path), byte_tokenizer, 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, TEXTS), str(tmp_path), byte_tokenizer, 2)
    next(tmp_path.glob("*.tokens")).write_bytes(b"torn")
    with pytest.raises(PythonException, match="sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_counts_query_matches_reference(spark, sample_dir, byte_tokenizer):
    texts = read_document_texts(sample_dir).items()
    sizes = {
        doc_id: (len(text.encode()), len(encode_text(byte_tokenizer, text)))
        for doc_id, text in texts
    }
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in sorted(sizes.items())
    ]
    assert (
        collect_sorted_tuples(
            queries.token_counts(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_token_file_index_query_matches_reference(spark, sample_dir, byte_tokenizer):
    start, expected = 0, []
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        ids = np.array([*encode_text(byte_tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_tuples(
            queries.token_file_index(spark, sample_dir),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )
