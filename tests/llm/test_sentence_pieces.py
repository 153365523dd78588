"""Tests that Viterbi encoding and decoding match the ``sentencepiece`` package exactly."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from scoreloom.llm import queries
from scoreloom.llm.sentence_pieces import PieceModel, decode_pieces
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    read_document_texts,
)

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def read_model(model_file):
    return sentencepiece_model_pb2.ModelProto.FromString(Path(model_file).read_bytes())


@cache
def both(model_file, kind="BPE", byte_fallback=True):
    """Return the reference processor and a ``PieceModel``, both loaded as the given model type."""
    model = read_model(model_file)
    model.trainer_spec.model_type = getattr(model.trainer_spec, kind)
    model.trainer_spec.byte_fallback = byte_fallback
    for entry in model.pieces:
        if entry.type == entry.BYTE and not byte_fallback:
            entry.type = entry.CONTROL
        if kind == "UNIGRAM":
            entry.score = max(entry.score, -40_000) // 64 - 100
    model_bytes = model.SerializeToString()
    return SentencePieceProcessor(model_proto=model_bytes), PieceModel(model_bytes)


def assert_matches_sentencepiece(texts, *model_args):
    reference, model = both(*model_args)
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_edge_case_texts_match_reference(piece_model, kind, byte_fallback):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁a ▁ b▁",
        generate_text(1, 500),
        generate_text(2, 500).replace(" ", ""),
    ]
    assert_matches_sentencepiece(texts, piece_model, kind, byte_fallback)


def test_all_pieces_and_adjacent_pairs_match_reference(piece_model):
    pieces = [entry.piece for entry in read_model(piece_model).pieces]
    assert_matches_sentencepiece(
        [*pieces, *map("".join, zip(pieces, pieces[1:]))], piece_model
    )


@property_test_settings
@given(texts=st.lists(st.text() | st.text("aaeeinnrst  \n.,-=é"), max_size=8))
def test_arbitrary_texts_match_reference(piece_model, texts):
    assert_matches_sentencepiece(texts, piece_model)


def test_full_cache_does_not_affect_results(piece_model, monkeypatch):
    monkeypatch.setattr("scoreloom.llm.word_cache.MAX_CACHED_WORDS", 10)
    monkeypatch.setattr("scoreloom.llm.sentence_pieces.SEARCH_CHARACTERS", 50)
    for seed in range(3):
        assert_matches_sentencepiece([generate_text(seed, 200)], piece_model)


def test_decodes_nulls_special_ids_and_invalid_utf8(spark, piece_model):
    rows = [
        (1, None, "old"),
        (2, [1, 330, None, 2], "old"),
        (3, [3 + 0xE2, 3 + 0x82], "old"),
        (4, [0], "old"),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids array<bigint>, decoded string"),
        piece_model,
    )
    assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
        (1, ""),
        (2, "A"),
        (3, "��"),
        (4, " ⁇ "),
    ]


def test_rejects_model_with_pieces_spanning_words(piece_model):
    model = read_model(piece_model)
    model.pieces.add(piece="of▁the", score=-1)
    with pytest.raises(ValueError, match="space"):
        PieceModel(model.SerializeToString())


def test_query_matches_reference_and_round_trips(spark, sample_dir, piece_model):
    rows, (reference, _) = collect_by_doc_id(
        queries.sentence_piece_ids(spark, sample_dir)
    ), both(piece_model)
    assert {
        doc_id: (row["ids"], row["round_trip"]) for doc_id, row in rows.items()
    } == {
        doc_id: (reference.encode(text), True)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
