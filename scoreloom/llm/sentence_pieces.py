"""Encode and decode a corpus with SentencePiece unigram or BPE models.

Each task splits its texts into words, encodes uncached words with a batched Viterbi search, and assembles
the documents using array lookups. No shuffle is required. The ``sentencepiece`` package is used only to
parse the model file and apply its normalisation rules.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from scoreloom.llm.batches import (
    MEGABYTE,
    to_list_array,
    split_batches_by_size,
    cache_per_worker,
    chunk_bounds,
    segment_sums,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.piece_lattice import Lattice, MergeOrder, to_code_points
from scoreloom.llm.word_cache import WordCache

BATCH_BYTES = 4 * MEGABYTE
SEARCH_CHARACTERS = 1 << 18
SPACE_SIGN = "▁"
UNKNOWN_PENALTY = 10


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Return each document's token ``ids`` (without BOS or EOS) and ``n_tokens``. Null or empty text has no tokens.

    If ``verify`` is set, the same task decodes the ids, and ``round_trip`` indicates whether the result exactly
    matches the input. See the package docstring for how duplicate and missing document ids are handled.
    """
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, _load_validated_model(model_file)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            ids = get_model().encode(batch["text"])
            verify_columns = (
                {"round_trip": pc.equal(get_model().decode(ids), batch["text"])}
                if verify
                else {}
            )
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    **verify_columns,
                }
            )

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return select_texts(docs).mapInArrow(encode_partition, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null array decodes to an empty string. Control ids and null elements are skipped, each invalid UTF-8
    byte becomes a replacement character, and an id outside the vocabulary raises an error.
    """
    get_model = cache_per_worker(
        encoded.sparkSession, PieceModel, _load_validated_model(model_file)
    )
    df = encoded.drop("decoded").withColumn(
        "ids", encoded["ids"].cast(ArrayType(IntegerType()))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), BATCH_BYTES // 4
            ):
                chunk = batch.slice(start, end - start)
                yield chunk.append_column("decoded", get_model().decode(chunk["ids"]))

    return df.mapInArrow(
        decode_partition, StructType([*df.schema, StructField("decoded", StringType())])
    )


def _load_validated_model(model_file: str) -> bytes:
    content = Path(model_file).read_bytes()
    PieceModel(content)
    return content


class PieceModel:
    """A SentencePiece model whose pieces never cross word boundaries."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._model = model = sentencepiece_model_pb2.ModelProto.FromString(content)
        self._pieces = {
            entry.piece: piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == entry.NORMAL
        }
        if model.trainer_spec.model_type not in (
            model.trainer_spec.UNIGRAM,
            model.trainer_spec.BPE,
        ):
            raise ValueError("Only unigram and BPE models are supported.")
        if any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if any(SPACE_SIGN in piece.lstrip(SPACE_SIGN) for piece in self._pieces):
            raise ValueError(
                "Models with pieces that hold a space after a word are not supported."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._processor.normalize(text).replace(SPACE_SIGN, " ")
            for text in texts.to_pylist()
        ]
        return self._cache(pa.array(normalised, pa.large_string()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        surfaces = self._surfaces.take(ids.flatten()).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(surfaces, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pa.array(
            [self._as_text(content) for content in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _cache(self) -> WordCache:
        chars_after_letter = {
            piece[i]
            for piece in self._pieces
            for i in range(1, len(piece))
            if piece[i - 1].isalpha()
        }
        return WordCache(
            self._encode_words,
            bytes(byte for byte in b".,\n" if chr(byte) not in chars_after_letter),
        )

    @cached_property
    def _lattice(self) -> Lattice:
        pieces = {
            piece.replace(SPACE_SIGN, " "): piece_id
            for piece, piece_id in self._pieces.items()
        }
        scores = np.array([entry.score for entry in self._model.pieces], np.float32)
        unk_id = self._processor.unk_id()
        if self._model.trainer_spec.model_type == self._model.trainer_spec.BPE:
            merges = MergeOrder(pieces, scores)
            return Lattice(merges.reachable, unk_id, merges.step_score)
        scores[unk_id] = scores[list(pieces.values())].min() - UNKNOWN_PENALTY
        return Lattice(pieces, unk_id, lambda _, piece_id: scores[piece_id])

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            np.int32,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
        for start, end in chunk_bounds(
            pc.utf8_length(words).to_numpy(), SEARCH_CHARACTERS
        ):
            code_points, lengths = to_code_points(
                words[start:end].to_numpy(zero_copy_only=False).tolist()
            )
            ids, positions, counts = self._lattice.best_paths(code_points, lengths)
            encoded_chunks.append(
                self._with_unknowns_resolved(ids, code_points[positions], counts)
            )
        return pa.concat_arrays(encoded_chunks)

    def _with_unknowns_resolved(
        self, ids: np.ndarray, last_code_points: np.ndarray, counts: np.ndarray
    ) -> pa.ListArray:
        """Apply byte fallback to unknown characters if enabled; otherwise collapse consecutive unknowns into one id."""
        is_unknown = ids == self._processor.unk_id()
        if self._model.trainer_spec.byte_fallback:
            repeat_counts = 1 + is_unknown * np.searchsorted(
                [0x80, 0x800, 0x10000], last_code_points, side="right"
            )
            fallback_bytes = (
                last_code_points[is_unknown].tobytes().decode("utf-32-le").encode()
            )
            ids = np.repeat(ids, repeat_counts)
            ids[np.repeat(is_unknown, repeat_counts)] = self._byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        else:
            repeat_counts = ~(is_unknown & np.roll(is_unknown, 1))
            repeat_counts[np.cumsum(counts) - counts] = True
            ids = ids[repeat_counts]
        return to_list_array(ids, segment_sums(repeat_counts, counts))

    @cached_property
    def _surfaces(self) -> pa.Array:
        def get_surface_bytes(entry) -> bytes:
            if entry.type == entry.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            special_surfaces = {
                entry.CONTROL: "",
                entry.UNKNOWN: self._model.trainer_spec.unk_surface,
            }
            return special_surfaces.get(entry.type, entry.piece).encode()

        return pa.array(
            [get_surface_bytes(entry) for entry in self._model.pieces], pa.binary()
        )

    def _as_text(self, content: bytes) -> str:
        try:
            text = content.decode()
        except UnicodeDecodeError:
            text = re.sub(
                "[\udc80-\udcff]", "�", content.decode(errors="surrogateescape")
            )
        if self._model.normalizer_spec.remove_extra_whitespaces:
            text = text.lstrip(SPACE_SIGN)
        elif self._model.normalizer_spec.add_dummy_prefix:
            text = text.removeprefix(SPACE_SIGN)
        return text.replace(SPACE_SIGN, " ")
