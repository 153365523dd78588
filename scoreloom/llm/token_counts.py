"""Count tokens without materialising each document's token ids.

A tokenizer splits text into pre-tokens and then splits each one into pieces independently. Piece counts are
therefore computed once per distinct pre-token in the corpus, then weighted by frequency and summed per
document. Frequent pre-tokens would be hot keys in that join, so they are joined map-side against a broadcast
table. Only the rare ones are shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from scoreloom.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    counts_to_segment_ids,
    cache_per_worker,
    segment_sums,
)
from scoreloom.llm.corpus import select_most_frequent, select_texts
from scoreloom.llm.word_tokenizer import WordTokenizer, load_validated_tokenizer
from scoreloom.session import checkpoint

BATCH_BYTES = 4 * MEGABYTE

# The product of these limits caps the broadcast table of frequent pre-tokens at 8 MB.
MAX_FREQUENT = 1 << 17
MAX_FREQUENT_BYTES = 64

TERM_SCHEMA = (
    "doc_id bigint, pre_token string, frequency bigint, subtotal bigint, n_bytes bigint"
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's UTF-8 size ``n_bytes`` and token count ``n_tokens``, without adding special tokens.

    A special token that appears literally in the text counts as one token. Null or empty text has zero bytes
    and zero tokens. See the package docstring for how duplicate and missing document ids are handled.
    """
    texts = select_texts(docs)
    get_tokenizer = cache_per_worker(
        docs.sparkSession, WordTokenizer, load_validated_tokenizer(tokenizer_file)
    )
    vocabulary = checkpoint(_build_vocabulary(texts, get_tokenizer))
    short_terms = vocabulary.filter(octet_length("pre_token") <= MAX_FREQUENT_BYTES)
    frequent_terms = (
        select_most_frequent(short_terms, "occurrences", MAX_FREQUENT)
        .select("pre_token", "pieces")
        .toArrow()
    )
    terms = _count_terms(texts, get_tokenizer, frequent_terms).join(
        vocabulary.hint("merge"), "pre_token", "left"
    )
    token_count = col("subtotal") + col("frequency") * zeroifnull("pieces")
    return terms.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum(token_count).alias("n_tokens")
    )


def _build_vocabulary(
    texts: DataFrame, get_tokenizer: Callable[[], WordTokenizer]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` in the corpus and its number of ``pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            counts = get_tokenizer().pre_tokens(batch["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), names=["pre_token", "occurrences"])

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return get_tokenizer().piece_counts(pre_tokens)

    partial_counts = texts.select("text").mapInArrow(
        count_pre_tokens, "pre_token string, occurrences bigint"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.withColumn("pieces", count_pieces("pre_token"))


def _count_terms(
    texts: DataFrame,
    get_tokenizer: Callable[[], WordTokenizer],
    frequent_terms: pa.Table,
) -> DataFrame:
    """For each document, emit a token ``subtotal`` row for its frequent pre-tokens and a row per other ``pre_token``.

    The subtotal row has frequency 0 and uses the document id as its ``pre_token`` to avoid skew on the join key.
    """
    broadcast_terms = texts.sparkSession.sparkContext.broadcast(frequent_terms)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            pre_tokens = get_tokenizer().pre_tokens(batch["text"])
            encoded = pre_tokens.flatten().dictionary_encode()
            row_term_keys = (
                counts_to_segment_ids(pre_tokens.value_lengths().to_numpy()) << 32
                | encoded.indices.to_numpy()
            )
            row_term_keys, frequencies = np.unique(row_term_keys, return_counts=True)
            rows = row_term_keys >> 32
            term_ids = row_term_keys & 0xFFFFFFFF
            lookup_indices = pc.index_in(
                encoded.dictionary, broadcast_terms.value["pre_token"]
            )
            piece_counts = (
                broadcast_terms.value["pieces"]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()[term_ids]
            )

            doc_ids = batch["doc_id"]
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            subtotals = segment_sums(
                frequencies * piece_counts, np.bincount(rows, minlength=len(batch))
            )
            yield _build_term_batch(
                doc_ids,
                doc_ids.cast(pa.string()),
                np.zeros_like(subtotals),
                subtotals,
                n_bytes,
            )
            rare_idx = np.flatnonzero(piece_counts == 0)
            zeros = np.zeros_like(rare_idx)
            yield _build_term_batch(
                doc_ids.take(rows[rare_idx]),
                encoded.dictionary.take(term_ids[rare_idx]),
                frequencies[rare_idx],
                zeros,
                zeros,
            )

    return texts.mapInArrow(count_partition_terms, TERM_SCHEMA)


def _build_term_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=[field.split()[0] for field in TERM_SCHEMA.split(",")]
    )
