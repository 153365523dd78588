"""Queries that run the text operators on a folder with the ``documents``, ``labels`` and ``benchmark`` tables.

The ``TOKENIZER_DIR`` environment variable points to the folder containing the tokenizer files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from scoreloom.llm.corpus import read_table, get_trusted_ids
from scoreloom.llm.decontamination import contamination
from scoreloom.llm.line_dedup import deduplicate_lines_with_stats
from scoreloom.llm.near_duplicates import cluster_near_duplicates
from scoreloom.llm.perplexity_filter import classify_by_perplexity
from scoreloom.llm.quality_rules import judge_documents
from scoreloom.llm.repeated_passages import remove_repeats
from scoreloom.llm.secret_scan import find_secrets
from scoreloom.llm.sentence_pieces import encode_pieces
from scoreloom.llm.token_counts import count_tokens
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.session import output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
END_ID = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the named tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and whether it is the one to keep."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding."""
    return encode_pieces(
        read_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL), verify=True
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return deduplicate_lines_with_stats(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the 512-token context limit."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and token id checksum."""
    output_dir = output_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    return contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-pattern spans."""
    known_spans = F.filter("spans", lambda span: span["kind"] != "novel")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans("novel"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, with a digest of the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and its ``kept`` flag."""
    trusted_ids = get_trusted_ids(read_table(spark, folder, "labels"))
    return classify_by_perplexity(read_table(spark, folder, "documents"), trusted_ids)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, similarity to the trusted documents, and ``kept`` flag."""
    return judge_documents(
        read_table(spark, folder, "documents"),
        get_trusted_ids(read_table(spark, folder, "labels")),
    )
