"""Pipeline that converts raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the output of the previous stage, and the input table directory. All stages
except the last preserve their input columns. Edge cases are handled as described in ``scoreloom.llm``:
null text is treated as empty, rows without an id are dropped, duplicate ids count once, ties are broken
by the lowest id, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scoreloom.llm.corpus import read_table, get_trusted_ids
from scoreloom.llm.decontamination import drop_contaminated
from scoreloom.llm.line_dedup import drop_duplicate_lines
from scoreloom.llm.near_duplicates import drop_near_duplicates
from scoreloom.llm.perplexity_filter import drop_high_perplexity
from scoreloom.llm.queries import PIECE_MODEL, tokenizer_path
from scoreloom.llm.sentence_pieces import encode_pieces
from scoreloom.session import build_session, output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on those labelled as good."""
    return drop_high_perplexity(
        docs, get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, drop documents that become empty, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to ``<output_dir>/<stage name>``. ``output_dir`` defaults to the session's
    ``output_folder``.
    """
    output_dir = output_dir or output_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:])
