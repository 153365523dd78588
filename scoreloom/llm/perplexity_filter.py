"""A quality classifier that rejects documents with high perplexity under a language model of trusted text.

The model is trained on a subset of the trusted documents. The held-out remainder gives the perplexity
distribution of good text in each language, and a quantile of it sets that language's threshold. The
rejection rate therefore depends on the amount of low-quality text in the corpus and is not fixed in advance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exp,
    lit,
    to_json,
    when,
    xxhash64,
)

from scoreloom.llm.corpus import anti_join_ids, deduplicate_by_id, select_texts
from scoreloom.llm.kneser_ney import KneserNey
from scoreloom.operators.joins import Measured, join_summary
from scoreloom.operators.ordering import with_row_number
from scoreloom.operators.scratch import ScratchFolder
from scoreloom.session import checkpoint

# Resolution of the log-perplexity histogram used to compute quantiles over all scores.
BINS_PER_NAT = 100


def classify_by_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    quantile: float = 0.95,
    tolerance: float = 3.0,
    min_held_out: int = 3,
) -> DataFrame:
    """Return each document's ``lang``, ``n_tokens``, ``perplexity``, language ``threshold`` and ``kept`` flag.

    ``trusted`` holds the ``doc_id`` of documents known to be good. A Kneser-Ney model of the given ``order``
    is trained on half of them (rounded up, selected by id hash), so model size grows with the trusted text.
    Every document is scored. A language's threshold is ``tolerance`` times the perplexity ``quantile``
    of its held-out trusted documents. If it has fewer than ``min_held_out``, all its documents outside
    the training set are used instead. Documents at the threshold, or whose language has no threshold, are kept.

    A null ``lang`` is treated as a separate language. A null or empty text is scored as a single end token. If
    there are no trusted documents, all documents are kept. See the package docstring for duplicate and missing ids.
    """
    texts = select_texts(docs, "lang")
    trusted_ids = trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    doc_metadata = checkpoint(
        texts.select("doc_id", "lang").join(trusted_ids, "doc_id", "left")
    )
    candidates = doc_metadata.filter("is_trusted").select(
        "doc_id", xxhash64("doc_id").alias("hash")
    )
    ranked = with_row_number(candidates, [], ["hash", "doc_id"], "place", "places")
    train_split = ranked.filter(col("place") <= ceil(col("places") / 2))
    train_ids = Measured.of(train_split.select("doc_id", lit(True).alias("is_seen")))

    with ScratchFolder(docs.sparkSession) as scratch_dir:
        scores = KneserNey.train(
            texts.join(train_ids.hinted, "doc_id", "left_semi"), order, scratch_dir
        ).score(texts)
    scored = scores.join(doc_metadata, "doc_id").join(
        train_ids.hinted, "doc_id", "left"
    )
    scored = checkpoint(scored.withColumn("language", to_json(array("lang"))))
    quantiles = _compute_quantiles(
        scored.filter(col("is_seen").isNull()), quantile, min_held_out
    )
    perplexity = exp("log_perplexity")
    threshold = exp("level") * tolerance
    return join_summary(scored, quantiles, ["language"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        perplexity.alias("perplexity"),
        threshold.alias("threshold"),
        coalesce(perplexity <= threshold, lit(True)).alias("kept"),
    )


def drop_high_perplexity(
    docs: DataFrame, trusted: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents rejected by ``classify_by_perplexity``, preserving all columns."""
    return anti_join_ids(
        deduplicate_by_id(docs),
        classify_by_perplexity(docs, trusted, **settings).filter(~col("kept")),
    )


def _compute_quantiles(
    scored: DataFrame, quantile: float, min_held_out: int
) -> DataFrame:
    """Return the log-perplexity quantile per ``language`` as ``level``, rounded up to a histogram bin edge."""
    bin_edge = (ceil(col("log_perplexity") * BINS_PER_NAT) / BINS_PER_NAT).alias(
        "level"
    )
    histogram = scored.groupBy("language", bin_edge).agg(
        F.count("*").alias("all"), F.count("is_trusted").alias("trusted")
    )
    lang_window = Window.partitionBy("language")
    count = when(
        F.sum("trusted").over(lang_window) >= min_held_out, col("trusted")
    ).otherwise(col("all"))
    reaches_quantile = (
        F.sum("count").over(lang_window.orderBy("level"))
        >= F.sum("count").over(lang_window) * quantile
    )
    return (
        histogram.withColumn("count", count)
        .withColumn("reached", reaches_quantile)
        .filter("reached")
        .groupBy("language")
        .agg(F.min("level").alias("level"))
    )
