"""Document quality filtering with count-based heuristics and n-gram similarity to trusted text.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from the
trusted documents and another from the whole corpus (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). A document's score is its mean log-likelihood ratio per feature.

All steps are Spark expressions. Both distributions are counted without sampling. The shuffles carry only
one row per bucket and task, and then one per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    rint,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from scoreloom.llm.corpus import WHITE_SPACE, index_range, bind, select_texts, words
from scoreloom.operators.joins import Measured, join_summary
from scoreloom.session import checkpoint_with_metrics

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

# Weights are fixed-point integers in millionths, so that sums do not depend on aggregation order.
MILLION = 1_000_000


def judge_documents(
    docs: DataFrame,
    trusted: DataFrame,
    min_ratio: float = -0.25,
    buckets: int = 1 << 18,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each document's ``compute_text_statistics`` columns, ``log_ratio`` and ``kept`` flag.

    A document is kept unless it fails the base rules or its log ratio, in nats per feature, is below ``min_ratio``.
    ``trusted`` holds the ``doc_id`` of the target documents. Each bucket gets ``smoothing`` pseudocounts with
    the corpus-wide trusted fraction, so rare features carry little weight. The log ratio is 0 for blank texts,
    and for all documents if there is no trusted text. See the package docstring for duplicate and missing ids.
    """
    texts = select_texts(docs)
    trusted_ids = Measured.of(
        trusted.select("doc_id", lit(True).alias("is_trusted")).distinct()
    )
    features = _extract_hashed_features(
        texts.join(trusted_ids.hinted, "doc_id", "left"), buckets
    )
    counts = features.groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count("is_trusted").alias("target")
    )
    counts, totals = checkpoint_with_metrics(
        counts, raw=F.sum("raw"), target=F.sum("target")
    )

    trusted_fraction = totals["target"] / totals["raw"] if totals["target"] else 0.0
    ratio = (
        (col("target") / trusted_fraction + smoothing) / (col("raw") + smoothing)
        if trusted_fraction
        else lit(1.0)
    )
    weights = counts.select(
        "bucket", rint(log(ratio) * MILLION).cast("long").alias("weight")
    )

    weighted = join_summary(
        _extract_hashed_features(texts, buckets), weights, ["bucket"]
    )
    log_ratios = weighted.groupBy("doc_id").agg(
        (F.sum("weight") / F.count("*") / MILLION).alias("log_ratio")
    )
    scored = (
        _compute_statistics(texts)
        .join(log_ratios, "doc_id", "left")
        .fillna({"log_ratio": 0.0})
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("log_ratio") >= min_ratio)
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the base rules. A null or empty text has all zeros and fails.

    * ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points;
    * ``n_symbols``: characters typical of markup and navigation menus;
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line of the text;
    * ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    * ``base_failed``: fewer than 20 words, or more than 30% of them in repeated 8-grams.
    """
    return _compute_statistics(select_texts(docs))


def _extract_hashed_features(texts: DataFrame, buckets: int) -> DataFrame:
    """Return one row per unigram and bigram, replacing ``text`` with the feature's hash ``bucket``."""
    tokens, slot = col("words"), col("slot")
    word_index = shiftright(slot, 1)
    feature_hash = xxhash64(
        tokens[word_index], when(slot.bitwiseAND(1) == 1, tokens[word_index + 1])
    )
    exploded = texts.withColumn("words", words("text")).withColumn(
        "slot", explode(index_range(2 * size(tokens) - 1))
    )
    return exploded.withColumn("bucket", pmod(feature_hash, buckets)).drop(
        "text", "words", "slot"
    )


def _compute_statistics(texts: DataFrame) -> DataFrame:
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    counts = {
        "n_words": size("hashes"),
        "word_chars": F.length("text") - size("parts") + 1,
        "n_symbols": regexp_count("text", lit(SYMBOLS)),
        "n_dup_lines": bind(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(col("hashes")),
    }
    stats = (
        texts.withColumn("parts", split("text", f"[{WHITE_SPACE}]"))
        .withColumn(
            "hashes", transform(array_remove("parts", ""), lambda word: xxhash64(word))
        )
        .select(
            "doc_id",
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Each counts only up to the next repeated window, so overlaps count once.
    """

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["key"].isin(
                get(sorted_windows, i - 1)["key"], get(sorted_windows, i + 1)["key"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows, lambda key, start: struct(key.alias("key"), start.alias("start"))
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            bind(bind(sort_array(indexed), find_repeated_starts), count_covered_words)
        )

    return bind(_hash_windows(hashes, REPEAT_WINDOW), count_from_windows)


def _hash_windows(hashes: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words (a power of two) by combining the hashes of its halves."""
    half = width // 2

    def combine_halves(keys: Column) -> Column:
        left_keys, right_keys = (
            F.slice(keys, start, greatest(size(keys) - half, lit(0)))
            for start in (1, half + 1)
        )
        return zip_with(
            left_keys,
            right_keys,
            lambda left, right: shiftleft(left, half).bitwiseXOR(right),
        )

    return bind(_hash_windows(hashes, half), combine_halves) if half else hashes
