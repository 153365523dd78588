"""Corpus-wide deduplication of exact and near-duplicate lines.

If a line is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Each line
is therefore indexed by its segments and, for each possible match length, probes the index with the few
substrings that could equal such a segment (Li et al., "Pass-Join", 2011). Candidate pairs are verified
with a banded bit-parallel edit distance. All steps are Spark expressions.

Several optimizations keep boilerplate from making the join quadratic:

* Exact duplicates are found by aggregation, and only the first occurrence is indexed.
* Lines that share a segment are bucketed further by character class. An edit affects at most two of the
  ``2 * max_edits + 1`` classes, so matching lines have the same character sequence in at least one class.
* The join filters out pairs whose character bigrams differ by more than the edit limit allows.
* A line needs only one earlier match, so it is first joined to a single block of each bucket, and only its best
  candidate is verified. Unmatched lines are retried with larger limits until all candidates are exhausted.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    bit_count,
    bool_or,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.corpus import WHITE_SPACE, bind, deduplicate_by_id, select_texts
from scoreloom.llm.edit_distance import banded_levenshtein, split_code_points
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.session import checkpoint, checkpoint_with_metrics

LINE_KEY_COLUMNS = ["doc_id", "line_no"]
HAS_WORD = f"[^{WHITE_SPACE}]"
SKETCH_WORDS = 2

# Approximate comparisons per line and bucket in the first pass, and the growth factor for each later pass.
FIRST_BLOCK = 256
PASS_GROWTH = 8


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and ``exact`` for each line that duplicates an earlier one.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line duplicates another if they
    are equal (``exact``), or if both have at least ``min_chars`` code points and are within ``max_edits``
    insertions, deletions and substitutions. The earlier line may itself be a duplicate. Blank lines are
    ignored, so null and empty texts produce no rows. See the package docstring for duplicate and missing ids.
    """
    if min_chars <= max_edits:
        raise ValueError(
            "min_chars must exceed max_edits, or a segment would be empty."
        )
    texts = select_texts(docs)
    lines = checkpoint(_build_line_keys(texts, max_edits, min_chars))
    line_counts = lines.groupBy("high", "low").agg(
        F.min(struct(*LINE_KEY_COLUMNS)).alias("first"), count("*").alias("copies")
    )
    originals = (
        line_counts.filter(col("copies") > 1)
        .select("high", "low", "first.*")
        .toDF("high", "low", "in_doc", "at_line")
    )
    is_duplicate = (col("doc_id") != col("in_doc")) | (col("line_no") != col("at_line"))
    lines = join_summary(lines, originals, ["high", "low"], "left").withColumn(
        "exact", is_duplicate.eqNullSafe(True)
    )

    segment_matches = checkpoint(
        _find_segment_matches(lines.filter(~col("exact")), max_edits)
    )
    line_features = checkpoint(
        _compute_line_features(texts, segment_matches, max_edits)
    )
    near_duplicates = _find_near_duplicate_lines(
        _build_buckets(segment_matches, line_features), line_features, max_edits
    )
    return (
        lines.filter("exact")
        .select(*LINE_KEY_COLUMNS, "exact")
        .union(near_duplicates.select(*LINE_KEY_COLUMNS, lit(False)))
    )


def deduplicate_lines_with_stats(docs: DataFrame, **settings: int) -> DataFrame:
    """Return each document's deduplicated ``text`` with the counts ``n_lines``, ``n_exact`` and ``n_near``.

    Removes the lines reported by ``find_duplicate_lines``. A null or empty text is returned as one empty line.
    """
    counts = count_if("exact").alias("n_exact"), count_if(~col("exact")).alias("n_near")
    duplicates = (
        find_duplicate_lines(docs, **settings)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("gone"), *counts)
    )
    joined = join_summary(select_texts(docs), duplicates, ["doc_id"], "left").fillna(0)
    n_lines = size(split("text", "\n")).cast("long").alias("n_lines")
    return joined.select(
        "doc_id",
        n_lines,
        "n_exact",
        "n_near",
        _remove_lines(col("text"), col("gone")).alias("text"),
    )


def drop_duplicate_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``text``, preserving all other columns.

    Documents that become blank are dropped. Those that were already blank or null are returned unchanged.
    """
    duplicates = (
        find_duplicate_lines(docs, **settings)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias("gone"))
    )
    joined = join_summary(
        deduplicate_by_id(docs).select("doc_id", struct("*").alias("row")),
        duplicates,
        ["doc_id"],
        "left",
    )
    # Exploding a single-element array blocks predicate pushdown, which would evaluate the line removal twice.
    cleaned = joined.withColumn(
        "text", explode(array(_remove_lines(col("row.text"), col("gone"))))
    )
    retained = cleaned.filter(col("gone").isNull() | col("text").rlike(HAS_WORD))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )


def _generate_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the ``(length_diff, segment, shift)`` probes for matching a line that is ``length_diff`` shorter.

    Some unchanged segment has at most as many edits before it as there are segments before it, and likewise
    after it, which bounds the shift. The probes for the line's own segments come first.
    """
    segments = range(max_edits + 1)
    probes = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _build_line_keys(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each non-blank line's 128-bit fingerprint and probe ``keys`` (null for lengths below ``min_chars``)."""
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(HAS_WORD)).withColumn(
        "length", F.length("line").cast("long")
    )

    def build_probe_key(length_diff: int, segment: int, shift: int) -> Column:
        length = col("length") - length_diff
        start, end = (
            (length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        substring = F.substring("line", start + (shift + 1), end - start)
        return when(length >= min_chars, xxhash64(length, lit(segment), substring))

    keys = array(
        *[build_probe_key(*probe) for probe in _generate_probes(max_edits)]
    ).alias("keys")
    return lines.select(
        *LINE_KEY_COLUMNS,
        xxhash64("line").alias("high"),
        xxhash64("length", "line").alias("low"),
        keys,
    )


def _find_segment_matches(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the probes that match another line's segment, along with the ``indexed`` segments they match."""
    probes = lines.select(
        *LINE_KEY_COLUMNS, posexplode("keys").alias("number", "key")
    ).filter(col("key").isNotNull())
    probes = probes.select(
        *LINE_KEY_COLUMNS, "key", (col("number") <= max_edits).alias("indexed")
    )
    shared_keys = (
        probes.groupBy("key")
        .agg((bool_or("indexed") & (count("*") > 1)).alias("shared"))
        .filter("shared")
    )
    return join_summary(probes, shared_keys.select("key"), ["key"])


def _compute_line_features(
    texts: DataFrame, line_ids: DataFrame, max_edits: int
) -> DataFrame:
    """Return each requested ``line`` with one hash per character class and a parity ``sketch`` of its bigrams."""
    selected_texts = join_summary(
        texts,
        line_ids.groupBy("doc_id").agg(collect_set("line_no").alias("numbers")),
        ["doc_id"],
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    def hash_char_class(codes: Column, class_id: int) -> Column:
        return xxhash64(
            lit(class_id),
            F.filter(codes, lambda code: code % (2 * max_edits + 1) == class_id),
        )

    def compute_parity_word(bigrams: Column, word_index: int) -> Column:
        word_bits = F.filter(bigrams, lambda bit: shiftright(bit, 6) == word_index)
        one = lit(1).cast("long")
        return aggregate(
            word_bits,
            one - 1,
            lambda acc, bit: acc.bitwiseXOR(call_function("shiftleft", one, bit)),
        )

    def build_features(codes: Column) -> Column:
        bigrams = transform(
            codes,
            lambda code, i: pmod(F.hash(code, get(codes, i + 1)), 64 * SKETCH_WORDS),
        )
        class_hashes = array(
            *[hash_char_class(codes, class_id) for class_id in range(2 * max_edits + 1)]
        )
        sketch = bind(
            bigrams,
            lambda bits: array(
                *[compute_parity_word(bits, i) for i in range(SKETCH_WORDS)]
            ),
        )
        return struct(class_hashes.alias("classes"), sketch.alias("sketch"))

    lines = selected_texts.select(
        "doc_id", inline(bind(split("text", "\n"), select_lines))
    )
    return lines.select(
        "*",
        inline(
            array(bind(transform(split_code_points("line"), F.ascii), build_features))
        ),
    )


def _build_buckets(segment_matches: DataFrame, suspects: DataFrame) -> DataFrame:
    """Bucket lines by segment and character class hash, dropping singletons. ``crowd`` is the bucket size."""
    entries = segment_matches.join(suspects.drop("line"), LINE_KEY_COLUMNS).withColumn(
        "class", explode("classes")
    )
    entries = checkpoint(
        entries.select(
            xxhash64("key", "class").alias("key"),
            *LINE_KEY_COLUMNS,
            "indexed",
            "sketch",
        )
    )
    bucket_sizes = (
        entries.groupBy("key").agg(count("*").alias("crowd")).filter(col("crowd") > 1)
    )
    return checkpoint(join_summary(entries, bucket_sizes, ["key"]))


def _find_near_duplicate_lines(
    buckets: DataFrame, suspects: DataFrame, max_edits: int
) -> DataFrame:
    """Return the lines verified to be within ``max_edits`` of an earlier line."""
    rank = dense_rank().over(
        Window.partitionBy(*LINE_KEY_COLUMNS).orderBy("difference", desc("partner"))
    )
    pending, limit, matches = buckets, 1, []
    while True:
        pairs = _find_candidate_pairs(pending, buckets, limit * FIRST_BLOCK, max_edits)
        top_pairs = (
            pairs.withColumn("turn", rank).filter(col("turn") <= limit).distinct()
        )
        oversized = pending.filter(col("crowd") > limit * FIRST_BLOCK).select(
            *LINE_KEY_COLUMNS, "crowd"
        )
        attempts = _verified(top_pairs, suspects, max_edits).unionByName(
            oversized, allowMissingColumns=True
        )
        is_near = count_if("is_near") > 0
        has_more = (count("partner") == limit) | (count("crowd") > 0)
        results = attempts.groupBy(*LINE_KEY_COLUMNS).agg(
            is_near.alias("is_near"), (has_more & ~is_near).alias("is_open")
        )
        results, metrics = checkpoint_with_metrics(results, open=count_if("is_open"))
        matches.append(results.filter("is_near"))
        if not metrics["open"]:
            return reduce(DataFrame.union, matches)
        pending = join_summary(
            buckets,
            results.filter("is_open").select(*LINE_KEY_COLUMNS),
            LINE_KEY_COLUMNS,
        )
        limit = limit * PASS_GROWTH


def _find_candidate_pairs(
    pending: DataFrame, buckets: DataFrame, block_size: int, max_edits: int
) -> DataFrame:
    """Pair each pending line with every earlier ``partner`` in its block, filtered by sketch ``difference``."""
    salt = pmod(xxhash64("key", *LINE_KEY_COLUMNS), ceil(col("crowd") / block_size))
    partner_cols = (
        struct(*LINE_KEY_COLUMNS).alias("partner"),
        col("indexed").alias("is_found"),
        col("sketch").alias("theirs"),
    )
    xor_words = [
        col("sketch")[i].bitwiseXOR(col("theirs")[i]) for i in range(SKETCH_WORDS)
    ]
    hamming_distance = reduce(add, map(bit_count, xor_words))
    # An edit removes at most two bigrams and adds at most two.
    return (
        pending.withColumn("salt", salt)
        .join(buckets.select("key", salt.alias("salt"), *partner_cols), ["key", "salt"])
        .filter(
            (col("indexed") | col("is_found")) & (hamming_distance <= 4 * max_edits)
        )
        .filter(col("partner") < struct(*LINE_KEY_COLUMNS))
        .select(*LINE_KEY_COLUMNS, "partner", hamming_distance.alias("difference"))
    )


def _verified(pairs: DataFrame, suspects: DataFrame, max_edits: int) -> DataFrame:
    """Flag each candidate pair with ``is_near``, true if its edit distance is at most ``max_edits``."""
    partners = suspects.select(
        struct(*LINE_KEY_COLUMNS).alias("partner"), col("line").alias("earlier")
    )
    joined = join_salted(checkpoint(pairs), partners, ["partner"]).join(
        suspects.select(*LINE_KEY_COLUMNS, "line"), LINE_KEY_COLUMNS
    )
    is_near = banded_levenshtein(col("line"), col("earlier"), max_edits) <= max_edits
    return joined.select(*LINE_KEY_COLUMNS, "partner", is_near.alias("is_near"))
