"""Detect benchmark passages in training documents using spaced seeds, tolerating a few word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that, wherever the allowed substitutions fall in a window,
at least one mask placement avoids them all, so no overlap is missed. Documents and items that share a seed
are then compared word by word around it.

All steps are Spark expressions. Corpus seeds are prefiltered by a bounded-size Bloom filter in the task that
reads the text, so little more than the matching seeds is shuffled, regardless of benchmark size.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    bit_count,
    col,
    concat,
    count,
    explode,
    instr,
    least,
    length,
    lit,
    lower,
    reverse,
    size,
    transform,
    when,
    xxhash64,
)

from scoreloom.llm.corpus import (
    anti_join_ids,
    index_range,
    deduplicate_by_id,
    select_texts,
    words,
)
from scoreloom.operators.bit_filter import prefilter_by_keys
from scoreloom.operators.joins import Measured, join_summary
from scoreloom.session import checkpoint

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Padding sentinels for positions outside a text. They differ so that document and item padding never match.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a ``window`` of aligned words with at most ``substitutions`` mismatches.

    Positions outside a text count as mismatches. An item too short to meet the threshold must match in full.
    Items shorter than the masks carry too little signal and never match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self):
        if {len(mask) for mask in self.masks} != {
            self.span
        } or not self.span <= self.context <= 62:
            raise ValueError(
                "The masks must be of one length, and the window between that and about 32 words."
            )
        placements = [
            {start + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.margin + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {substituted} are swapped."
                )

    @property
    def span(self) -> int:
        """The mask length in words."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """The maximum number of words a window can extend past a mask it contains."""
        return self.window - self.span

    @property
    def context(self) -> int:
        """The number of words compared around a seed hit."""
        return self.span + 2 * self.margin


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per (document, benchmark item, alignment) that has an overlap.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits,
    indexed from 0. The item's first word aligns with document position ``item_start``, and the overlapping
    windows span ``first_word`` to ``last_word``. Null and empty texts never match, duplicate items are
    counted once, and items without an id are reported with a null ``item_id``.
    """
    return _find_overlaps(select_texts(docs), benchmark, rule)


def contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_overlaps`` and ``longest_overlap`` (in words).

    See ``find_benchmark_overlaps`` for the matching rules, and the package docs for duplicate and null ids.
    """
    texts = select_texts(docs)
    overlaps_by_doc = _find_overlaps(texts, benchmark, rule).groupBy("doc_id")
    max_length = F.max(col("last_word") - col("first_word") + 1).cast("long")
    overlap_stats = overlaps_by_doc.agg(
        count("*").alias("n_overlaps"), max_length.alias("longest_overlap")
    )
    doc_stats = join_summary(
        texts.select("doc_id"), overlap_stats, ["doc_id"], "left"
    ).fillna(0)
    return doc_stats.select(
        "doc_id",
        (col("n_overlaps") > 0).alias("contaminated"),
        "n_overlaps",
        "longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the documents with no match in ``find_benchmark_overlaps``, preserving all columns."""
    return anti_join_ids(
        deduplicate_by_id(docs), find_benchmark_overlaps(docs, benchmark, rule)
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    context = F.slice("hashes", col("place") + 1, rule.context)
    item_seeds = _extract_seeds(
        benchmark.select("item_id", "text").distinct(), rule, BEYOND_ITEM
    )
    items = Measured.of(
        item_seeds.select(
            "seed", "item_id", col("place").alias("item_place"), context.alias("item")
        )
    )
    hits = prefilter_by_keys(
        _extract_seeds(texts, rule, BEYOND_DOCUMENT), items.rows, "seed", items.count
    )
    pairs = checkpoint(
        hits.select("seed", "doc_id", "place", context.alias("document"))
    ).join(items.hinted, "seed")

    match_bits = [
        when(col("document")[i] == col("item")[i], 1 << i).otherwise(0)
        for i in range(rule.context)
    ]
    compared = pairs.withColumn("same", reduce(add, match_bits, lit(0).cast("long")))
    windows = [
        col("same").bitwiseAND(((1 << rule.window) - 1) << start)
        for start in range(rule.margin + 1)
    ]
    min_matches = least(
        lit(rule.window - rule.substitutions), size(array_remove("item", BEYOND_ITEM))
    )
    matching_windows = [
        when(bit_count(window) >= min_matches, window).otherwise(0)
        for window in windows
    ]
    verified = compared.withColumn(
        "bits", F.bin(reduce(lambda a, b: a.bitwiseOR(b), matching_windows))
    )

    # In the binary string, the leftmost 1 is the last matching word and the rightmost 1 is the first.
    offset = col("place") - rule.margin - 1
    has_overlap = col("bits") != "0"
    first = offset + instr(reverse("bits"), "1")
    last = offset + length("bits")
    return (
        verified.groupBy(
            "doc_id", "item_id", (col("place") - col("item_place")).alias("item_start")
        )
        .agg(
            F.min(when(has_overlap, first)).alias("first_word"),
            F.max(when(has_overlap, last)).alias("last_word"),
        )
        .filter(col("first_word").isNotNull())
    )


def _extract_seeds(texts: DataFrame, rule: OverlapRule, pad_value: int) -> DataFrame:
    """Return one row per text position (``place``) and mask, with its ``seed`` and the padded word ``hashes``."""
    padding = array_repeat(lit(pad_value).cast("long"), rule.margin)
    hashes = transform(
        words(lower("text"), NON_WORD_PATTERN), lambda word: xxhash64(word)
    )
    hashed = texts.withColumn("hashes", concat(padding, hashes, padding)).drop("text")
    exploded = hashed.withColumn(
        "place", explode(index_range(size("hashes") - rule.context + 1))
    )
    hashes_by_mask = [
        [
            col("hashes")[col("place") + (rule.margin + pos)]
            for pos in _mask_positions(mask)
        ]
        for mask in rule.masks
    ]
    seeds = [
        xxhash64(lit(mask_index), *mask_hashes)
        for mask_index, mask_hashes in enumerate(hashes_by_mask)
    ]
    return exploded.withColumn("seed", explode(array(*seeds)))
