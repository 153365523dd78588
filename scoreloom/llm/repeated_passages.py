"""Find and remove long repeated byte strings using a sharded suffix array.

Each window of ``min_bytes`` has an anchor (a minimizer): its fixed-length substring with the smallest hash.
Identical windows have the same anchor, so the suffix array can be sharded by anchor without splitting an
interval across shards. Adjacent windows usually share an anchor and are shuffled as a single text fragment.

* Fragments are counted first. Text is fetched only for those whose anchor occurs more than once.
* Identical fragments are deduplicated and shuffled once with a copy count, so a passage can appear in any
  fraction of the documents.
* A skewed anchor with too many distinct fragments, such as a boilerplate phrase, is split by re-anchoring
  those fragments on longer substrings, up to the full window.

Hashes are used only for partitioning, except that fragments with the same 128-bit fingerprint are assumed equal.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from scoreloom.llm.batches import MEGABYTE, split_batches_by_size, utf8_bytes
from scoreloom.llm.corpus import semi_join_ids, select_texts
from scoreloom.llm.suffix_array import WindowHasher, build_repeat_trees
from scoreloom.operators.joins import Measured, join_salted, join_summary
from scoreloom.session import checkpoint

MAX_FRAGMENTS_PER_ANCHOR = 5_000
FRAGMENTS_PER_ARRAY = 1_000
WINDOWS_PER_STEP = 1 << 16
POSITION_BITS = 20

FRAGMENT_SCHEMA = (
    "doc_id bigint, start bigint, size bigint, anchor bigint, fragment binary"
)
TREE_SCHEMA = (
    "suffixes array<struct<fragment: binary, offset: int, longest: int>>, "
    "repeats array<struct<length: int, first: int, last: int, occurrences: bigint>>"
)
SUFFIX_TYPE = pa.struct(
    {"fragment": pa.binary(), "offset": pa.int32(), "longest": pa.int32()}
)
REPEAT_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "first": pa.int32(),
        "last": pa.int32(),
        "occurrences": pa.int64(),
    }
)


def find_repeat_groups(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each repeat occurrence: ``group_id``, ``length``, ``occurrences``, ``doc_id`` and byte offset ``start``.

    A group holds all occurrences, including overlapping ones, of a string of at least ``min_bytes`` that
    cannot be extended in either direction within its fragments. Fragments are shorter than twice ``min_bytes``,
    so a longer passage is reported as a chain of overlapping groups. See ``remove_repeats`` for edge cases.
    """
    fragments, trees = _build_fragments_and_trees(
        _select_binary_content(docs), min_bytes
    )
    members = F.slice("suffixes", col("first") + 1, col("last") - col("first") + 1)
    groups = trees.select("suffixes", inline("repeats")).withColumn("members", members)
    group_id = xxhash64(array_min("members"), "length").alias("group_id")
    exploded = groups.select(group_id, "length", "occurrences", "members").withColumn(
        "member", explode("members")
    )
    occurrences = exploded.join(fragments, col("member.fragment") == col("fragment"))
    start = (col("start") + col("member.offset")).alias("start")
    return occurrences.select("group_id", "length", "occurrences", "doc_id", start)


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove repeated passages and return each document's ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it falls in a substring of ``min_bytes`` that also occurs at another
    position in any document. All copies are removed, including the first. Spans are the maximal removed ranges,
    sorted and end-exclusive. They can split a multi-byte character, so ``kept`` is binary. Null or empty text
    has zero bytes. See the package docstring for how duplicate and missing ids are handled.
    """
    contents = _select_binary_content(docs)
    fragments, trees = _build_fragments_and_trees(contents, min_bytes)
    # Every window in a fragment contains its anchor, so its repeats overlap and form one contiguous interval.
    repeat_ranges = (
        trees.select(inline("suffixes"))
        .filter(col("longest") > 0)
        .groupBy("fragment")
        .agg(
            F.min("offset").alias("low"),
            F.max(col("offset") + col("longest")).alias("high"),
        )
    )
    intervals = join_salted(fragments, checkpoint(repeat_ranges), ["fragment"]).select(
        "doc_id",
        (col("start") + col("low")).alias("start"),
        (col("start") + col("high")).alias("end"),
    )
    joined = join_summary(contents, _merge_intervals(intervals), ["doc_id"], "left")

    boundaries = coalesce("borders", array())
    n_bytes = length("content").cast("long")
    starts, ends = (
        F.filter(boundaries, lambda _, i: i % 2 == parity) for parity in (0, 1)
    )
    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    gaps = zip_with(
        array_prepend(ends, lit(0).cast("long")),
        array_append(starts, n_bytes),
        lambda start, end: substring("content", start + 1, end - start).cast("string"),
    )
    retained_bytes = array_join(gaps, "").cast("binary")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        retained_bytes.alias("kept"),
    )


def _select_binary_content(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("content")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent intervals and return their endpoints as one sorted array."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = intervals.withColumn("opens", col("start") > prev_max_end).withColumn(
        "run", count_if("opens").over(window)
    )
    spans = runs.groupBy("doc_id", "run").agg(
        array(F.min("start"), F.max("end")).alias("span")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(flatten(collect_list("span"))).alias("borders")
    )


def _build_fragments_and_trees(
    contents: DataFrame, min_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of fragments that may contain a repeat, and the interval trees of their suffixes."""
    if not 0 < min_bytes <= WINDOWS_PER_STEP:
        raise ValueError(f"min_bytes must be between 1 and {WINDOWS_PER_STEP}.")
    segments = contents.withColumn("start", lit(0).cast("long"))
    slack = min_bytes * 3 // 4
    locations, shards = [], []
    while True:
        fragments = checkpoint(
            _split_into_fragments(segments, min_bytes, min_bytes - slack)
        )
        repeated_anchors = (
            fragments.groupBy("anchor")
            .count()
            .filter(col("count") > 1)
            .select("anchor")
        )
        candidates = checkpoint(join_summary(fragments, repeated_anchors, ["anchor"]))
        first_occurrence = F.min(struct("doc_id", "start", "size")).alias("example")
        distinct = candidates.groupBy("anchor", "fragment").agg(
            first_occurrence, count("*").alias("copies")
        )
        distinct = checkpoint(
            distinct.select("anchor", "fragment", "copies", "example.*")
        )
        hot_anchors = Measured.of(
            distinct.groupBy("anchor")
            .count()
            .filter(col("count") > MAX_FRAGMENTS_PER_ANCHOR)
        )
        if not hot_anchors.count or not slack:
            break
        locations.append(candidates.join(hot_anchors.hinted, "anchor", "left_anti"))
        shards.append(distinct.join(hot_anchors.hinted, "anchor", "left_anti"))
        segments = _with_content(
            candidates.join(hot_anchors.hinted, "anchor", "left_semi"), contents
        )
        slack = slack // 8
    shard_rows = _with_content(reduce(DataFrame.union, shards, distinct), contents)
    return reduce(DataFrame.union, locations, candidates), _build_trees(
        shard_rows, min_bytes
    )


def _with_content(fragments: DataFrame, contents: DataFrame) -> DataFrame:
    """Add each fragment's ``content``, joining each document only once regardless of its fragment count."""
    grouped = fragments.groupBy("doc_id").agg(
        collect_list(struct(*fragments.drop("doc_id").columns)).alias("all")
    )
    exploded = (
        semi_join_ids(contents, fragments)
        .join(grouped, "doc_id")
        .select("doc_id", "content", inline("all"))
    )
    return exploded.withColumn(
        "content", substring("content", col("start") + 1, col("size"))
    )


def _split_into_fragments(
    segments: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Split each segment (document ``content`` from offset ``start``) so every window belongs to one fragment."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for batch in split_batches_by_size(batches, 4 * MEGABYTE, "content"):
            data, bounds = utf8_bytes(batch["content"])
            run_starts, anchors = _find_anchor_runs(
                data, min_bytes, anchor_bytes, hasher
            )
            start_limits = bounds[1:] - min_bytes + 1
            splits = np.unique(np.concatenate([run_starts, bounds[:-1], start_limits]))
            rows = np.searchsorted(bounds, splits[:-1], side="right") - 1
            in_bounds = splits[:-1] < start_limits[rows]
            rows = rows[in_bounds]
            starts = splits[:-1][in_bounds]
            ends = splits[1:][in_bounds] + min_bytes - 1
            view, intervals = memoryview(data), zip(starts.tolist(), ends.tolist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + starts - bounds[rows],
                    "size": ends - starts,
                    "anchor": anchors[
                        np.searchsorted(run_starts, starts, side="right") - 1
                    ],
                    "fragment": [
                        xxhash.xxh3_128_digest(view[start:end])
                        for start, end in intervals
                    ],
                }
            )

    eligible_segments = segments.select("doc_id", "start", "content").filter(
        length("content") >= min_bytes
    )
    return eligible_segments.mapInArrow(split_partition, FRAGMENT_SCHEMA)


def _find_anchor_runs(
    data: np.ndarray, min_bytes: int, anchor_bytes: int, hasher: WindowHasher
) -> list[np.ndarray]:
    """Return the start offset and anchor hash of each run of windows that share the same anchor occurrence."""
    runs = []
    prev_position = -1
    n_candidates = min_bytes - anchor_bytes + 1
    for start in range(0, len(data) - min_bytes + 1, WINDOWS_PER_STEP):
        keys = (
            hasher(data[start : start + WINDOWS_PER_STEP + min_bytes - 1], anchor_bytes)
            >> POSITION_BITS
            << POSITION_BITS
        )
        keys = keys.view(np.int64) | np.arange(len(keys))
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        positions = (keys & ((1 << POSITION_BITS) - 1)) + start
        run_starts = np.flatnonzero(np.diff(positions, prepend=prev_position))
        # Minimum hashes cluster in a narrow range, so identify each anchor by an independent hash.
        anchor_hashes = [
            xxhash.xxh3_64_intdigest(data[pos : pos + anchor_bytes])
            for pos in positions[run_starts].tolist()
        ]
        runs.append(
            (run_starts + start, np.array(anchor_hashes, np.uint64).view(np.int64))
        )
        prev_position = positions[-1]
    return [np.concatenate(parts) for parts in zip(*runs)]


def _build_trees(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per tree of maximal repeats in the distinct fragments; see ``build_repeat_trees``."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = WindowHasher()
        for shard in _rebatch_by_anchor(batches):
            fingerprints, copy_counts = (
                shard["fragment"].to_pylist(),
                shard["copies"].to_numpy(),
            )
            trees = list(
                build_repeat_trees(
                    *utf8_bytes(shard["content"]), copy_counts, min_bytes, hasher
                )
            )
            suffixes = [
                [(fingerprints[row], offset, longest) for row, offset, longest in tree]
                for tree, _ in trees
            ]
            repeats = pa.array([repeats for _, repeats in trees], pa.list_(REPEAT_TYPE))
            yield pa.record_batch(
                {
                    "suffixes": pa.array(suffixes, pa.list_(SUFFIX_TYPE)),
                    "repeats": repeats,
                }
            )

    shards = fragments.select("anchor", "fragment", "copies", "content").repartition(
        "anchor"
    )
    return shards.sortWithinPartitions("anchor").mapInArrow(
        build_partition_trees, TREE_SCHEMA
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted rows into batches of about ``FRAGMENTS_PER_ARRAY``, keeping each anchor in one batch."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        anchors = rows["anchor"].to_numpy()
        splits = np.unique(
            np.searchsorted(anchors, anchors[::FRAGMENTS_PER_ARRAY])
        ).tolist()
        yield from (rows.slice(start, end - start) for start, end in pairwise(splits))
        remainder = [rows.slice(splits[-1])]
    yield from remainder
