"""An interpolated modified Kneser-Ney language model stored as a table, with perplexity computed by a join.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). They are stored so that scoring needs no back-off logic: an n-gram's weight is the log-probability
gain for its last word relative to backing off, plus its own log back-off weight as a context. A text's
log-probability is then the sum of the weights of all its n-grams found in the model, plus the unknown-word
log-probability for each token.

Frequent n-grams would be hot keys in that join, so they are broadcast and joined map-side. The rest stay
sharded, and only the corpus n-grams that pass a Bloom filter are shuffled to those shards.

Most higher-order n-grams occur once, so there are nearly as many n-grams as tokens. They are therefore shuffled and
stored in packed blocks, and a large model is trained and applied in a few passes, each over its own shard range.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from scoreloom.llm import gram_shards
from scoreloom.llm.batches import (
    MEGABYTE,
    split_batches_by_size,
    counts_to_offsets,
    counts_to_segment_ids,
    cache_per_worker,
    concat_ranges,
    segment_sums,
    hash_words_fast,
)
from scoreloom.llm.blocks import (
    SCHEMA,
    Block,
    collect_blocks,
    group_indices_by_shard,
    from_batches,
    in_shard_range,
    map_shards,
    hash_to_shard,
    concat_tables,
    to_batches,
)
from scoreloom.llm.gram_shards import (
    BEGIN,
    COUNTS,
    END,
    FILTER,
    MENTIONS,
    MILLION,
    SCORES,
    TALLIES,
    WEIGHTS,
    WINDOWS,
)
from scoreloom.operators.bit_filter import add_keys, block_count, might_contain
from scoreloom.operators.scratch import ScratchFolder
from scoreloom.session import checkpoint

BATCH_BYTES = 2 * MEGABYTE

# Maximum number of frequent n-grams to broadcast. Each takes 16 bytes.
MAX_FREQUENT = 1 << 19

# Target number of n-grams per pass. Every pass rescans the texts, so beyond MAX_PASSES the passes get larger instead.
GRAMS_PER_PASS = 2_000_000
MAX_PASSES = 4

# Approximate upper bound on the number of model weights a task holds in memory at once.
WEIGHTS_PER_SHARD = 1_000_000

# Number of slices in which the Bloom filter is merged, and number of MENTIONS blocks per lookup batch.
FILTER_SLICES = 16
BLOCKS_PER_BATCH = 64

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNey:
    """A sharded Kneser-Ney model over n-grams of up to ``order`` words.

    ``grams`` has one block of keys, weights and frequencies per shard. ``shares`` holds the shard range of each
    pass, and ``demands`` holds the number of n-grams in each frequency bin.
    """

    order: int
    grams: DataFrame
    shares: list[range]
    demands: np.ndarray
    unknown_log_probability: float

    @property
    def size(self) -> int:
        """The number of n-grams."""
        return int(self.demands.sum())

    @classmethod
    def train(
        cls, texts: DataFrame, order: int = 3, model_folder: ScratchFolder | None = None
    ) -> "KneserNey":
        """Train a model on a non-null ``text`` column. If the input is empty, every perplexity is 1.

        The model table is stored in ``model_folder`` if given; otherwise it is left in the shared folder.
        """
        spark, texts = texts.sparkSession, texts.select("text")
        model_folder = model_folder or ScratchFolder(spark)
        shard_ranges = _plan_shard_passes(texts, order)
        num_tasks = len(shard_ranges[0])
        num_shards = shard_ranges[-1].stop
        with ExitStack() as stack:
            totals_folder, *pass_folders = (
                stack.enter_context(ScratchFolder(spark))
                for _ in range(len(shard_ranges) + 1)
            )
            counts = [
                folder.keep(
                    map_shards(
                        _count_windows(texts, order, num_shards, shard_range),
                        num_tasks,
                        gram_shards.count,
                    )
                )
                for shard_range, folder in zip(shard_ranges, pass_folders)
            ]
            totals = totals_folder.keep(
                map_shards(
                    _compute_subtotals(_union_all(counts), num_shards),
                    num_tasks,
                    gram_shards.answer,
                )
            )
            count_stats = [
                *_sum_tallies(totals, 1, 6),
                *_sum_tallies(_union_all(counts), order - 1, 6),
            ]
            discounts = np.array(
                [_estimate_discounts(stats[:4].tolist()) for stats in count_stats]
            )
            n1, n2, _, _, n3_plus, total = count_stats[0].tolist()
            discount_mass = (
                discounts[0][0] * n1 + discounts[0][1] * n2 + discounts[0][2] * n3_plus
            )
            unknown_probability = (
                discount_mass / total / (n1 + n2 + n3_plus + 1) if total else 1.0
            )

            compute_weights = partial(
                gram_shards.weigh, num_shards, discounts, total, unknown_probability
            )
            parts = []
            for shard_range, pass_counts, folder in zip(
                shard_ranges, counts, pass_folders
            ):
                blocks = _filter_shard_range(
                    pass_counts.union(totals), shard_range
                ).where(col("kind") != TALLIES)
                parts.append(
                    model_folder.keep(map_shards(blocks, num_tasks, compute_weights))
                )
                folder.clear()
        ngrams = _union_all(parts)
        (frequency_histogram,) = _sum_tallies(ngrams, 1, gram_shards.DEMAND_LEVELS)
        return cls(
            order,
            ngrams.where(col("kind") == WEIGHTS),
            shard_ranges,
            frequency_histogram,
            math.log(unknown_probability),
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (the words in ``text`` plus the end marker) and ``log_perplexity`` per ``doc_id``."""
        aggregations = F.sum("n_tokens").alias("n_tokens"), F.sum("weight").alias(
            "weight"
        )
        with ScratchFolder(texts.sparkSession) as scratch:
            partial_scores = []
            for shard_range, terms in zip(
                self.shares,
                _build_score_terms(texts, self.order, self.shares, *self._summary()),
            ):
                blocks = (
                    _filter_shard_range(self.grams, shard_range)
                    .coalesce(len(shard_range))
                    .union(terms)
                )
                matched = map_shards(
                    blocks,
                    len(shard_range),
                    _join_shard_weights,
                    "doc_id bigint, n_tokens bigint, weight bigint",
                )
                partial_scores.append(
                    scratch.keep(matched.groupBy("doc_id").agg(*aggregations))
                )
            log_perplexity = (
                -col("weight") / MILLION / col("n_tokens")
                - self.unknown_log_probability
            )
            scores = _union_all(partial_scores).groupBy("doc_id").agg(*aggregations)
            return checkpoint(
                scores.select(
                    "doc_id", "n_tokens", log_perplexity.alias("log_perplexity")
                )
            )

    def _summary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return keys and weights of up to ``MAX_FREQUENT`` most frequent n-grams, and a Bloom filter of the rest."""
        spark = self.grams.sparkSession
        filter_size = block_count(self.size)
        min_frequent_bin = np.count_nonzero(
            np.cumsum(self.demands[::-1]) > MAX_FREQUENT
        )

        def split_by_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            bloom_filter = np.zeros(filter_size, np.int64)
            for shard, _, (keys, weights, frequencies), _ in from_batches(batches):
                is_frequent = gram_shards.frequency_bin(frequencies) >= min_frequent_bin
                add_keys(bloom_filter, keys[~is_frequent])
                yield Block(shard, WEIGHTS, [keys[is_frequent], weights[is_frequent]])
            yield from (
                Block(i, FILTER, [part])
                for i, part in enumerate(np.array_split(bloom_filter, FILTER_SLICES))
            )

        def merge_filter_slices(shard: int, blocks: Iterator[Block]) -> Iterator[Block]:
            for kind, group in groupby(blocks, attrgetter("kind")):
                if kind == FILTER:
                    yield Block(
                        shard,
                        kind,
                        [reduce(np.bitwise_or, (block.arrays[0] for block in group))],
                    )
                else:
                    yield from group

        num_tasks = spark.sparkContext.defaultParallelism
        parts = self.grams.coalesce(num_tasks).mapInArrow(
            lambda batches: to_batches(split_by_frequency(batches)), SCHEMA
        )
        with ScratchFolder(spark) as scratch:
            summary = scratch.keep(map_shards(parts, num_tasks, merge_filter_slices))
            frequent = [
                np.empty((2, 0), np.int64),
                *(block.arrays for block in collect_blocks(summary, WEIGHTS)),
            ]
            bloom_filter = np.zeros(filter_size, np.int64)
            for block in collect_blocks(summary, FILTER):
                np.array_split(bloom_filter, FILTER_SLICES)[block.shard][:] = (
                    block.arrays[0]
                )
        return *concat_tables(frequent), bloom_filter


def _plan_shard_passes(texts: DataFrame, order: int) -> list[range]:
    """Return the shard range for each pass, sized from the token count of ``texts``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            yield pa.record_batch(
                {"tokens": [len(hash_words_fast(batch["text"])[0]) + len(batch)]}
            )

    with ScratchFolder(texts.sparkSession) as scratch:
        num_tokens = (
            scratch.keep(texts.mapInArrow(count_tokens, "tokens bigint"))
            .agg(zeroifnull(F.sum("tokens")))
            .first()[0]
        )
    num_passes = min(num_tokens // GRAMS_PER_PASS + 1, MAX_PASSES)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shards_per_pass = max(
        parallelism, math.ceil(num_tokens * order / num_passes / WEIGHTS_PER_SHARD)
    )
    return [
        range(i * shards_per_pass, (i + 1) * shards_per_pass) for i in range(num_passes)
    ]


def _union_all(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _filter_shard_range(blocks: DataFrame, shard_range: range) -> DataFrame:
    return blocks.where(col("shard").between(shard_range[0], shard_range[-1]))


def _sum_tallies(blocks: DataFrame, *shape: int) -> np.ndarray:
    """Sum the ``TALLIES`` blocks across all shards."""
    tallies = (
        np.array(block.arrays, np.int64).reshape(shape)
        for block in collect_blocks(blocks, TALLIES)
    )
    return sum(tallies, np.zeros(shape, np.int64))


def _estimate_discounts(count_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _hash_words_with_markers(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes padded with begin and end markers, and each text's first token offset and token count."""
    hashes, counts = hash_words_fast(texts)
    offsets = counts_to_offsets(counts + order)
    padded_hashes = np.full(offsets[-1], BEGIN, np.int64)
    starts = offsets[:-1] + order - 1
    padded_hashes[concat_ranges(starts, counts)] = hashes.view(np.int64)
    padded_hashes[offsets[1:] - 1] = END
    return padded_hashes, starts, counts + 1


def _count_windows(
    texts: DataFrame, order: int, num_shards: int, shard_range: range
) -> DataFrame:
    """Count sliding windows of ``order`` tokens within each batch, for the shards in ``shard_range``."""

    def emit_window_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            padded_hashes, starts, counts = _hash_words_with_markers(
                batch["text"], order
            )
            window_starts = concat_ranges(starts - order + 1, counts)
            words = [padded_hashes[pos:][window_starts] for pos in range(order)]
            pass_rows = np.flatnonzero(
                in_shard_range(
                    reduce(gram_shards.extended, words[-2:]), shard_range, num_shards
                )
            )
            columns = gram_shards.aggregate_window_counts(
                [*(column[pass_rows] for column in words), np.ones_like(pass_rows)]
            )
            for shard, rows in group_indices_by_shard(
                gram_shards.assign_ngram_shards(columns[:-1], num_shards)
            ):
                yield Block(shard, WINDOWS, [column[rows] for column in columns])

    return texts.mapInArrow(
        lambda batches: to_batches(emit_window_blocks(batches)), SCHEMA
    )


def _compute_subtotals(counts: DataFrame, num_shards: int) -> DataFrame:
    """Compute each shard's word and context subtotals, addressed to their owner shards."""

    def emit_subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts_block in from_batches(batches):
            yield from to_batches(
                gram_shards.emit_subtotal_blocks(num_shards, counts_block)
            )

    return counts.where(col("kind") == COUNTS).mapInArrow(emit_subtotals, SCHEMA)


def _build_score_terms(
    texts: DataFrame,
    order: int,
    shard_ranges: list[range],
    keys: np.ndarray,
    weights: np.ndarray,
    bloom_filter: np.ndarray,
) -> list[DataFrame]:
    """Build one DataFrame per pass, with ``SCORES`` for frequent n-grams and ``MENTIONS`` to look up the rest.

    The first pass also includes each document's token count.
    """
    get_index = cache_per_worker(texts.sparkSession, pd.Index, keys)
    num_shards = shard_ranges[-1].stop
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(
        (np.append(weights, 0), bloom_filter)
    )

    def look_up_ngrams(shard_range: range, batch: pa.RecordBatch) -> Iterator[Block]:
        frequent_index, (frequent_weights, rare_filter) = (
            get_index(),
            lookup_broadcast.value,
        )
        doc_ids, (padded_hashes, starts, counts) = batch[
            "doc_id"
        ].to_numpy(), _hash_words_with_markers(batch["text"], order)
        offsets = counts_to_offsets(counts + order - 1)
        is_scored = padded_hashes != BEGIN
        # Begin markers are not tokens, but they form the context of the first token.
        is_scored[starts - 1] = True
        ngram_keys = padded_hashes
        subtotals = np.zeros(len(doc_ids), np.int64)
        lookups = []
        for length in range(1, order + 1):
            if length > 1:
                ngram_keys = gram_shards.extended(np.roll(ngram_keys, 1), padded_hashes)
            if length <= 2:
                shard_keys = ngram_keys
                positions = np.flatnonzero(
                    is_scored & in_shard_range(ngram_keys, shard_range, num_shards)
                )
            weight_indices = frequent_index.get_indexer(ngram_keys[positions])
            subtotals += np.diff(
                counts_to_offsets(frequent_weights[weight_indices])[
                    np.searchsorted(positions, offsets)
                ]
            )
            maybe_in_model = weight_indices >= 0
            candidates = np.flatnonzero(weight_indices < 0)
            candidates = candidates[
                might_contain(rare_filter, ngram_keys[positions[candidates]])
            ]
            maybe_in_model[candidates], rare_positions = True, positions[candidates]
            doc_indices = counts_to_segment_ids(
                np.diff(np.searchsorted(rare_positions, offsets))
            )
            lookups.append(
                (
                    hash_to_shard(shard_keys[rare_positions], num_shards),
                    doc_indices,
                    ngram_keys[rare_positions],
                )
            )
            # An n-gram can only be in the model if its suffix is, so prune the other positions.
            positions = positions[maybe_in_model]
        owner_shards, doc_indices, lookup_keys = concat_tables(lookups)
        doc_order = np.argsort(doc_indices, kind="stable")
        for shard, rows in group_indices_by_shard(owner_shards[doc_order]):
            unique_doc_indices, keys_per_doc = np.unique(
                doc_indices[doc_order[rows]], return_counts=True
            )
            yield Block(
                shard,
                MENTIONS,
                [
                    doc_ids[unique_doc_indices],
                    keys_per_doc,
                    lookup_keys[doc_order[rows]],
                ],
            )
        yield Block(
            shard_range[doc_ids[0] % len(shard_range)],
            SCORES,
            [doc_ids, counts * (shard_range.start == 0), subtotals],
        )

    def process_partition(
        shard_range: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return to_batches(
            block
            for batch in split_batches_by_size(batches, BATCH_BYTES)
            for block in look_up_ngrams(shard_range, batch)
        )

    return [
        texts.select("doc_id", "text").mapInArrow(
            partial(process_partition, shard_range), SCHEMA
        )
        for shard_range in shard_ranges
    ]


def _join_shard_weights(_: int, blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``n_tokens`` and ``weight`` sums per document.

    The task holds one shard's weights in memory and streams the remaining blocks.
    """
    key_index = pd.Index([], np.int64)
    weights = np.zeros(1, np.int64)
    for kind, group in groupby(blocks, attrgetter("kind")):
        for block_batch in batched(group, BLOCKS_PER_BATCH):
            columns = concat_tables(block.arrays for block in block_batch)
            if kind == WEIGHTS:
                key_index = pd.Index(columns[0])
                weights = np.append(columns[1], 0)
                continue
            if kind == MENTIONS:
                doc_ids, keys_per_doc, keys = columns
                columns = [
                    doc_ids,
                    np.zeros_like(doc_ids),
                    segment_sums(weights[key_index.get_indexer(keys)], keys_per_doc),
                ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "weight"])
