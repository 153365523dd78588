"""Per-shard computations that run between shuffles when training a Kneser-Ney model.

N-grams are sharded by their last two words, and unigrams by the word itself. This co-locates each n-gram with its
back-off n-grams down to the bigram, and spreads a frequent word across all shards. Each context and last word is
aggregated by its owner shard, which receives one subtotal from each shard and sends back the total.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd

from scoreloom.llm.blocks import (
    Block,
    group_indices_by_shard,
    hash_to_shard,
    concat_tables,
)

(
    WINDOWS,
    COUNTS,
    SUBTOTALS,
    TOTALS,
    REPLIES,
    TALLIES,
    WEIGHTS,
    FILTER,
    MENTIONS,
    SCORES,
) = range(10)

# Arbitrary sentinel hashes for the begin-of-text and end-of-text markers.
BEGIN = 0x243F6A8885A308D3
END = 0x13198A2E03707344

# Weights are fixed-point integers in millionths of a nat, so sums do not depend on summation order.
MILLION = 1_000_000

# A shard aggregates its buffer once more than this many new windows arrive, so duplicates do not accumulate.
WINDOWS_AT_ONCE = 1_000_000

DEMAND_LEVELS = 256


class NGramTable(NamedTuple):
    """A shard's n-grams of one order.

    ``demand`` holds raw frequencies. ``suffixes`` maps each (n+1)-gram to the row of its suffix in this table.
    """

    words: list[np.ndarray]
    demand: np.ndarray
    counts: np.ndarray
    suffixes: np.ndarray | None = None


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each n-gram key by one word: rotate the prefix key left by one bit and XOR it with the word hash."""
    bits = keys.view(np.uint64)
    return (bits << 1 | bits >> 63).view(np.int64) ^ words


def assign_ngram_shards(words: Sequence[np.ndarray], shards: int) -> np.ndarray:
    """Return the shard of each n-gram. ``words`` has one array per word position."""
    return hash_to_shard(reduce(extended, words[-2:]), shards)


def frequency_bin(frequencies: np.ndarray) -> np.ndarray:
    """Map n-gram frequencies to log-scale bins, four per power of two."""
    return (np.log2(frequencies) * 4).astype(np.int64)


def aggregate_window_counts(windows: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the counts of identical windows. Input and output are word columns followed by a count column."""
    *words, frequencies = windows
    group_ids, unique_rows = _factorize_keys(reduce(extended, words))
    return [
        *(column[unique_rows] for column in words),
        _sum_by_group(group_ids, frequencies),
    ]


def count(shard: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Aggregate ``WINDOWS`` into the shard's ``COUNTS``, and emit ``TALLIES`` for bigrams and higher orders."""
    tables, pending_rows = [], 0
    for block in blocks:
        tables.append(block.arrays)
        pending_rows += len(block.arrays[0])
        if pending_rows > WINDOWS_AT_ONCE:
            tables = [aggregate_window_counts(concat_tables(tables))]
            pending_rows = 0
    *words, frequencies = aggregate_window_counts(concat_tables(tables))
    codes, vocabulary = pd.factorize(np.concatenate(words))
    counts_block = Block(
        shard, COUNTS, [vocabulary, *np.split(codes, len(words)), frequencies]
    )
    yield counts_block
    yield Block(
        shard,
        TALLIES,
        [
            _tally(table.counts)
            for table in _build_ngram_tables(counts_block)
            if len(table.words) > 1
        ],
    )


def emit_subtotal_blocks(shards: int, counts_block: Block) -> Iterator[Block]:
    """Yield a shard's ``SUBTOTALS``, addressed to the shards that own its contexts and last words."""
    _, owner_shards, columns = _compute_subtotals(
        _build_ngram_tables(counts_block), shards
    )
    for owner, rows in group_indices_by_shard(owner_shards):
        yield Block(
            owner, SUBTOTALS, [column[rows] for column in columns], counts_block.shard
        )


def answer(shard: int, blocks: Iterable[Block]) -> Iterator[Block]:
    """Reduce ``SUBTOTALS`` to the shard's ``TOTALS``, unigram ``TALLIES`` and row-aligned ``REPLIES`` per sender."""
    blocks = list(blocks)
    group_ids, keys = pd.factorize(
        np.concatenate([block.arrays[0] for block in blocks])
    )
    totals = [
        _sum_by_group(group_ids, np.concatenate(parts))
        for parts in zip(*(block.arrays[1:] for block in blocks))
    ]
    sort_order = np.argsort(keys)
    yield Block(shard, TOTALS, [column[sort_order] for column in (keys, *totals)])
    yield Block(shard, TALLIES, [_tally(totals[1])])
    for block, rows in zip(
        blocks,
        np.split(group_ids, np.cumsum([len(block.arrays[0]) for block in blocks])),
    ):
        yield Block(
            block.sender, REPLIES, [column[rows] for column in totals[1:]], shard
        )


def weigh(
    shards: int,
    discounts: np.ndarray,
    total: int,
    unknown: float,
    shard: int,
    blocks: Iterable[Block],
) -> Iterator[Block]:
    """Yield the shard's ``WEIGHTS`` (keys, weights, frequencies) and a ``TALLIES`` histogram by ``frequency_bin``.

    ``discounts`` has one row per n-gram order, and ``total`` is the sum of all unigram counts.
    """

    def apply_discount(counts: np.ndarray, order: int) -> np.ndarray:
        return counts - discounts[order - 1][np.minimum(counts, 3) - 1]

    def compute_unigram_probability(counts: np.ndarray) -> np.ndarray:
        return apply_discount(counts, 1) / total + unknown

    def compute_factors(
        blocks_by_kind: dict[int, list[Block]],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for (
            keys,
            frequencies,
            counts,
            length_sums,
            context_totals,
            *count_of_counts,
        ) in (block.arrays for block in blocks_by_kind[TOTALS]):
            is_word = counts > 0
            is_context = context_totals > 0
            # Boost unigram frequencies: a singleton word is far more likely to recur than a longer singleton n-gram.
            yield keys[is_word], compute_unigram_probability(
                counts[is_word]
            ) / unknown, frequencies[is_word] + 1
            count_of_counts = np.stack(count_of_counts, 1)[is_context]
            discount_mass = (
                discounts[length_sums[is_context] // count_of_counts.sum(1)]
                * count_of_counts
            ).sum(1)
            yield keys[is_context], discount_mass / context_totals[
                is_context
            ], context_totals[is_context]
        for counts_block in blocks_by_kind[COUNTS]:
            tables = _build_ngram_tables(counts_block)
            (word_rows, *context_rows), owner_shards, _ = _compute_subtotals(
                tables, shards
            )
            replies = np.empty((6, len(owner_shards)), np.int64)
            for (_, rows), reply in zip(
                group_indices_by_shard(owner_shards),
                blocks_by_kind[REPLIES],
                strict=True,
            ):
                replies[:, rows] = reply.arrays
            counts, _, context_totals, *count_of_counts = replies
            lower_order_probability = compute_unigram_probability(counts[word_rows])
            for table, rows in zip(tables, context_rows):
                order = len(table.words)
                discount_mass = sum(
                    discount * column[rows]
                    for discount, column in zip(discounts[order - 1], count_of_counts)
                )
                backoff_probability = (
                    discount_mass / context_totals[rows] * lower_order_probability
                )
                probability = (
                    apply_discount(table.counts, order) / context_totals[rows]
                    + backoff_probability
                )
                yield reduce(
                    extended, table.words
                ), probability / backoff_probability, table.demand
                if table.suffixes is not None:
                    lower_order_probability = probability[table.suffixes]

    blocks_by_kind = {COUNTS: [], TOTALS: [], REPLIES: []}
    for block in blocks:
        blocks_by_kind[block.kind].append(block)
    keys, factors, frequencies = concat_tables(compute_factors(blocks_by_kind))
    blocks_by_kind.clear()
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    weights = np.add.reduceat(
        np.rint(np.log(factors) * MILLION).astype(np.int64)[sort_order], group_starts
    )
    frequencies = np.maximum.reduceat(frequencies[sort_order], group_starts)
    yield Block(shard, WEIGHTS, [keys[group_starts], weights, frequencies])
    yield Block(
        shard,
        TALLIES,
        [np.bincount(frequency_bin(frequencies), minlength=DEMAND_LEVELS)],
    )


def _build_ngram_tables(counts_block: Block) -> list[NGramTable]:
    """Build the shard's tables for bigrams and higher orders, or a single unigram table for an order-1 model.

    Lower-order n-grams use continuation counts (the number of distinct preceding words). Those that begin a text
    cannot have a preceding word, so they keep their raw frequency.
    """
    vocabulary, *codes, frequencies = counts_block.arrays
    words = [vocabulary[column] for column in codes]
    tables = [NGramTable(words, frequencies, frequencies)]
    while len(words) > 2:
        group_ids, unique_rows = _factorize_keys(reduce(extended, words[1:]))
        words, frequencies = [
            column[unique_rows] for column in words[1:]
        ], _sum_by_group(group_ids, frequencies)
        tables.insert(
            0,
            NGramTable(
                words,
                frequencies,
                np.where(words[0] == BEGIN, frequencies, np.bincount(group_ids)),
                group_ids,
            ),
        )
    return tables


def _compute_subtotals(
    tables: list[NGramTable], shards: int
) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """Compute subtotals for a shard's distinct last words and contexts.

    Returns each n-gram's subtotal row indices, the owner shard of each row, and the subtotal columns. The columns
    are the key; a word's frequency and count; a context's length, added once per n-gram that extends it; the sum of
    those n-grams' counts; and the number of them with a count of 1, 2 and 3+.
    """
    lowest_order = tables[0]
    context_tables = [table for table in tables if len(table.words) > 1]
    key_columns = [
        lowest_order.words[-1:],
        *(table.words[:-1] for table in context_tables),
    ]
    keys, owner_shards = concat_tables(
        (reduce(extended, words), assign_ngram_shards(words, shards))
        for words in key_columns
    )
    group_ids, unique_rows = _factorize_keys(keys)
    row_indices = np.split(
        group_ids,
        np.cumsum([len(words[0]) for words in key_columns[:-1]], dtype=np.int64),
    )
    sums = np.zeros((7, len(unique_rows)), np.int64)
    np.add.at(sums[0], row_indices[0], lowest_order.demand)
    np.add.at(sums[1], row_indices[0], 1 if context_tables else lowest_order.demand)
    for table, rows in zip(context_tables, row_indices[1:]):
        np.add.at(sums[2], rows, len(table.words) - 1)
        np.add.at(sums[3], rows, table.counts)
        np.add.at(
            sums.ravel(), (3 + np.minimum(table.counts, 3)) * len(unique_rows) + rows, 1
        )
    return row_indices, owner_shards[unique_rows], [keys[unique_rows], *sums]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal keys, returning each key's group id and the index of one representative row per group."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_rows = np.empty(len(unique_keys), np.int64)
    unique_rows[group_ids] = np.arange(len(group_ids))
    return group_ids, unique_rows


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype(np.int64)


def _tally(counts: np.ndarray) -> np.ndarray:
    """Return the count-of-counts for 1, 2, 3, 4 and 3+, followed by the sum of all counts."""
    count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)
    return np.array([*count_of_counts[1:5], count_of_counts[3:].sum(), counts.sum()])
