"""Test banded edit distance and the edit-distance join against all-pairs Levenshtein distance."""

import random

import pytest
from pyspark.sql.functions import col

from scoreloom.llm import line_dedup, queries
from scoreloom.llm.edit_distance import banded_levenshtein
from scoreloom.llm.line_dedup import find_duplicate_lines, deduplicate_lines_with_stats
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
)


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_distance_is_exact_up_to_limit(spark, limit):
    rng, alphabet = random.Random(limit), "aab🙂é"
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 10, 90])))
        for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * limit + 2), alphabet))
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = pairs_df.withColumn(
        "distance", banded_levenshtein(col("a"), col("b"), limit)
    )
    assert collect_sorted_tuples(actual) == sorted(
        (a, b, min(brute_force.edit_distance(a, b), limit + 1)) for a, b in pairs
    )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "is_large"),
    [(2, 20, False), (3, 6, True), (1, 2, False), (0, 1, False)],
)
def test_duplicate_lines_match_brute_force(
    spark, request, monkeypatch, max_edits, min_chars, is_large
):
    if is_large:
        monkeypatch.setattr(line_dedup, "FIRST_BLOCK", 1)
        request.getfixturevalue("as_if_large")
    rng = random.Random(max_edits)
    alphabet = "abcdefg 🙂é"
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in (2, 5, 7, 19, 20, 21, 22, 30, 45)
    ] + ["ab" * 12]
    while len(lines) < 300:
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.randint(0, 5), alphabet)
        )
    rng.shuffle(lines)
    texts = dict(
        enumerate(
            [*("\n".join(lines[i : i + 6]) for i in range(0, 300, 6)), *EDGE_CASE_TEXTS]
        )
    )
    actual = find_duplicate_lines(documents(spark, texts), max_edits, min_chars)
    assert collect_sorted_tuples(actual) == brute_force.duplicate_lines(
        texts, max_edits, min_chars
    )


def test_dedup_keeps_first_occurrence_and_blank_lines(spark):
    footer = "Page 1 of the annual report"
    texts = {
        5: f"Later\n\n{footer.replace('1', '12')}\n\n}}\nEnd",
        3: f"{footer}\n}}\n\n{footer}",
    }
    assert collect_sorted_tuples(
        deduplicate_lines_with_stats(documents(spark, texts))
    ) == [
        (3, 4, 1, 0, f"{footer}\n}}\n"),
        (5, 6, 1, 1, "Later\n\n\nEnd"),
    ]


def test_shared_segment_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    numbered = [
        f"This is page {page:04d} of the annual report" for page in range(2_000)
    ]
    prefixed = [
        f"{generate_text('prefix', 20)} {random.Random(seed).randbytes(12).hex()}"
        for seed in range(2_000)
    ]
    assert collect_sorted_tuples(
        find_duplicate_lines(documents(spark, numbered + prefixed))
    ) == [(doc_id, 0, False) for doc_id in range(1, 2_000)]
    assert sum(pair_counts) < 4_000


def test_query_removes_and_counts_duplicate_lines(spark, sample_dir):
    rows = collect_by_doc_id(queries.deduplicated_lines(spark, sample_dir))
    texts = read_document_texts(sample_dir)
    before, after = (
        [line for text in source for line in text.split("\n") if line.strip()]
        for source in (texts.values(), [row["text"] for row in rows.values()])
    )
    assert (
        set(rows) == set(texts)
        and len(set(after)) == len(after)
        and set(after) <= set(before)
    )
    assert sum(row["n_exact"] for row in rows.values()) == len(before) - len(
        set(before)
    )
    assert (
        sum(row["n_near"] for row in rows.values()) == len(set(before) - set(after)) > 0
    )
