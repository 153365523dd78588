"""Test spaced-seed overlap detection against brute-force alignment of every benchmark item at every offset."""

import random
from itertools import combinations

import pytest

from scoreloom.llm import queries
from scoreloom.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination,
)
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.texts import (
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
    replace_words,
)
from tests.rows import read_rows


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_overlap_allows_at_most_two_substitutions_at_any_position(spark):
    item = " ".join(f"word{i}" for i in range(13))
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            f"Before it: {replace_words(item, *positions).upper()}, and after."
            for positions in substitutions
        ],
    )
    actual = collect_column_by_doc_id(
        contamination(docs, benchmark(spark, [item])), "contaminated"
    )
    assert actual == {
        doc_id: len(positions) <= 2 for doc_id, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force(spark, request, monkeypatch, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("scoreloom.operators.bit_filter.MAX_BLOCKS", 1)
    rng = random.Random(1)
    items = dict(
        enumerate(
            [
                *(generate_text(count, count) for count in (5, 8, 10, 12, 13, 25, 40)),
                "ha " * 14,
            ]
        )
    )
    texts = {}
    for doc_id in range(150):
        words = rng.choice(list(items.values())).split()[
            rng.choice([0, 0, 3]) : rng.choice([None, None, -2])
        ]
        passage = replace_words(
            " ".join(words),
            *rng.choices(range(len(words) + 1), k=rng.choice([0, 0, 1, 2, 6])),
        )
        texts[doc_id] = (
            f"{generate_text(doc_id + 99, rng.choice([0, 2, 9]))}\n{passage}! {generate_text(-1, rng.choice([0, 7]))}"
        )
    expected = brute_force.benchmark_overlaps(texts, items)
    assert {item_id for _, item_id, *_ in expected} == set(items) - {0}
    assert (
        collect_sorted_tuples(
            find_benchmark_overlaps(documents(spark, texts), benchmark(spark, items))
        )
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(window=13, substitutions=0, masks=("1" * 13,))
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(substitutions=3)


def test_query_flags_exactly_the_documents_with_benchmark_ngrams(spark, sample_dir):
    def extract_ngrams(text):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return set(zip(*[words[start:] for start in range(11)]))

    benchmark_ngrams = set().union(
        *[extract_ngrams(item["text"]) for item in read_rows(sample_dir, "benchmark")]
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_document_texts(sample_dir).items()
    }
    assert any(expected.values())
    assert (
        collect_column_by_doc_id(
            queries.benchmark_contamination(spark, sample_dir), "contaminated"
        )
        == expected
    )
