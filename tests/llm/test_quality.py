"""Test the language model and quality rules against reference implementations and held-out labels."""

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from scoreloom.llm import queries
from scoreloom.llm.corpus import read_table
from scoreloom.llm.kneser_ney import KneserNey
from scoreloom.llm.perplexity_filter import classify_by_perplexity
from scoreloom.llm.quality_rules import judge_documents, compute_text_statistics
from scoreloom.operators.scratch import ScratchFolder
from scoreloom.session import shared_folder
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    collect_column_by_doc_id,
    documents,
    ids,
    generate_text,
    read_document_texts,
)
from tests.rows import read_rows

TRAINING_TEXTS = [
    *[generate_text(seed, seed * 7) for seed in range(40)],
    generate_text(3, 21),
    *EDGE_CASE_TEXTS[:5],
]
STATISTICS_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_reference_probabilities_sum_to_one():
    model = brute_force.KneserNey(TRAINING_TEXTS, 3)
    for context in [
        ("\t", "\t"),
        ("\t", "ka"),
        ("ka", "lo"),
        ("unseen", "ka"),
        ("ka", "unseen"),
    ]:
        assert sum(
            model.probability((*context, word))
            for word in [*model.followers[()], "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "max_frequent", "count"),
    [(3, 99_999, 99), (3, 50, 99), (4, 0, 99), (1, 9, 99), (2, 9, 2)],
)
def test_perplexity_matches_reference_model(
    spark, request, monkeypatch, order, max_frequent, count
):
    if order == 4:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr("scoreloom.llm.kneser_ney.MAX_FREQUENT", max_frequent)
    texts = [*TRAINING_TEXTS[::9], generate_text("new", 300), *EDGE_CASE_TEXTS]
    reference = brute_force.KneserNey(TRAINING_TEXTS[:count], order)
    scores = KneserNey.train(documents(spark, TRAINING_TEXTS[:count]), order).score(
        documents(spark, texts)
    )
    expected = {
        doc_id: reference.log_perplexity(text) for doc_id, text in enumerate(texts)
    }
    assert collect_column_by_doc_id(scores, "log_perplexity") == pytest.approx(
        expected, abs=1e-5
    )


def test_multi_pass_model_matches_reference_and_cleans_up_scratch_files(
    spark, monkeypatch
):
    for name, value in {
        "GRAMS_PER_PASS": 1_000,
        "MAX_PASSES": 2,
        "MAX_FREQUENT": 50,
    }.items():
        monkeypatch.setattr(f"scoreloom.llm.kneser_ney.{name}", value)
    texts = [*TRAINING_TEXTS[::9], generate_text("new", 300), *EDGE_CASE_TEXTS]
    reference = brute_force.KneserNey(TRAINING_TEXTS, 3)
    shared_dir = Path(shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with ScratchFolder(spark) as scratch_dir:
        model = KneserNey.train(documents(spark, TRAINING_TEXTS), 3, scratch_dir)
        assert len(set(shared_dir.iterdir()) - initial_paths) == 1
        scores = model.score(documents(spark, texts))
    assert set(shared_dir.iterdir()) == initial_paths
    expected = {
        doc_id: reference.log_perplexity(text) for doc_id, text in enumerate(texts)
    }
    assert collect_column_by_doc_id(scores, "log_perplexity") == pytest.approx(
        expected, abs=1e-5
    )


def test_perplexity_threshold_is_calibrated_per_language(spark):
    simple_texts = [
        " ".join(random.Random(seed).choices("uvw", k=60)) for seed in range(40)
    ]
    texts = [
        *simple_texts,
        *[generate_text(seed, 60) for seed in range(40)],
        generate_text(50, 60),
        generate_text(51, 60),
        generate_text(52, 60).upper(),
    ]
    languages = pa.array(["simple"] * 40 + ["rich"] * 40 + ["simple", "rich", "rich"])
    rows = collect_by_doc_id(
        classify_by_perplexity(
            documents(spark, texts, lang=languages), ids(spark, list(range(80)))
        )
    )
    assert [doc_id for doc_id in sorted(rows) if not rows[doc_id]["kept"]] == [80, 82]
    assert rows[80]["threshold"] < rows[80]["perplexity"] < rows[81]["threshold"]


def test_model_trains_on_half_of_trusted_documents_regardless_of_count(
    spark, as_if_large
):
    # Each text is a single unique word, so texts seen in training have lower perplexity.
    texts = [f"word{i}" for i in range(6_101)]
    docs = documents(spark, texts, lang=pa.array(["en"] * len(texts)))
    perplexities = collect_column_by_doc_id(
        classify_by_perplexity(docs, ids(spark, list(range(6_001)))), "perplexity"
    )
    training_ids = [
        doc_id
        for doc_id, perplexity in perplexities.items()
        if perplexity < perplexities[6_100]
    ]
    assert len(training_ids) == 3_001 and max(training_ids) < 6_001


def test_empty_trusted_set_rejects_no_documents(spark):
    docs = documents(
        spark,
        [generate_text(1, 50), generate_text(2, 50).upper()],
        lang=pa.array(["en", None]),
    )
    for classifier in (classify_by_perplexity, judge_documents):
        assert collect_column_by_doc_id(classifier(docs, ids(spark, [])), "kept") == {
            0: True,
            1: True,
        }


def test_text_statistics_match_brute_force(spark):
    rng, ngram = random.Random(1), "a b c d e f g h"
    random_texts = [
        "".join(rng.choices(["a ", "a ", "a ", "b ", "#\n", "\n"], k=count))
        for count in range(0, 150, 3)
    ]
    boundary_texts = [
        ngram,
        f"{ngram} {ngram}",
        f"{ngram} x\n{ngram} i",
        "a " * 8,
        "a " * 9,
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *boundary_texts]
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            compute_text_statistics(documents(spark, texts)),
            "doc_id",
            *STATISTICS_COLUMNS,
        )
        == expected
    )


def test_log_ratio_matches_exact_counts_without_hash_collisions(spark, as_if_large):
    texts = [*[generate_text(seed, 40) for seed in range(12)], *EDGE_CASE_TEXTS]
    features = [
        [*words, *pairwise(words)]
        for words in map(brute_force.WORD_PATTERN.findall, texts)
    ]
    raw = Counter(sum(features, []))
    target = Counter(sum(features[:5], []))
    prior = target.total() / raw.total()
    weights = {
        gram: math.log((target[gram] + 10 * prior) / (count + 10) / prior)
        for gram, count in raw.items()
    }
    expected = {
        doc_id: sum(map(weights.get, grams)) / max(len(grams), 1)
        for doc_id, grams in enumerate(features)
    }
    scores = judge_documents(
        documents(spark, texts), ids(spark, [0, 1, 2, 3, 4, 4, None]), buckets=1 << 40
    )
    assert collect_column_by_doc_id(scores, "log_ratio") == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize(
    ("judge", "good_kept", "junk_dropped"),
    [(classify_by_perplexity, 0.98, 0.7), (judge_documents, 0.95, 0.9)],
)
def test_predictions_agree_with_held_out_labels(
    spark, sample_dir, judge, good_kept, junk_dropped
):
    labels = read_rows(sample_dir, "labels")
    positive_ids, negative_ids = (
        [row["doc_id"] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    rows = collect_by_doc_id(
        judge(
            read_table(spark, sample_dir, "documents"), ids(spark, positive_ids[100:])
        )
    )
    # The base rules drop short texts regardless of quality, so exclude those when evaluating the model.
    predictions = [
        rows[doc_id]["kept"]
        for doc_id in positive_ids[:100]
        if not rows[doc_id].get("base_failed")
    ]
    assert sum(predictions) >= good_kept * len(predictions)
    assert sum(
        not rows[doc_id]["kept"] for doc_id in negative_ids
    ) >= junk_dropped * len(negative_ids)


def test_quality_rules_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.quality_verdicts(spark, sample_dir),
        "doc_id",
        *STATISTICS_COLUMNS,
        "kept",
    )
    texts = sorted(read_document_texts(sample_dir).items())
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in texts]
    assert [row[:-1] for row in rows] == expected
    assert not any(failed and kept for *_, failed, kept in rows)
