"""BagMinHash signatures, and the classes of near duplicates against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import near_duplicates, queries
from scoreloom.llm.bag_minhash import Bags, compute_signatures
from scoreloom.llm.near_duplicates import cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
    replace_words,
)


def sign(texts, n_hashes, width=1):
    return compute_signatures(Bags.of(pa.array(texts), width), n_hashes)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a", "a a"),
        ("a " * 5 + "b " * 7, "a " * 6 + "b " * 3 + "c"),
        ("a " * 1_000 + "b", "a " * 700 + "b " * 100),
        (generate_text(1, 3_000), generate_text(2, 2_000)),
        ("a b", "c d"),
    ],
    ids=["one word", "small weights", "heavy word", "long texts", "disjoint"],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    n_hashes = 8_192
    similarity = brute_force.weighted_jaccard(
        *[brute_force.count_shingles(text, 1) for text in (one, other)]
    )
    first, second = sign([one, other], n_hashes)
    assert abs(np.mean(first == second) - similarity) <= 4 * np.sqrt(
        similarity * (1 - similarity) / n_hashes
    )


def test_signatures_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(count, count) for count in (3, 30, 300, 3_000)],
    ]
    assert (
        sign(texts, 128, 5) == np.concatenate([sign([text], 128, 5) for text in texts])
    ).all()


def generate_near_duplicates(seed, n_texts):
    """Generate texts by repeatedly copying an earlier text and replacing up to three words."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 100)]
    while len(texts) < n_texts:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(100)] = f"edit{rng.randrange(50)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("is_large", [False, True])
def test_clusters_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    distinct_words = " ".join(f"w{i}" for i in range(49))
    texts = [
        *generate_near_duplicates(1, 200),
        *generate_near_duplicates(2, 30),
        *[
            f"{generate_text('boilerplate', 80)} {generate_text(i, 5 + i)}"
            for i in range(40)
        ],
        *["spam " * count for count in (100, 90, 50)],
        distinct_words,
        replace_words(distinct_words, 20),
        distinct_words.upper().replace(" ", "\n"),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force.near_duplicate_classes(dict(enumerate(texts)))
    assert (
        expected[texts.index(distinct_words)]
        == expected[texts.index(replace_words(distinct_words, 20))]
    )
    assert (
        collect_column_by_doc_id(
            cluster_near_duplicates(documents(spark, texts)), "class_id"
        )
        == expected
    )


def test_skewed_buckets_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    copies = [f"{generate_text('original', 200)} copy{i}" for i in range(1_500)]
    boilerplate = [
        f"{generate_text('boilerplate', 150)} {generate_text(i, 60)}"
        for i in range(1_500)
    ]
    clusters = collect_column_by_doc_id(
        cluster_near_duplicates(documents(spark, copies + boilerplate)), "class_id"
    )
    assert set(clusters.values()) == {0, *range(1_500, 3_000)}
    assert sum(pair_counts) < 5 * len(clusters)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_classes(read_document_texts(sample_dir))
    assert (
        collect_column_by_doc_id(queries.near_duplicates(spark, sample_dir), "class_id")
        == expected
    )
