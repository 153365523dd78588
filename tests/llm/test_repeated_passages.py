"""Test maximal repeat detection and removal against brute-force substring counting."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import queries
from scoreloom.llm.batches import utf8_bytes
from scoreloom.llm.repeated_passages import remove_repeats, find_repeat_groups
from scoreloom.llm.suffix_array import WindowHasher, build_repeat_trees
from tests.compare import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_document_texts,
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=3, max_size=12), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    )
)
def test_repeat_trees_contain_all_maximal_repeats_and_occurrences(text_counts):
    strings = [text.encode() for text, _ in text_counts]
    copies = np.array([count for _, count in text_counts])
    string_ids = np.repeat(np.arange(len(strings)), copies).tolist()
    expected = [
        (
            repeat,
            len(positions),
            sorted({(string_ids[index], offset) for index, offset in positions}),
        )
        for repeat, positions in brute_force.find_maximal_repeats(
            [strings[i] for i in string_ids], 3
        ).items()
    ]
    actual = []
    for suffixes, repeats in build_repeat_trees(
        *utf8_bytes(pa.array(strings)), copies, 3, WindowHasher()
    ):
        for length, first, last, occurrences in repeats:
            positions = sorted(suffix[:2] for suffix in suffixes[first : last + 1])
            actual.append(
                (
                    strings[positions[0][0]][positions[0][1] :][:length],
                    occurrences,
                    positions,
                )
            )
    assert sorted(actual) == sorted(expected)


def generate_texts_with_repeats(size):
    """Generate texts that mix random characters with substrings of earlier texts, each roughly ``size`` bytes long."""
    rng = random.Random(size)
    texts = [generate_text(size, size)]
    for _ in range(40):
        source = rng.choice(texts)
        start = rng.randint(0, len(source))
        length = rng.choice([size // 2, size - 1, size, size + 1, 3 * size])
        padding = [
            "".join(rng.choices("abcdéü漢", k=rng.choice([0, 1, size])))
            for _ in range(2)
        ]
        texts.append(
            source[start : start + length].join(padding)
            + rng.choice(["", texts[0][: size * 3 // 4]])
        )
    hex_text = rng.randbytes(size).hex()
    return dict(
        enumerate(
            [
                *texts,
                hex_text[:size],
                f"{hex_text[:size]}x",
                hex_text[size + 1 :] * 2,
                "abc" * size,
                *EDGE_CASE_TEXTS,
            ]
        )
    )


@pytest.mark.parametrize(
    ("size", "is_crowded"), [(400, False), (400, True), (24, True), (1, False)]
)
def test_remove_repeats_matches_brute_force(
    spark, request, monkeypatch, settings, size, is_crowded
):
    if is_crowded:
        request.getfixturevalue("as_if_large")
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
        for name, value in {
            "MAX_FRAGMENTS_PER_ANCHOR": 2,
            "FRAGMENTS_PER_ARRAY": 3,
            "WINDOWS_PER_STEP": 999,
        }.items():
            monkeypatch.setattr(f"scoreloom.llm.repeated_passages.{name}", value)
    texts = generate_texts_with_repeats(size)
    rows = collect_by_doc_id(remove_repeats(documents(spark, texts), size))
    actual = {
        doc_id: ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for doc_id, row in rows.items()
    }
    assert actual == brute_force.remove_repeated_passages(texts, size)


def test_repeat_groups_list_all_occurrences(spark):
    texts = generate_texts_with_repeats(24)
    groups = defaultdict(list)
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    for group_id, length, occurrences, *position in collect_sorted_tuples(
        find_repeat_groups(documents(spark, texts), 24)
    ):
        groups[group_id, length, occurrences].append(tuple(position))
    covered = set()
    for (_, length, occurrences), positions in groups.items():
        repeat = contents[positions[0][0]][positions[0][1] :][:length]
        expected = [
            (doc, i)
            for doc, data in contents.items()
            for i in range(len(data))
            if data.startswith(repeat, i)
        ]
        assert (
            len(repeat) >= 24
            and positions == expected
            and occurrences == len(positions) > 1
        )
        covered |= {
            (doc, start + offset)
            for doc, start in positions
            for offset in range(length)
        }
    removed = brute_force.remove_repeated_passages(texts, 24)
    assert covered == {
        (doc, i)
        for doc, (spans, _) in removed.items()
        for span in spans
        for i in range(*span)
    }


def test_query_matches_brute_force(spark, sample_dir):
    texts = read_document_texts(sample_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in sorted(
            brute_force.remove_repeated_passages(texts).items()
        )
    ]
    columns = "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, sample_dir), *columns)
        == expected
    )
