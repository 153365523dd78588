"""Test every operator and stage on nulls, duplicates, extreme text lengths, column name conflicts and empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from scoreloom.llm.corpus import (
    semi_join_ids,
    anti_join_ids,
    select_most_frequent,
    read_table,
    select_texts,
    get_trusted_ids,
)
from scoreloom.llm.decontamination import contamination
from scoreloom.llm.line_dedup import deduplicate_lines_with_stats
from scoreloom.llm.near_duplicates import cluster_near_duplicates
from scoreloom.llm.perplexity_filter import classify_by_perplexity
from scoreloom.llm.quality_rules import judge_documents
from scoreloom.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from scoreloom.llm.repeated_passages import remove_repeats
from scoreloom.llm.secret_scan import find_secrets
from scoreloom.llm.sentence_pieces import decode_pieces, encode_pieces
from scoreloom.llm.token_counts import count_tokens
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.session import new_folder
from tests.compare import collect_sorted_tuples
from tests.llm.texts import collect_by_doc_id, ids, generate_text

NULL_TEXT = -5
EMPTY_TEXT = 0
LONG_TEXT = 1
TWIN = 2
OTHER_TWIN = 3
REPEATED_ROW = 4
REPEATED_ID = 5
LEAKED = 2**62
BENCHMARK_ITEM = generate_text("item", 30)
DOCUMENT_ROWS = [
    (NULL_TEXT, None, None),
    (EMPTY_TEXT, "", "en"),
    (LONG_TEXT, generate_text("long", 200_000), "en"),
    (OTHER_TWIN, generate_text("twin", 120), None),
    (TWIN, generate_text("twin", 120), None),
    *[(REPEATED_ROW, generate_text("row", 120), "en")] * 3,
    (REPEATED_ID, None, "en"),
    (REPEATED_ID, "b " + BENCHMARK_ITEM, "en"),
    (REPEATED_ID, "a " + generate_text("id", 120), "en"),
    (LEAKED, generate_text("leak", 90) + " " + BENCHMARK_ITEM, "en"),
    (None, generate_text("row", 120), "en"),
]
ALL_IDS = {
    NULL_TEXT,
    EMPTY_TEXT,
    LONG_TEXT,
    TWIN,
    OTHER_TWIN,
    REPEATED_ROW,
    REPEATED_ID,
    LEAKED,
}
CONFLICTING_COLUMN_NAMES = "row count kept ids gone line_no start content spans size hashes bucket key level n_tokens a.b".split()


def token_files(docs, _):
    output_dir = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, tokenizer_path(BYTE_TOKENIZER), end_id=2)
    return read_token_files(docs.sparkSession, output_dir)


def there_and_back(docs, _):
    return decode_pieces(
        encode_pieces(docs, tokenizer_path(PIECE_MODEL)), tokenizer_path(PIECE_MODEL)
    )


def trusted(docs, corpus_dir):
    return get_trusted_ids(read_table(docs.sparkSession, corpus_dir, "labels"))


# Each entry pairs an operator with a subset of its expected output, keyed by doc_id.
OPERATORS = {
    "near duplicates": (
        lambda docs, _: cluster_near_duplicates(docs),
        {
            EMPTY_TEXT: {"class_id": NULL_TEXT},
            OTHER_TWIN: {"class_id": TWIN},
            REPEATED_ROW: {"kept": True},
        },
    ),
    "sentence pieces": (
        there_and_back,
        {
            NULL_TEXT: {"ids": []},
            EMPTY_TEXT: {"ids": []},
            REPEATED_ID: {"decoded": "a " + generate_text("id", 120)},
        },
    ),
    "lines": (
        lambda docs, _: deduplicate_lines_with_stats(docs),
        {
            NULL_TEXT: {"text": ""},
            TWIN: {"n_exact": 0},
            OTHER_TWIN: {"text": ""},
            REPEATED_ROW: {"n_exact": 0},
        },
    ),
    "token counts": (
        lambda docs, _: count_tokens(docs, tokenizer_path(BYTE_TOKENIZER)),
        {
            NULL_TEXT: {"n_bytes": 0, "n_tokens": 0},
            REPEATED_ROW: {"n_bytes": len(generate_text("row", 120).encode())},
        },
    ),
    "token files": (
        token_files,
        {NULL_TEXT: {"start": 0, "ids": [2]}, EMPTY_TEXT: {"start": 1, "ids": [2]}},
    ),
    "contamination": (
        lambda docs, corpus_dir: contamination(
            docs, read_table(docs.sparkSession, corpus_dir, "benchmark")
        ),
        {
            NULL_TEXT: {"contaminated": False},
            REPEATED_ID: {"n_overlaps": 0},
            LEAKED: {"n_overlaps": 2},
        },
    ),
    "secrets": (
        lambda docs, _: find_secrets(docs),
        {NULL_TEXT: {"spans": []}, LONG_TEXT: {"spans": []}},
    ),
    "repeats": (
        lambda docs, _: remove_repeats(docs),
        {
            NULL_TEXT: {"kept": b""},
            TWIN: {"kept": b""},
            REPEATED_ROW: {"spans": []},
            LONG_TEXT: {"spans": []},
        },
    ),
    "perplexity": (
        lambda docs, corpus_dir: classify_by_perplexity(
            docs, trusted(docs, corpus_dir)
        ),
        {
            NULL_TEXT: {"n_tokens": 1, "lang": None},
            LONG_TEXT: {"n_tokens": 200_001},
            REPEATED_ROW: {"n_tokens": 121},
        },
    ),
    "rules": (
        lambda docs, corpus_dir: judge_documents(docs, trusted(docs, corpus_dir)),
        {
            NULL_TEXT: {"n_words": 0, "log_ratio": 0, "kept": False},
            LONG_TEXT: {"n_words": 200_000},
        },
    ),
}

DROPPED_BY_STAGE = {
    "quality_classifier": set(),
    "line_dedup": {OTHER_TWIN},
    "near_dedup": {EMPTY_TEXT, OTHER_TWIN},
    "decontamination": {LEAKED},
    "sentence_pieces": set(),
}


def write_corpus(corpus_dir, rows, labels, items):
    def build_table(rows, **types):
        return pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )

    int64, string = pa.int64(), pa.string()
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, string)
    rows = [
        (*row, None, row[1] and len(row[1]) or None, *CONFLICTING_COLUMN_NAMES)
        for row in rows
    ]
    docs = build_table(
        rows,
        doc_id=int64,
        text=string,
        lang=string,
        source=string,
        n_chars=int64,
        **extra_columns,
    )
    pq.write_table(docs, corpus_dir / "documents.parquet")
    pq.write_table(
        build_table(labels, doc_id=int64, quality=pa.int32()),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        build_table(items, item_id=int64, text=string), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    labels = [
        (TWIN, 1),
        (TWIN, 1),
        (REPEATED_ROW, 1),
        (NULL_TEXT, 1),
        (LEAKED, None),
        (None, 1),
        (99, 1),
    ]
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), DOCUMENT_ROWS, labels, items)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), [], [], [])


def read(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.mark.parametrize(("operator", "expected"), OPERATORS.values(), ids=OPERATORS)
def test_operator_returns_one_expected_row_per_id(spark, odd_dir, operator, expected):
    rows = collect_by_doc_id(operator(read(spark, odd_dir), odd_dir))
    assert set(rows) == ALL_IDS
    assert {
        doc_id: {name: rows[doc_id][name] for name in values}
        for doc_id, values in expected.items()
    } == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert OPERATORS[name][0](read(spark, empty_dir), empty_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_drops_expected_rows_and_preserves_extra_columns(
    spark, odd_dir, name, stage
):
    docs = read(spark, odd_dir)
    result = stage(spark, docs, odd_dir)
    rows = collect_by_doc_id(result)
    assert set(rows) == ALL_IDS - DROPPED_BY_STAGE[name]
    if stage is not STAGES[-1][1]:
        assert result.dtypes == docs.dtypes
        assert (
            rows[NULL_TEXT]["text"] is None
            and rows[LONG_TEXT]["text"] == DOCUMENT_ROWS[2][1]
        )
        assert all(
            row[column] == column
            for row in rows.values()
            for column in CONFLICTING_COLUMN_NAMES
        )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_returns_no_rows_for_empty_tables(spark, empty_dir, name, stage):
    assert stage(spark, read(spark, empty_dir), empty_dir).collect() == []


def test_semi_and_anti_joins_filter_ids_without_broadcast(spark, odd_dir, as_if_large):
    texts = select_texts(read(spark, odd_dir))
    selected_ids = ids(spark, [TWIN, TWIN, None, 99])
    assert set(collect_by_doc_id(semi_join_ids(texts, selected_ids))) == {TWIN}
    assert set(collect_by_doc_id(anti_join_ids(texts, selected_ids))) == ALL_IDS - {
        TWIN
    }


@pytest.mark.parametrize(
    ("limit", "expected"), [(0, []), (2, [100]), (3, [7, 7, 100]), (9, [1, 7, 7, 100])]
)
def test_select_most_frequent_respects_limit(spark, limit, expected):
    assert collect_sorted_tuples(
        select_most_frequent(ids(spark, [7, 1, 100, 7]), "doc_id", limit)
    ) == [(count,) for count in expected]
