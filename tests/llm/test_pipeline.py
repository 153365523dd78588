"""Test the pipeline end to end and check query plans for disallowed operators."""

import re

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from scoreloom.llm import queries
from tests.compare import UNSCALABLE_OPERATOR_PATTERN
from tests.llm import brute_force
from tests.llm.texts import (
    collect_by_doc_id,
    collect_column_by_doc_id,
    read_document_texts,
)
from tests.rows import read_rows


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, piece_model, tmp_path, executed_plans
):
    result = collect_by_doc_id(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, executed_plans())
    tables = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in tables
    )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[-1])
    filtered, line_deduped, near_deduped, clean = (
        {row["doc_id"]: row["text"] for row in rows} for rows in tables
    )

    kept_by_id = collect_column_by_doc_id(
        queries.perplexity_verdicts(spark, sample_dir), "kept"
    )
    assert filtered == {
        doc_id: text
        for doc_id, text in read_document_texts(sample_dir).items()
        if kept_by_id[doc_id]
    }
    lines = [
        line
        for text in line_deduped.values()
        for line in text.split("\n")
        if line.strip()
    ]
    assert len(lines) == len(set(lines))
    assert all(
        set(text.split("\n")) <= set(filtered[doc_id].split("\n"))
        for doc_id, text in line_deduped.items()
    )
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in brute_force.near_duplicate_classes(line_deduped).values()
    }
    items = [item["text"] for item in read_rows(sample_dir, "benchmark")]
    assert clean.items() < near_deduped.items() and not any(
        item in text for item in items for text in clean.values()
    )
    assert (
        len(kept_by_id)
        > len(filtered)
        > len(line_deduped)
        >= len(near_deduped)
        > len(clean)
        > 0.7 * len(kept_by_id)
    )

    model = SentencePieceProcessor(model_file=piece_model)
    assert {doc_id: model.decode(row["ids"]) for doc_id, row in result.items()} == clean


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.quality_verdicts,
    ],
)
def test_query_runs_no_python_on_executors(spark, sample_dir, executed_plans, query):
    query(spark, sample_dir).write.format("noop").mode("append").save()
    plans = executed_plans()
    assert "documents.parquet" in plans and not re.search(
        f"{UNSCALABLE_OPERATOR_PATTERN}|Python|Pandas|Arrow", plans
    )
