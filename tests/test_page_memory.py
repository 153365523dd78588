"""Tests that HTML parsing uses bounded memory regardless of batch size. All pages are synthetic."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scoreloom.pages import extract
from tests.rows import make_result_html


def test_large_batch_is_parsed_in_bounded_chunks(spark, monkeypatch):
    arrow_udf = F.arrow_udf
    original_init = extract.PageBatch.__init__
    udf_funcs = []
    chunk_sizes = []

    def spy_init(batch, sources):
        chunk_sizes.append(sources.nbytes)
        original_init(batch, sources)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda schema: lambda func: udf_funcs.append(func) or arrow_udf(schema)(func),
    )
    extract.with_parsed_html(
        spark.range(1).withColumn("html", lit("")), fields=["name"], rows=True
    )
    monkeypatch.setattr(extract.PageBatch, "__init__", spy_init)
    names = [f"STUDENT {i}" for i in range(300)]
    pages = [
        make_result_html(name, grades={"KS-301": "A"}) + "x" * 50_000 for name in names
    ]
    parsed = udf_funcs[0](pa.array([None, *pages, ""]))
    assert parsed.field("lblNameGrading").to_pylist() == ["", *names, ""]
    assert sum(chunk_sizes) > 15_000_000 and max(chunk_sizes) < 3_000_000
