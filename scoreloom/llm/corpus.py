"""Corpus table readers and DataFrame transformations shared by all text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    floor,
    lit,
    log2,
    sequence,
    split,
    struct,
    to_json,
    transform,
    when,
)

from scoreloom.operators.dedup import first_per_key
from scoreloom.operators.joins import Measured

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3_900_000

WHITE_SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return labels.filter(col("quality") == 1).select("doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep one row per ``doc_id``. Text is only shuffled for rows with duplicate ids."""
    non_null_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = Measured.of(
        non_null_docs.groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
        .select("doc_id")
    )
    if not duplicate_ids.count:
        return non_null_docs
    rows = non_null_docs.select("doc_id", struct("*").alias("row"))
    duplicate_rows = rows.join(duplicate_ids.hinted, "doc_id", "left_semi")
    deduplicated = first_per_key(
        duplicate_rows, ["doc_id"], col("row.text").asc_nulls_last(), to_json("row")
    )
    return (
        rows.join(duplicate_ids.hinted, "doc_id", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra ``columns``, deduplicated by id.

    Also sets the session's Arrow batch size limit in bytes, unless one is already configured. Spark's default suits
    short rows; with documents it costs each task hundreds of megabytes of off-heap memory.
    """
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return deduplicate_by_id(docs.select("doc_id", "text", *columns)).withColumns(
        {
            "doc_id": col("doc_id").cast("long"),
            "text": coalesce(col("text").cast("string"), lit("")),
        }
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``. Avoids shuffling ``docs`` if the ids can be broadcast."""
    return _filter_by_ids(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``; see ``semi_join_ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = Measured.of(ids.select("doc_id").distinct())
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(distinct_ids.hinted, "doc_id", how)
        .select("row.*")
    )


def select_most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count_col``, using a histogram to avoid a single-task sort."""
    count_bin = floor(log2(count_col) * 4)
    selected_bins, cumulative_rows = [], 0
    for bin_row in sorted(
        counts.groupBy(count_bin.alias("level")).count().collect(), reverse=True
    ):
        cumulative_rows += bin_row["count"]
        if cumulative_rows > limit:
            break
        selected_bins.append(bin_row["level"])
    return counts.filter(count_bin.isin(selected_bins))


def words(text: Column | str, separator_pattern: str = f"[{WHITE_SPACE}]+") -> Column:
    """Split ``text`` on ``separator_pattern`` and drop empty tokens."""
    return array_remove(split(text, separator_pattern), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, empty if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
