"""Streaming sources: Parquet landing folders, and stored tables replayed as file streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from scoreloom.schemas import INPUT_SCHEMAS
from scoreloom.session import new_folder
from scoreloom.sources.tables import Tables

REPLAY_BATCHES = 3
COPIED_FILES_PER_BATCH = 4
MAX_FILES_PER_BATCH = 10_000


def read_inbox(
    spark: SparkSession,
    table: str,
    folder: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of ``table`` from Parquet files as they arrive in ``folder``."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(tables: Tables, table: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches, or more if it hits the per-batch file limit.

    A table with enough files is streamed in place. Otherwise its rows are first copied, without a
    shuffle, into smaller files in the shared folder.
    """
    df = tables.read(table)
    folder = tables.path(table)
    if len(df.inputFiles()) < num_batches:
        folder = new_folder(tables.spark, f"inbox-{table}")
        rows_per_file = math.ceil(df.count() / (num_batches * COPIED_FILES_PER_BATCH))
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = tables.spark.read.schema(df.schema).parquet(folder)
    files_per_batch = min(
        math.ceil(len(df.inputFiles()) / num_batches), MAX_FILES_PER_BATCH
    )
    return read_inbox(tables.spark, table, folder, max(files_per_batch, 1))
