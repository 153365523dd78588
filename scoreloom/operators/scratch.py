"""Temporary tables for multi-pass jobs, so each pass can free its disk space before the next starts.

Checkpoints and shuffle files are only removed on garbage collection, so they accumulate over a long job.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scoreloom import files
from scoreloom.session import new_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchFolder:
    """A temporary folder of Parquet tables under the shared folder, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up the write's shuffle files and return the stored table."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_setting = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, True)
        try:
            df.write.options(compression="zstd", **files.SMALL_FILE_OPTIONS).parquet(
                path
            )
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete all tables written so far."""
        files.remove_folder_recursive(self._spark, self._folder)
