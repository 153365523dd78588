"""Atomic writes across multiple Parquet tables.

Each write goes to its own folders, ``<table>/load=<name>/cohort=<cohort>``, and is committed only once
a versioned manifest file under ``_manifest`` references it. Readers use the latest manifest, so partial
writes are never visible, and no file is ever overwritten or deleted. Older manifest files are kept
only as history and may be expired.
"""

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom import files
from scoreloom.sources.tables import empty_table


class Manifest:
    """A snapshot of an output folder's state, taken when it is opened. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        manifest_files = [
            name
            for name in files.list_names(spark, f"{folder}/_manifest")
            if name.endswith(".json")
        ]
        self.version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        self.state = (
            json.loads(files.read_text(spark, self._note(self.version)))
            if manifest_files
            else {}
        )

    def new_load(self) -> str:
        """Generate a load name that is unique across all write attempts, committed or not."""
        return f"v{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str, load: str, cohort: str | None = None) -> str:
        """Return the path of a table's load, or of one cohort partition within it."""
        folder = f"{self.folder}/{table}/load={load}"
        return folder if cohort is None else f"{folder}/cohort={cohort}"

    def cohorts(self, table: str, load: str) -> list[str]:
        """List the cohort partitions that a load wrote to a table."""
        names = files.list_names(self.spark, self.path(table, load))
        return [
            name.removeprefix("cohort=") for name in names if name.startswith("cohort=")
        ]

    def write(self, df: DataFrame, table: str, load: str) -> list[str]:
        """Write a table's new load partitioned by ``cohort``; return the cohorts. Empty input leaves no folder."""
        folder = self.path(table, load)
        df.write.partitionBy("cohort").options(**files.SMALL_FILE_OPTIONS).parquet(
            folder, mode="errorifexists"
        )
        if not (cohorts := self.cohorts(table, load)):
            files.remove_empty_folder(self.spark, folder)
        return cohorts

    def read(self, schema: StructType | str, paths: Iterable[str]) -> DataFrame:
        """Read the given load or cohort partition paths."""
        if not (paths := list(paths)):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read_loads(
        self, table: str, schema: StructType | str, loads: Iterable[str]
    ) -> DataFrame:
        """Read the rows, if any, that the given loads wrote to a table."""
        paths = [self.path(table, load) for load in loads]
        return self.read(
            schema, [path for path in paths if files.exists(self.spark, path)]
        )

    def commit(self, changes: Mapping[str, Any]) -> None:
        """Make a write visible. Raises ``FileExistsError`` if another writer already committed this version."""
        state = {**self.state, **changes}
        files.create_text_atomic(
            self.spark, self._note(self.version + 1), json.dumps(state, indent=1)
        )
        self.version, self.state = self.version + 1, state

    def unused_folders(self, active_loads: Iterable[str]) -> list[str]:
        """Return the folders of superseded or uncommitted loads, which the operator can expire."""
        active_folders = {f"load={load}" for load in active_loads}
        return [
            f"{self.folder}/{table}/{name}"
            for table in files.list_names(self.spark, self.folder)
            for name in files.list_names(self.spark, f"{self.folder}/{table}")
            if name.startswith("load=") and name not in active_folders
        ]

    def _note(self, version: int) -> str:
        return f"{self.folder}/_manifest/{version:09d}.json"
