"""The layout of a job's output folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.session import output_folder
from scoreloom.sinks.keyed_table import KeyedTable
from scoreloom.sinks.quarantine import quarantine_rows
from scoreloom.sinks.report_set import ReportSet
from scoreloom.sinks.store import ResultStore


@dataclass(frozen=True)
class Output:
    """The root of ``store``, ``reports``, ``skip_log`` and ``quarantine``. Jobs can share it if run sequentially."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, query_name: str) -> "Output":
        """Create an empty output for a named query in the shared folder, unless the session configures another."""
        return cls(spark, output_folder(spark, query_name))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output folder."""
        return f"{self.folder}/{name}"

    def store(self) -> ResultStore:
        """Open the latest snapshot of the result store."""
        return ResultStore(self.spark, self.path("store"))

    def reports(self) -> ReportSet:
        """Open the latest snapshot of the reports."""
        return ReportSet(self.spark, self.path("reports"))

    def quarantine(self, name: str, df: DataFrame, key: Sequence[str]) -> KeyedTable:
        """Write rejected rows to the named quarantine table."""
        return quarantine_rows(df, self.path(f"quarantine/{name}"), key)
