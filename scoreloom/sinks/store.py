"""Scorecard tables: the cumulative result store and the rows reloaded from saved sheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from scoreloom import files
from scoreloom.functions.names import cohort_folder
from scoreloom.schemas import KEY, MARKS_TYPE, SHEET_ROW
from scoreloom.sinks.keyed_table import KeyedTable

SCORECARD_SCHEMA = (
    "program string, semester int, roll_no string, "
    f"name string, result_status string, sgpa double, cgpa double, marks {MARKS_TYPE}"
)
RECORD_SCHEMA = (
    f"{SCORECARD_SCHEMA}, origin string, sheet_id bigint, sheet_file string, arrival_seq bigint, "
    "run_id bigint, capture_id bigint, outcome string, captured_at timestamp"
)


def with_origin(scorecards: DataFrame, origin: str) -> DataFrame:
    """Tag scorecards with their origin: ``sheet``, ``workbook``, ``queue`` or ``page``."""
    return scorecards.withColumn("origin", lit(origin))


class ScorecardTable(KeyedTable):
    """A records table and a long-format marks table that are always committed together.

    Marks are also denormalised into each record so that reports do not need a join.
    """

    def read_marks(self) -> DataFrame:
        """Read the marks of the current records, one row per record and subject."""
        schema = self._long_marks(self.read(cohorts=[])).schema
        paths = [
            path for path in self._paths("marks") if files.exists(self.spark, path)
        ]
        return self._without_replaced(self.manifest.read(schema, paths))

    def side_tables(self, changes: DataFrame) -> Mapping[str, DataFrame]:
        """Build the long-format marks table for a load."""
        return {"marks": self._long_marks(changes, "cohort")}

    def _long_marks(self, records: DataFrame, *extra_columns: str) -> DataFrame:
        return records.select(
            *dict.fromkeys([*self.key, *KEY]),
            inline("marks"),
            "version",
            *extra_columns,
        )


class ResultStore(ScorecardTable):
    """One scorecard per key, partitioned by cohort. A missing folder is treated as an empty store.

    Each record includes its lineage: ``origin`` is ``sheet`` or ``workbook`` (with ``sheet_id`` or
    ``sheet_file``), ``queue`` (with ``arrival_seq``) or ``page`` (with ``capture_id`` and ``outcome``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, RECORD_SCHEMA, KEY, name="records", part=cohort_folder()
        )


class ReloadedSheets(ScorecardTable):
    """One scorecard per student row of the saved sheets, including rows with duplicate keys."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark,
            folder,
            f"sheet_id bigint, row_no int, {SCORECARD_SCHEMA}",
            SHEET_ROW,
            name="records",
        )
