"""The published reports of all cohorts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from scoreloom.functions.names import cohort_folder, cohort_title
from scoreloom.functions.points import GradeScale
from scoreloom.reports.results import backlog, with_rank
from scoreloom.reports.summary import analyse_subjects, summarise
from scoreloom.reports.wide import sheet_headers
from scoreloom.schemas import COHORT
from scoreloom.session import checkpoint_with_metrics, run_concurrently
from scoreloom.sinks.manifest import Manifest
from scoreloom.sinks.sheet_files import write_sheet_files
from scoreloom.sinks.store import RECORD_SCHEMA, ResultStore

REPORT_SCHEMAS = {
    "results": f"{RECORD_SCHEMA}, rank bigint",
    "summary": (
        "program string, semester int, title string, "
        "total bigint, passed bigint, failed bigint, pass_pct double, avg_sgpa double"
    ),
    "subjects": (
        "program string, semester int, subject_code string, "
        "appeared bigint, passed bigint, failed bigint, pass_pct double, avg_points double, alert boolean"
    ),
    "backlog": (
        "program string, semester int, roll_no string, rank bigint, "
        "name string, result_status string, sgpa double, cgpa double, failed_subjects string"
    ),
}


class ReportSet:
    """Per-cohort reports: ``results``, ``summary``, ``subjects`` and ``backlog`` as Parquet, ``sheets`` as wide CSV.

    Publishing writes a new version for the given cohorts, then atomically switches all their reports
    to it. Other cohorts' files are left unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.manifest = Manifest(spark, folder)

    @property
    def editions(self) -> dict[str, dict]:
        """A mapping from each cohort partition to its current ``load`` and its non-empty ``reports``."""
        return self.manifest.state.get("editions", {})

    def publish(self, scorecards: DataFrame, scale: GradeScale) -> list[str]:
        """Replace the reports of each cohort in ``scorecards``; return the partitions. Empty input is a no-op."""
        scorecards, metrics = checkpoint_with_metrics(scorecards, count=count("*"))
        return self._publish(scorecards, scale, {}) if metrics["count"] else []

    def refresh(self, store: ResultStore, scale: GradeScale) -> list[str]:
        """Publish the cohorts that have changed in the store since the last refresh; return their partitions.

        The store version is committed with the reports, so the next refresh catches up after an interrupted one.
        """
        stale = store.cohorts_changed_since(self.manifest.state.get("store_version", 0))
        return (
            self._publish(store.read(stale), scale, {"store_version": store.version})
            if stale
            else []
        )

    def folders(self, report: str, cohort: tuple[str, int] | None = None) -> list[str]:
        """Return a report's current folders, for all cohorts or for one ``(program, semester)``."""
        editions = self.editions
        if cohort is not None:
            partition = (
                self.spark.range(1).select(cohort_folder(*map(lit, cohort))).first()[0]
            )
            editions = {
                name: edition for name, edition in editions.items() if name == partition
            }
        return [
            self.manifest.path(report, edition["load"], name)
            for name, edition in editions.items()
            if report in edition["reports"]
        ]

    def read(self, report: str, cohort: tuple[str, int] | None = None) -> DataFrame:
        """Read the current rows of a Parquet report, for all cohorts or for one ``(program, semester)``."""
        return self.manifest.read(REPORT_SCHEMAS[report], self.folders(report, cohort))

    def unused_folders(self) -> list[str]:
        """Return the folders of report versions that are no longer current for any cohort."""
        return self.manifest.unused_folders(
            edition["load"] for edition in self.editions.values()
        )

    def _publish(
        self, scorecards: DataFrame, scale: GradeScale, progress: dict
    ) -> list[str]:
        ranked, headers = run_concurrently(
            self.spark, lambda: with_rank(scorecards), lambda: sheet_headers(scorecards)
        )
        load = self.manifest.new_load()

        def write_sheets() -> list[str]:
            write_sheet_files(
                headers.join_to(ranked, COHORT), self.manifest.path("sheets", load)
            )
            return self.manifest.cohorts("sheets", load)

        def write_table(report: str, df: DataFrame) -> list[str]:
            return self.manifest.write(
                df.withColumn("cohort", cohort_folder()), report, load
            )

        num_partitions = self.spark.sparkContext.defaultParallelism
        # The ranked rows are already ordered by cohort, so they can be written without another shuffle.
        tables = {
            "results": ranked,
            "summary": summarise(ranked)
            .withColumn("title", cohort_title())
            .repartition(num_partitions, *COHORT),
            "subjects": analyse_subjects(ranked, scale).repartition(
                num_partitions, *COHORT
            ),
            "backlog": backlog(ranked),
        }
        actions = {
            "sheets": write_sheets,
            **{name: partial(write_table, name, df) for name, df in tables.items()},
        }
        written_cohorts = dict(
            zip(actions, run_concurrently(self.spark, *actions.values()))
        )
        editions = {
            cohort: {
                "load": load,
                "reports": [
                    name for name in written_cohorts if cohort in written_cohorts[name]
                ],
            }
            for cohort in written_cohorts["results"]
        }
        self.manifest.commit({"editions": {**self.editions, **editions}, **progress})
        return list(editions)
