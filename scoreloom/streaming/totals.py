"""Incremental cohort and subject aggregates over the record and marks streams.

Only the earliest record per key is aggregated, and records can arrive out of order, so each job stores its
deduplicated rows in a state table. Each micro-batch adds its new rows to the aggregates and retracts the rows they
replace. Aggregates and rows are committed together, which avoids both recomputation and double counting.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoreloom.functions.names import cohort_folder
from scoreloom.functions.points import GradeScale
from scoreloom.functions.results import clean_grade, is_stub
from scoreloom.functions.text import is_non_empty
from scoreloom.operators.dedup import first_per_key
from scoreloom.records.scorecards import collect_marks, deduplicate_records
from scoreloom.reports.results import leaders
from scoreloom.reports.summary import (
    compute_subject_metrics,
    aggregate_subject_totals,
    compute_summary_metrics,
    aggregate_summary_totals,
)
from scoreloom.schemas import COHORT, KEY, MARKS_TYPE, SUBJECT
from scoreloom.sinks.keyed_table import DEFAULT_PARTITION, KeyedTable
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import empty_table
from scoreloom.streaming.batches import start

KEY_AND_ARRIVAL = "program string, semester int, roll_no string, arrival_seq bigint"


class _AggregatedTable(KeyedTable, ABC):
    """Stores the earliest record per key. Each load also writes updated aggregates per ``group`` to ``tallies``."""

    def __init__(
        self,
        output: Output,
        name: str,
        counted: Mapping[str, str],
        group: Sequence[str],
    ):
        schema = ", ".join([KEY_AND_ARRIVAL, *map(" ".join, counted.items())])
        super().__init__(
            output.spark,
            output.path(name),
            schema,
            KEY,
            part=cohort_folder(),
            remembered=list(counted),
        )
        self._counted = list(counted)
        self._group = list(group)
        self._no_rows = empty_table(output.spark, schema)

    @abstractmethod
    def _tally(self, weighted_rows: DataFrame) -> DataFrame:
        """Compute additive aggregates per group from rows with a ``weight`` of 1 (insert) or -1 (retract)."""

    def _latest(self, name: str, template: DataFrame) -> DataFrame:
        """Read a side table from the latest load, using the schema of ``template``."""
        return self.manifest.read_loads(name, template.schema, list(self.loads)[-1:])

    def _tallies(self) -> DataFrame:
        return self._latest(
            "tallies", self._tally(self._no_rows.withColumn("weight", lit(1)))
        )

    def side_tables(self, changes: DataFrame) -> Mapping[str, DataFrame]:
        """Return the updated aggregates, adding the load's rows and retracting the rows they replace."""
        additions = changes.select(*KEY, *self._counted, lit(1).alias("weight"))
        retractions = (
            changes.filter(col("replaced").isNotNull())
            .select(*KEY, "replaced.*", lit(-1))
            .drop("version")
        )
        delta = self._tally(additions.union(retractions))
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in delta.drop(*self._group).dtypes
        ]
        aggregates = (
            self._latest("tallies", delta)
            .union(delta)
            .groupBy(self._group)
            .agg(*sum_exprs)
        )
        return {"tallies": aggregates.withColumn("cohort", lit(DEFAULT_PARTITION))}

    def compacted_side_tables(self, rows: DataFrame) -> Mapping[str, DataFrame]:
        """Return the side tables unchanged, since compaction does not affect the aggregates."""
        return self.side_tables(rows.limit(0))


class SubjectTotals(_AggregatedTable):
    """Pass and fail totals per cohort and subject."""

    def __init__(self, output: Output, scale: GradeScale):
        super().__init__(output, "subject_totals", {"marks": MARKS_TYPE}, SUBJECT)
        self._scale = scale

    def _tally(self, weighted_rows: DataFrame) -> DataFrame:
        return aggregate_subject_totals(weighted_rows, self._scale)

    def add(self, marks: DataFrame) -> None:
        """Upsert a batch of marks and update the totals. A record's marks may span several batches."""
        marks_by_record = (
            marks.filter(is_non_empty("roll_no"))
            .withColumn("grade", clean_grade())
            .groupBy(*KEY, "arrival_seq")
            .agg(collect_marks().alias("marks"))
        )
        incoming_seq = col("arrival_seq")
        existing_seq = col("held.arrival_seq")
        merged_marks = sort_array(array_union("marks", "held.marks"))
        has_new_marks = (incoming_seq == existing_seq) & (
            size(merged_marks) > size("held.marks")
        )
        changes = self.changes(
            first_per_key(marks_by_record, KEY, "arrival_seq"),
            replace_when=(incoming_seq < existing_seq) | has_new_marks,
            update={
                "marks": when(incoming_seq == existing_seq, merged_marks).otherwise(
                    col("marks")
                )
            },
        )
        self.append(changes)

    def figures(self) -> DataFrame:
        """Return the subject metrics as of the latest micro-batch."""
        return compute_subject_metrics(self._tallies().filter(col("appeared") > 0))


class CohortDashboard(_AggregatedTable):
    """Summary metrics and the top three students per cohort."""

    def __init__(self, output: Output):
        super().__init__(
            output,
            "cohort_dashboard",
            {"result_status": "string", "sgpa": "double"},
            COHORT,
        )

    def _tally(self, weighted_rows: DataFrame) -> DataFrame:
        return aggregate_summary_totals(weighted_rows)

    def side_tables(self, changes: DataFrame) -> Mapping[str, DataFrame]:
        """Add ``leaders`` by ranking new rows against the current top three, or all rows if a leader is replaced."""
        candidates = self._latest("leaders", self._no_rows)
        updates = changes.filter(col("replaced.version").isNotNull())
        if not updates.join(candidates, KEY, "left_semi").isEmpty():
            candidates = (
                self.read().join(updates, KEY, "left_anti").select(self.columns)
            )
        top_three = leaders(candidates.union(changes.select(self.columns)))
        return {
            **super().side_tables(changes),
            "leaders": top_three.withColumn("cohort", lit(DEFAULT_PARTITION)),
        }

    def add(self, records: DataFrame) -> None:
        """Upsert a batch of queued records, keeping the earliest per key, and update the aggregates."""
        self.merge(
            deduplicate_records(records),
            replace_when=col("arrival_seq") < col("held.arrival_seq"),
        )

    def figures(self) -> DataFrame:
        """Return each cohort's summary as of the latest micro-batch, with the top three roll numbers in ``top3``."""
        ranked_students = sort_array(
            collect_list(when(~is_stub(), struct("rank", "roll_no")))
        )
        current_leaders = self._latest("leaders", leaders(self._no_rows))
        top_three = current_leaders.groupBy(*COHORT).agg(
            array_join(ranked_students["roll_no"], ", ").alias("top3")
        )
        return compute_summary_metrics(self._tallies()).join(top_three, COHORT)


def track_subject_totals(
    marks: DataFrame,
    scale: GradeScale,
    output: Output,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``SubjectTotals`` from a stream of marks."""
    return start(
        marks,
        "subject_totals",
        output,
        lambda batch, _: SubjectTotals(output, scale).add(batch),
        poll_interval,
    )


def track_cohorts(
    records: DataFrame, output: Output, poll_interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``CohortDashboard`` from a stream of records."""
    return start(
        records,
        "cohort_dashboard",
        output,
        lambda batch, _: CohortDashboard(output).add(batch),
        poll_interval,
    )
