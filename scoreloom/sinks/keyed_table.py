"""A Parquet table with one row per key that supports upserts.

A merge is a join that appends only inserted and updated rows. An updated row references the version it
replaces, and reads filter out replaced rows (merge-on-read), so updating one record never rewrites a cohort.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from scoreloom.operators.joins import with_join_hint, can_broadcast_keys
from scoreloom.session import checkpoint_with_metrics, run_concurrently
from scoreloom.sinks.manifest import Manifest

# The single partition of a table that has no partition expression.
DEFAULT_PARTITION = "all"
# A partition that spans more loads than this is compacted, so that a stream can run for months.
MAX_LOADS = 200
# A ``RangePartitionedTable`` closes a range at this many rows or, in a large table, at this fraction of all rows.
MIN_RANGE_ROWS = 100_000
RANGE_SHARE = 0.01
# Input rows per side table task. Each task sorts all of its output, and one input row can expand to many rows.
ROWS_PER_SIDE_TASK = 100_000


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and replaced by a merge."""

    inserted: int = 0
    replaced: int = 0


class KeyedTable:
    """A table stored under ``<folder>/<name>``. Each row records the table ``version`` that added it.

    ``part`` is a partition expression over the key, usually the cohort. A merge reads and compacts only
    the affected partitions. ``remembered`` lists the columns whose previous values an updated row
    keeps in its ``replaced`` struct.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        *,
        name: str = "rows",
        part: Column | None = None,
        remembered: Sequence[str] = (),
    ):
        self.spark = spark
        self.manifest = Manifest(spark, folder)
        self.name = name
        self.key = list(key)
        versioned_schema = StructType.fromDDL(f"{schema}, version int")
        self.columns = versioned_schema.names[:-1]
        self._replaced_type = StructType(
            [versioned_schema[column] for column in (*remembered, "version")]
        )
        self._stored_schema = versioned_schema.add("replaced", self._replaced_type)
        self._part = part

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that does not exist yet."""
        return self.manifest.version

    @property
    def loads(self) -> Mapping[str, list[str]]:
        """The table's active loads, oldest first, mapped to their cohort partitions."""
        return self.manifest.state.get("loads", {})

    @property
    def row_count(self) -> int:
        """The number of keys."""
        return self.manifest.state.get("rows", 0)

    def cohorts_changed_since(self, version: int) -> list[str]:
        """Return the cohort partitions modified by a merge after ``version``."""
        return [
            cohort
            for cohort, changed in self.manifest.state.get("changed", {}).items()
            if changed > version
        ]

    def read(self, cohorts: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given cohort partitions."""
        return self._without_replaced(self._stored(cohorts), cohorts).drop("replaced")

    def merge(
        self, source: DataFrame, replace_when: Column | None = None
    ) -> MergeCounts:
        """Compute and append the ``changes`` for ``source``, which must have one row per key."""
        return self.append(self.changes(source, replace_when))

    def changes(
        self,
        source: DataFrame,
        replace_when: Column | None = None,
        update: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return the source rows to insert (new keys) or update (existing keys that satisfy ``replace_when``).

        Updated rows have ``replaced`` set and the columns in ``update`` recomputed. Both ``replace_when``
        and ``update`` can reference the existing row through the ``held`` struct.
        """
        if not self.row_count:
            return source.withColumn("replaced", lit(None).cast(self._replaced_type))
        source, target = self._with_held(source)
        is_new = col("held.version").isNull()
        updates = {
            name: when(is_new, col(name)).otherwise(value)
            for name, value in (update or {}).items()
        }
        replaced = when(
            ~is_new, struct(*[f"held.{name}" for name in self._replaced_type.names])
        )
        return (
            source.join(
                target.select(*self.key, struct(target.columns).alias("held")),
                self.key,
                "left",
            )
            .filter(is_new if replace_when is None else is_new | replace_when)
            .withColumns({**updates, "replaced": replaced})
            .drop("held")
        )

    def append(self, changes: DataFrame, batch_id: int | None = None) -> MergeCounts:
        """Atomically append the output of ``changes``, or other rows whose keys are known to be new.

        Missing columns are filled with nulls. For a non-idempotent write, such as incrementing a total,
        pass the stream's ``batch_id`` so that a replayed batch is skipped.
        """
        state = self.manifest.state
        version = self.version + 1
        load = self.manifest.new_load()
        if batch_id is not None and batch_id <= state.get("batch_id", -1):
            # The stream's state store only advances if the batch is evaluated.
            changes.count()
            return MergeCounts()
        cohorts, counts = self._write(
            changes.withColumn("version", lit(version)), load, self.side_tables
        )
        if cohorts:
            self.manifest.commit(
                {
                    "loads": {**self.loads, load: cohorts},
                    "changed": {
                        **state.get("changed", {}),
                        **dict.fromkeys(cohorts, version),
                    },
                    "rows": self.row_count + counts.inserted,
                    "replaced_rows": state.get("replaced_rows", 0) + counts.replaced,
                    **({} if batch_id is None else {"batch_id": batch_id}),
                }
            )
        load_counts = Counter(
            cohort for load_cohorts in self.loads.values() for cohort in load_cohorts
        )
        if fragmented_cohorts := {
            cohort
            for cohort, load_count in load_counts.items()
            if load_count > MAX_LOADS
        }:
            self._rewrite(fragmented_cohorts)
        return counts

    def compact(self) -> None:
        """Rewrite the current rows as a single load to speed up reads after many small merges."""
        if len(self.loads) > 1:
            self._rewrite(
                {
                    cohort
                    for load_cohorts in self.loads.values()
                    for cohort in load_cohorts
                }
            )

    def unused_folders(self) -> list[str]:
        """Return the folders that the table no longer references."""
        return self.manifest.unused_folders(self.loads)

    def side_tables(self, changes: DataFrame) -> Mapping[str, DataFrame]:
        """Return derived tables to commit with a load. Subclasses override this; each table needs ``cohort``."""
        return {}

    def compacted_side_tables(self, df: DataFrame) -> Mapping[str, DataFrame]:
        """Return the ``side_tables`` for a compaction load, which only rewrites existing rows."""
        return self.side_tables(df)

    def _folder(self) -> Column:
        return (lit(DEFAULT_PARTITION) if self._part is None else self._part).alias(
            "cohort"
        )

    def _with_held(self, source: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the checkpointed source and the existing rows that may match it.

        Only the source's partitions are read, and a small load scans them without a shuffle.
        """
        source, metrics = checkpoint_with_metrics(
            source, rows=count("*"), parts=collect_set(self._folder())
        )
        target = self.read(set(metrics["parts"]))
        if can_broadcast_keys(metrics["rows"]) and not can_broadcast_keys(
            self.row_count
        ):
            target = target.join(
                broadcast(source.select(self.key)), self.key, "left_semi"
            )
        return source, target

    def _write(
        self,
        changes: DataFrame,
        load: str,
        build_side_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> tuple[list[str], MergeCounts]:
        """Write a load and its side tables; return its cohort partitions and merge counts."""
        columns = set(changes.columns)
        metrics = Observation()
        select_exprs = [
            (
                field.name
                if field.name in columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in self._stored_schema
        ]
        df = changes.selectExpr(*select_exprs).select("*", self._folder())
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        df = df if self._part is None else df.hint("rebalance", "cohort")
        df = df.observe(
            metrics,
            count("*").alias("rows"),
            count("replaced.version").alias("replaced"),
        )
        if not (cohorts := self.manifest.write(df, self.name, load)):
            return [], MergeCounts()
        written_df = self.manifest.read_loads(
            self.name, self._stored_schema, [load]
        ).select("*", self._folder())
        if (num_tasks := math.ceil(metrics.get["rows"] / ROWS_PER_SIDE_TASK)) > 1:
            written_df = written_df.repartitionByRange(num_tasks, "cohort", *self.key)
        side_tables = build_side_tables(written_df).items()
        run_concurrently(
            self.spark,
            *[
                partial(self.manifest.write, table, name, load)
                for name, table in side_tables
            ],
        )
        return cohorts, MergeCounts(
            metrics.get["rows"] - metrics.get["replaced"], metrics.get["replaced"]
        )

    def _rewrite(self, partitions: set[str]) -> None:
        """Compact the given partitions into one new load, leaving other partitions unchanged."""
        load = self.manifest.new_load()
        cohorts, _ = self._write(
            self.read(partitions), load, self.compacted_side_tables
        )
        retained = {
            name: rest
            for name, stored in self.loads.items()
            if (rest := sorted(set(stored) - partitions))
        }
        self.manifest.commit(
            {
                "loads": {**retained, load: cohorts},
                **({} if retained else {"replaced_rows": 0}),
            }
        )

    def _paths(self, table: str, cohorts: Collection[str] | None = None) -> list[str]:
        return [
            self.manifest.path(table, load, cohort)
            for load, load_cohorts in self.loads.items()
            for cohort in load_cohorts
            if cohorts is None or cohort in cohorts
        ]

    def _stored(self, cohorts: Collection[str] | None) -> DataFrame:
        return self.manifest.read(self._stored_schema, self._paths(self.name, cohorts))

    def _without_replaced(
        self, df: DataFrame, cohorts: Collection[str] | None = None
    ) -> DataFrame:
        replaced_count = self.manifest.state.get("replaced_rows", 0)
        if not replaced_count:
            return df
        replaced = (
            self._stored(cohorts)
            .select(*self.key, "replaced.version")
            .filter(col("version").isNotNull())
        )
        return df.join(
            with_join_hint(replaced, replaced_count),
            [*self.key, "version"],
            "left_anti",
        ).select(df.columns)


class RangePartitionedTable(KeyedTable):
    """A table range-partitioned on its first key column, a number that increases over time, such as a run ID.

    Merging new rows therefore reads only the latest ranges. Values may have arbitrary gaps, so a range is
    closed once it has enough rows, and the next one starts just above its maximum key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, schema, key)
        self._part = self.range_of(self.key[0])

    def range_of(self, column: str) -> Column:
        """Return the name of the range partition for the value of ``column``."""
        starts = lit(self.manifest.state.get("starts", [])).cast("array<bigint>")
        return concat(
            lit("range"), size(F.filter(starts, lambda start: start <= col(column)))
        )

    def append(self, changes: DataFrame, batch_id: int | None = None) -> MergeCounts:
        """Append ``changes`` and close the latest range if it is full."""
        counts = super().append(changes, batch_id)
        starts = self.manifest.state.get("starts", [])
        rows_added = self.row_count - self.manifest.state.get("rows_at_last_start", 0)
        if rows_added >= max(MIN_RANGE_ROWS, RANGE_SHARE * self.row_count):
            max_key = (
                self.read([f"range{len(starts)}"]).agg(F.max(self.key[0])).first()[0]
            )
            new_starts = [] if max_key is None else [max_key + 1]
            self.manifest.commit(
                {"starts": starts + new_starts, "rows_at_last_start": self.row_count}
            )
            self._part = self.range_of(self.key[0])
        return counts
