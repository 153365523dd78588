"""Build the fetchers' work list of requested roll numbers that are missing from the store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from scoreloom.runs.pending import latest_requests, work_orders
from scoreloom.runs.ranges import requested_keys, with_result_form
from scoreloom.schemas import COHORT, INPUT_SCHEMAS, KEY, RUN_KEY
from scoreloom.session import checkpoint_with_metrics, run_concurrently
from scoreloom.sinks.manifest import Manifest
from scoreloom.sinks.output import Output
from scoreloom.sources.tables import Tables

log = logging.getLogger(__name__)

SCHEMAS = {
    "keys": (
        "program string, semester int, roll_no string, run_id bigint, idx bigint, shard int, slot bigint, "
        "start_key string, end_key string, endpoint string, tried_runs bigint"
    ),
    "requests": INPUT_SCHEMAS["key_ranges"],
}


@dataclass(frozen=True)
class WorkCounts:
    """The number of distinct requested keys, broken down into stored and missing."""

    requested: int
    stored: int
    missing: int


class WorkList:
    """The latest work list: ``keys`` (one row per missing key) and ``requests`` (their contiguous ranges)."""

    def __init__(self, output: Output):
        self.manifest = Manifest(output.spark, output.path("work_list"))

    def folder(self, table: str) -> str | None:
        """Return a table's Parquet directory, or None if no work list has been committed."""
        return (
            self.manifest.path(table, self.manifest.state["load"])
            if self.manifest.version
            else None
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest work list."""
        return self.manifest.read(SCHEMAS[table], filter(None, [self.folder(table)]))

    def replace(self, keys: DataFrame, requests: DataFrame) -> None:
        """Atomically replace the work list, even if the new one is empty."""
        load_id = self.manifest.new_load()
        run_concurrently(
            self.manifest.spark,
            lambda: keys.write.parquet(self.manifest.path("keys", load_id)),
            lambda: requests.write.parquet(self.manifest.path("requests", load_id)),
        )
        self.manifest.commit({"load": load_id})


def list_remaining_work(inputs: Tables, output: Output) -> WorkCounts:
    """Write a ``WorkList`` of the keys requested in ``key_ranges`` but missing from the store in ``output``.

    The store is not modified and is treated as empty if absent. Each key is assigned to the latest run that
    requested it, with a worker and a queue position. ``tried_runs`` counts the requesting runs that captured
    a page for the key. The key ranges retain their run ID and can be passed to the main job as requests.
    """
    requested = requested_keys(inputs.read("key_ranges"))
    stored = output.store().read().select(*KEY, lit(True).alias("is_stored"))
    latest = latest_requests(requested).join(stored, KEY, "left")
    latest, metrics = checkpoint_with_metrics(
        latest, requested=count("*"), stored=count("is_stored")
    )
    pending = work_orders(latest.filter(col("is_stored").isNull()).drop("is_stored"))

    attempted = inputs.optional("captured_pages").select(*RUN_KEY).distinct()
    run_counts = (
        attempted.join(requested, RUN_KEY, "left_semi")
        .groupBy(*KEY)
        .agg(count("*").alias("tried_runs"))
    )
    keys = with_result_form(
        pending.join(run_counts, KEY, "left").fillna({"tried_runs": 0}),
        inputs.optional("program_dim"),
    )
    key_ranges = pending.filter(col("roll_no") == col("start_key"))
    WorkList(output).replace(
        keys.select(
            *KEY,
            "run_id",
            "idx",
            "shard",
            "slot",
            "start_key",
            "end_key",
            "endpoint",
            "tried_runs"
        ),
        key_ranges.select(
            "run_id", "started_at", *COHORT, "start_key", "end_key", "threads"
        ),
    )
    counts = WorkCounts(**metrics, missing=metrics["requested"] - metrics["stored"])
    log.info("Listed the work left: %s", counts)
    return counts
