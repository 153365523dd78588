"""Reconciliation of the keys that runs requested, captured and skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from scoreloom.functions.results import is_stub
from scoreloom.functions.text import is_non_empty
from scoreloom.operators.joins import join_salted
from scoreloom.pages.outcomes import FAILED, NOT_FOUND, SKIP_REASONS
from scoreloom.records.scorecards import parse_result_fields
from scoreloom.runs.ranges import validate_requests, requested_program
from scoreloom.schemas import KEY

# Prefix of the skip reason logged when a worker fails to start.
WORKER_FAILURE = "Thread init failed"

# The dispositions that a run can record for a roll number, highest priority first.
RECORDED_DISPOSITIONS = ("CAPTURED", "NOT_REGISTERED", "SKIPPED", "PAGES_WAITING")


def reconcile(
    requested: DataFrame, records: DataFrame, skips: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add the ``disposition`` of every requested key, and the ``reason`` if it was skipped.

    A key with no record, skip or page from its run is ALREADY_STORED if a record was captured before
    the run started, and UNACCOUNTED otherwise.
    """

    def priority_of(disposition: str) -> Column:
        return lit(RECORDED_DISPOSITIONS.index(disposition))

    join_keys = ["run_id", "roll_no"]
    record_priority = when(is_stub(), priority_of("NOT_REGISTERED")).otherwise(
        priority_of("CAPTURED")
    )
    dispositions = (
        skips.select(*join_keys, priority_of("SKIPPED").alias("trace"), "reason")
        .unionByName(
            parse_result_fields(records).select(
                *join_keys, record_priority.alias("trace")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            pages.select(*join_keys, priority_of("PAGES_WAITING").alias("trace")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(F.min("trace").alias("trace"), F.min("reason").alias("reason"))
    )
    first_stored = records.groupBy(*KEY).agg(F.min("captured_at").alias("stored_at"))
    fallback_disposition = when(
        col("stored_at") < col("started_at"), "ALREADY_STORED"
    ).otherwise("UNACCOUNTED")
    return (
        join_salted(requested, first_stored, KEY, "left")
        .join(dispositions, join_keys, "left")
        .select(
            *requested.columns,
            coalesce(
                get(lit(list(RECORDED_DISPOSITIONS)), "trace"), fallback_disposition
            ).alias("disposition"),
            when(col("trace") == priority_of("SKIPPED"), col("reason")).alias("reason"),
        )
    )


def compute_run_pace(
    requested: DataFrame, records: DataFrame, skips: DataFrame, pages: DataFrame
) -> DataFrame:
    """Compute each run's ``to_fetch`` and ``done`` key counts, time per key and estimated time remaining.

    Time per key is measured from the run's start to its last recorded activity, and is null if there is none.
    """
    disposition = col("disposition")
    done = col("done")
    counts = (
        reconcile(requested, records, skips, pages)
        .groupBy("run_id", "started_at")
        .agg(
            count_if(disposition != "ALREADY_STORED").alias("to_fetch"),
            count_if(disposition.isin(*RECORDED_DISPOSITIONS)).alias("done"),
        )
    )
    last_activity = (
        records.select("run_id", "captured_at")
        .union(pages.select("run_id", "captured_at"))
        .union(skips.select("run_id", "logged_at"))
        .groupBy("run_id")
        .agg(F.max("captured_at").alias("last_seen"))
    )
    elapsed_seconds = (unix_micros("last_seen") - unix_micros("started_at")) / 1e6
    seconds_per_key = when(elapsed_seconds >= 0, try_divide(elapsed_seconds, done))
    return counts.join(last_activity, "run_id", "left").select(
        "run_id",
        "to_fetch",
        done,
        "last_seen",
        seconds_per_key.alias("seconds_per_key"),
        (seconds_per_key * (col("to_fetch") - done)).alias("seconds_left"),
    )


def count_outcomes(
    key_ranges: DataFrame, records: DataFrame, skips: DataFrame
) -> DataFrame:
    """Count each run's requested keys, queued results and stubs, and skips by reason."""
    queued_counts = (
        parse_result_fields(records)
        .select("run_id", "arrival_seq", is_stub().alias("stub"))
        .distinct()
        .groupBy("run_id")
        .agg(count_if(~col("stub")).alias("captured"), count_if("stub").alias("stubs"))
    )
    reason = coalesce("reason", lit(""))
    no_result = reason == SKIP_REASONS[NOT_FOUND]
    retries_failed = reason == SKIP_REASONS[FAILED]
    worker_failed = reason.startswith(WORKER_FAILURE)
    skip_counts = (
        skips.distinct()
        .groupBy("run_id")
        .agg(
            count_if(no_result).alias("no_result"),
            count_if(retries_failed).alias("retries_failed"),
            count_if(worker_failed).alias("worker_failed"),
            count_if(~(no_result | retries_failed | worker_failed)).alias(
                "other_skips"
            ),
        )
    )
    runs = validate_requests(key_ranges).select(
        "run_id", col("key_count").alias("requested")
    )
    return (
        runs.join(queued_counts, "run_id", "left")
        .join(skip_counts, "run_id", "left")
        .fillna(0)
    )


def find_chronic_skips(
    skips: DataFrame, key_ranges: DataFrame, records: DataFrame, min_runs: int = 2
) -> DataFrame:
    """Return keys that have no record and were skipped by at least ``min_runs`` runs, with the latest reason."""
    runs = key_ranges.select(
        "run_id", requested_program().alias("program"), "semester"
    ).dropna()
    reason_sort_key = struct(
        -unix_micros("logged_at"), col("reason").isNull(), "reason"
    )
    return (
        join_salted(skips.filter(is_non_empty("roll_no")), runs, ["run_id"])
        .groupBy(*KEY)
        .agg(
            count_distinct("run_id").alias("runs"),
            F.min("logged_at").alias("first_skipped_at"),
            F.max("logged_at").alias("last_skipped_at"),
            min_by("reason", reason_sort_key).alias("last_reason"),
        )
        .filter(col("runs") >= min_runs)
        .join(records.select(*KEY).distinct(), KEY, "left_anti")
    )
