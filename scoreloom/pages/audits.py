"""Portal audits based on captured pages: stale results, unknown grades, layout changes, retries and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    upper,
    when,
)

from scoreloom.functions.text import is_non_empty, null_if_empty
from scoreloom.operators.intervals import with_block_start
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.pages.extract import (
    from_code_cell,
    extract_grade,
    last_cell_where,
    with_parsed_html,
)
from scoreloom.pages.outcomes import (
    FOUND,
    MAX_ATTEMPTS,
    NOT_FOUND,
    classify_pages,
    is_blocked,
    is_result_candidate,
)
from scoreloom.session import checkpoint

EPISODE_GAP = timedelta(minutes=10)


def find_roll_number_mismatches(pages: DataFrame) -> DataFrame:
    """Return results whose displayed roll number differs from the requested one.

    ``asked_in_run`` indicates whether the same run also requested the displayed roll number.
    """
    shown_roll_no = upper("shown_roll_no")
    mismatches = checkpoint(
        with_parsed_html(
            pages.filter(is_non_empty("roll_no") & is_result_candidate()),
            fields=["name", "shown_roll_no"],
        )
        .filter(
            (col("name") != "")
            & (shown_roll_no != "")
            & (shown_roll_no != upper("roll_no"))
        )
        .select(
            "capture_id",
            "run_id",
            "roll_no",
            "shown_roll_no",
            "name",
            shown_roll_no.alias("asked"),
        )
        .distinct()
    )
    requested_keys = pages.select(
        "run_id", upper("roll_no").alias("asked"), lit(True).alias("hit")
    ).distinct()
    return join_salted(mismatches, requested_keys, ["run_id", "asked"], "left").select(
        "capture_id",
        "run_id",
        "roll_no",
        "shown_roll_no",
        "name",
        col("hit").isNotNull().alias("asked_in_run"),
    )


def unknown_grades(pages: DataFrame) -> DataFrame:
    """Count unrecognized grade tokens per program, and the subject rows dropped because of them."""

    def parse_subject_row(cells: Column) -> Column:
        token = coalesce(last_cell_where(cells, lambda cell: cell != ""), lit(""))
        return struct(
            upper(cells[0]).alias("subject_code"),
            when(extract_grade(cells).isNull(), token).alias("token"),
        )

    ungraded = F.filter("subjects", lambda row: row["token"].isNotNull())
    graded_codes = F.filter("subjects", lambda row: row["token"].isNull())[
        "subject_code"
    ]
    return (
        with_parsed_html(pages, rows=True)
        .withColumn(
            "subjects",
            transform(
                array_compact(transform("rows", from_code_cell)), parse_subject_row
            ),
        )
        .withColumn("ungraded", ungraded)
        .select(
            "capture_id",
            "program",
            "ungraded",
            when(size("ungraded") > 0, graded_codes).alias("graded"),
        )
        .dropDuplicates(["capture_id"])
        .select("capture_id", "program", "graded", inline("ungraded"))
        .groupBy("program", "token")
        .agg(
            count("*").alias("table_rows"),
            count_distinct("capture_id").alias("page_count"),
            count_distinct("subject_code").alias("subject_codes"),
            count_if(~array_contains("graded", col("subject_code"))).alias("lost_rows"),
        )
    )


def layout_census(pages: DataFrame) -> DataFrame:
    """Summarize pages by layout (their set of element ids). A new layout with few FOUND pages indicates a problem."""
    layout = array_join(sort_array(array_distinct("ids")), ",")
    return (
        classify_pages(pages, ids=True)
        .select(
            "capture_id", "run_id", "captured_at", "outcome", layout.alias("layout")
        )
        .distinct()
        .groupBy("layout")
        .agg(
            count("*").alias("page_count"),
            count_if(col("outcome") == FOUND).alias("found"),
            count_distinct("run_id").alias("runs"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
            F.min("capture_id").alias("example_capture_id"),
        )
    )


def compute_attempt_funnel(resolved_attempts: DataFrame) -> DataFrame:
    """Count, per program and attempt number, the keys that reached the attempt and the keys it resolved."""
    decided_at = col("decided_at")
    attempt = col("attempt")

    def count_keys_where(condition: Column) -> Column:
        return F.sum(when(condition, col("keys")).otherwise(0))

    funnel = (
        resolved_attempts.groupBy("program", attempt.alias("decided_at"), "outcome")
        .agg(count("*").alias("keys"))
        .withColumn("attempt", explode(sequence(lit(1), lit(MAX_ATTEMPTS))))
        .groupBy("program", "attempt")
        .agg(
            count_keys_where(decided_at.isNull() | (decided_at >= attempt)).alias(
                "reached"
            ),
            count_keys_where((decided_at == attempt) & (col("outcome") == FOUND)).alias(
                "found"
            ),
            count_keys_where(
                (decided_at == attempt) & (col("outcome") == NOT_FOUND)
            ).alias("not_found"),
        )
    )
    reached = col("reached")
    resolved = col("found") + col("not_found")
    return funnel.withColumns(
        {"remaining": reached - resolved, "settle_rate": try_divide(resolved, reached)}
    )


def detect_outages(pages: DataFrame, max_gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize blocked pages from all runs into outages, with at most ``max_gap`` between consecutive pages.

    Pages in the same time bucket of width ``max_gap`` always belong to the same outage, so only the buckets
    are sorted. Pages are counted with a regular aggregation regardless of the size of the outage.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    captured_micros = unix_micros("captured_at")
    blocked_pages = checkpoint(
        pages.filter(is_blocked())
        .select("capture_id", "run_id", "roll_no", "captured_at")
        .distinct()
        .withColumn("stretch", captured_micros - pmod(captured_micros, lit(gap_micros)))
    )
    buckets = blocked_pages.groupBy("stretch").agg(
        F.min(captured_micros).alias("first"), F.max(captured_micros).alias("last")
    )
    outage_by_bucket = with_block_start(
        buckets, [], "first", "last", gap_micros
    ).select("stretch", "block_start")
    return (
        join_summary(blocked_pages, outage_by_bucket, ["stretch"])
        .groupBy("block_start")
        .agg(
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            count("*").alias("page_count"),
            count_distinct("run_id").alias("runs"),
            count_distinct(null_if_empty("roll_no")).alias("roll_numbers"),
        )
        .drop("block_start")
    )
