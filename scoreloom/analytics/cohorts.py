"""Cohort-level analytics: rollups, college rankings, percentile estimates and sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    ceil,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    grouping,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from scoreloom.functions.names import college
from scoreloom.functions.results import (
    IMPLICIT_FAIL_GRADES,
    has_grade,
    in_backlog,
    is_stub,
    status_fails,
    status_passes,
)
from scoreloom.operators.ordering import (
    range_partition_and_sort,
    with_row_number,
    with_preceding_sum,
)
from scoreloom.schemas import COHORT, KEY

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of each cutoff is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

SAMPLE_RATE_DENOMINATOR = 20


def build_summary_rollup(records: DataFrame) -> DataFrame:
    """Roll up unrounded metrics by college within cohort, cohort, program and overall, labelled by ``level``."""
    level = element_at(
        lit(["college", "cohort", "program", "all"]), bit_count(grouping_id()) + 1
    )
    # Each student belongs to one college, so flagging one record per student gives the distinct count.
    program_window = Window.partitionBy("roll_no", "program")
    overall_window = Window.partitionBy("roll_no")
    student_count = (
        when(grouping("semester") == 0, count("*"))
        .when(grouping("program") == 0, count_if("first_in_program"))
        .otherwise(count_if("first_overall"))
    )
    return (
        records.select(*KEY, "sgpa", status_passes().alias("passes"))
        .withColumn(
            "first_overall", row_number().over(overall_window.orderBy(*COHORT)) == 1
        )
        .withColumn(
            "first_in_program",
            row_number().over(program_window.orderBy("semester")) == 1,
        )
        .withColumn("college", college())
        .rollup(*COHORT, "college")
        .agg(
            level.alias("level"),
            count("*").alias("total"),
            student_count.alias("students"),
            count_if("passes").alias("passed"),
            (count_if("passes") * 100 / count("*")).alias("pass_pct"),
            avg("sgpa").alias("avg_sgpa"),
        )
        .select(
            "level",
            *COHORT,
            "college",
            "total",
            "students",
            "passed",
            "pass_pct",
            "avg_sgpa",
        )
    )


def rank_colleges(scorecards: DataFrame) -> DataFrame:
    """Rank each cohort's colleges by pass rate, with backlog count and exact median SGPA. Stubs are excluded.

    The median is derived from cumulative counts over each college's distinct SGPAs to avoid collecting the values.
    """
    group_cols = [*COHORT, "college"]
    sgpa_counts = (
        scorecards.filter(~is_stub())
        .groupBy(*COHORT, college().alias("college"), "sgpa")
        .agg(
            count("*").alias("students"),
            count("sgpa").alias("rated"),
            count_if(status_passes()).alias("passed"),
            count_if(in_backlog()).alias("backlogs"),
        )
    )
    sorted_counts = range_partition_and_sort(sgpa_counts, group_cols, ["sgpa"])
    college_totals = sorted_counts.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in ("students", "passed", "backlogs")],
        F.sum("rated").alias("all_rated"),
    )
    preceding = col("before")
    midpoint = col("all_rated") / 2
    median_candidate = when(
        (preceding <= midpoint) & (midpoint <= preceding + col("rated")), col("sgpa")
    )
    rank_window = Window.partitionBy(*COHORT).orderBy(
        desc("pass_pct"), desc("students"), "college"
    )
    return (
        with_preceding_sum(sorted_counts, group_cols, "rated", "before")
        .select(*group_cols, "sgpa", "rated", "before")
        .join(college_totals, group_cols)
        .groupBy(*group_cols, "students", "passed", "backlogs")
        .agg(
            (col("passed") * 100 / col("students")).alias("pass_pct"),
            avg(median_candidate).alias("median_sgpa"),
        )
        .withColumn("place", row_number().over(rank_window).cast("long"))
    )


def count_by_fail_definition(scorecards: DataFrame) -> DataFrame:
    """Count students per cohort for each combination of failure definitions."""
    flags = {
        "stub": is_stub(),
        "summary_fail": ~status_passes(),
        "status_fail": status_fails(),
        "grade_fail": has_grade(),
        "hidden_fail": has_grade(IMPLICIT_FAIL_GRADES),
    }
    combinations = scorecards.withColumns(flags).groupBy(*COHORT, *flags)
    return combinations.agg(
        count("*").alias("students"), F.min("roll_no").alias("example_roll_no")
    )


def estimate_sgpa_percentiles(records: DataFrame) -> DataFrame:
    """Estimate each cohort's SGPA at ``PERCENTILES`` using a mergeable, bounded-size sketch."""
    cutoffs = percentile_approx(
        "sgpa", [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        records.filter(col("sgpa").isNotNull())
        .groupBy(*COHORT)
        .agg(
            count("*").alias("students"),
            map_from_arrays(lit(list(PERCENTILES)), cutoffs).alias("cutoffs"),
        )
        .select(*COHORT, "students", explode("cutoffs").alias("percentile", "cutoff"))
        .select(*COHORT, "percentile", "students", "cutoff")
    )


def stratified_sample(
    records: DataFrame, rate_denominator: int = SAMPLE_RATE_DENOMINATOR, seed: int = 0
) -> DataFrame:
    """Sample records stratified by cohort and pass status, adding a sampling ``weight``.

    Each stratum contributes exactly ``ceil(stratum_size / rate_denominator)`` records. Rows are selected by a
    hash of the key and seed, so the sample is deterministic regardless of row order or task retries.
    """
    sample_hash = xxhash64(lit(seed), *KEY).alias("lot")
    candidates = records.filter(~is_stub()).select(
        *KEY, "arrival_seq", status_passes().alias("passed"), sample_hash
    )
    sample_size = ceil(col("stratum_size") / rate_denominator)
    return (
        with_row_number(
            candidates,
            [*COHORT, "passed"],
            ["lot", "roll_no"],
            "turn",
            group_size="stratum_size",
        )
        .filter(col("turn") <= sample_size)
        .select(
            *KEY,
            "arrival_seq",
            "passed",
            "stratum_size",
            (col("stratum_size") / sample_size).alias("weight"),
        )
    )
