"""Student-level analytics: rankings and progress across semesters.

A student is identified by program and roll number and has at most one scorecard per semester, so
per-student window partitions and arrays are bounded by the number of semesters.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from scoreloom.functions.names import class_code, college
from scoreloom.functions.numbers import to_exact_decimal
from scoreloom.functions.points import GradeScale, array_sum, marks_with_points
from scoreloom.functions.results import (
    in_backlog,
    is_stub,
    subject_count,
    subjects_with_grades,
)
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.operators.ordering import range_partition_and_sort, with_preceding_sum
from scoreloom.reports.results import with_rank
from scoreloom.schemas import CLASS, COHORT, KEY, STUDENT
from scoreloom.session import checkpoint

# A reported SGPA is flagged as suspect if it differs from the mean grade points by more than this.
SGPA_MISMATCH_THRESHOLD = "1.5"


def student_semester_window() -> WindowSpec:
    """Return a per-student window ordered by semester; aggregates cover the current and earlier semesters."""
    return Window.partitionBy(*STUDENT).orderBy("semester")


def next_semester_value(column: Column | str) -> Column:
    """Return ``column`` from the student's record for ``semester + 1``, or null if there is no such record."""
    is_consecutive = lead("semester").over(student_semester_window()) - 1 == col(
        "semester"
    )
    return when(is_consecutive, lead(column).over(student_semester_window()))


def rank_students(records: DataFrame) -> DataFrame:
    """Rank students by SGPA within class, college and cohort, and add their cohort percentile. Ties share a rank.

    Ranks are computed from student counts per class and SGPA, then attached to the students in a single join.
    """
    scopes = {
        "class": col("class_code"),
        "college": college("class_code"),
        "cohort": lit(""),
    }
    scope_cols = [*COHORT, "scope", "circle"]
    join_keys = [*CLASS, "sgpa"]
    sgpa_records = checkpoint(
        records.select(*KEY, "sgpa", class_code().alias("class_code")).dropna(
            subset="sgpa"
        )
    )
    scope_map = create_map(
        *[expr for scope, scope_id in scopes.items() for expr in (lit(scope), scope_id)]
    )
    class_counts = (
        sgpa_records.groupBy(join_keys)
        .count()
        .select("*", explode(scope_map).alias("scope", "circle"))
    )
    counts = class_counts.groupBy(*scope_cols, "sgpa").agg(
        F.sum("count").alias("equal")
    )
    offsets = with_preceding_sum(
        range_partition_and_sort(counts, scope_cols, [desc("sgpa")]),
        scope_cols,
        "equal",
        "ahead",
    )

    rank_exprs = {
        f"{scope}_place": F.max(when(col("scope") == scope, col("ahead") + 1))
        for scope in scopes
    }
    by_class_sgpa = class_counts.join(offsets, [*scope_cols, "sgpa"]).groupBy(join_keys)
    ranks = by_class_sgpa.agg(*[expr.alias(name) for name, expr in rank_exprs.items()])
    cohort_sizes = sgpa_records.groupBy(COHORT).agg(count("*").alias("cohort_size"))
    percentile = (
        (col("cohort_size") - col("cohort_place") + 1) * 100 / col("cohort_size")
    )
    ranked = join_summary(
        join_salted(sgpa_records, ranks, join_keys), cohort_sizes, COHORT
    )
    return ranked.select(*KEY, "sgpa", *rank_exprs, percentile.alias("percentile"))


def check_grade_points(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Compare each student's mean grade points with the reported SGPA and flag large differences as ``suspect``."""
    points_count = col("rated")
    points_sum = col("total")
    sgpa = col("sgpa")
    # Compare as decimals and avoid division, so a difference exactly at the threshold is not flagged.
    is_mismatch = (
        F.abs(to_exact_decimal(sgpa) * points_count - points_sum)
        > lit(SGPA_MISMATCH_THRESHOLD).cast("decimal(4, 2)") * points_count
    )
    return (
        scorecards.withColumn("points", marks_with_points(scale)["points"])
        .withColumns({"rated": size("points"), "total": array_sum("points")})
        .select(
            *KEY,
            subject_count().alias("subjects"),
            points_count.cast("long").alias("rated"),
            try_divide(points_sum, points_count).alias("mean_points"),
            sgpa,
            (
                sgpa.isNotNull() & (points_count > 0) & coalesce(is_mismatch, lit(True))
            ).alias("suspect"),
        )
    )


def compute_progress(records: DataFrame) -> DataFrame:
    """Compute each student's SGPA change, rank change and running mean SGPA, skipping semesters with no SGPA."""

    def previous_value(col_name: str) -> Column:
        return lag(col_name).over(student_semester_window())

    # Records with a null SGPA rank last, so filtering them out first does not affect the other ranks.
    return with_rank(
        records.filter(col("sgpa").isNotNull()).select(*KEY, "sgpa")
    ).select(
        *KEY,
        "sgpa",
        "rank",
        previous_value("semester").alias("previous_semester"),
        (col("sgpa") - previous_value("sgpa")).alias("sgpa_change"),
        (previous_value("rank") - col("rank")).alias("places_gained"),
        avg("sgpa").over(student_semester_window()).alias("running_mean"),
    )


def build_transcripts(scorecards: DataFrame) -> DataFrame:
    """Build one row per student with their latest non-null name and CGPA and backlog history. Stubs are excluded."""

    def latest_non_null(col_name: str) -> Column:
        return max_by(col_name, when(col(col_name).isNotNull(), col("semester"))).alias(
            col_name
        )

    # Gaps and islands: in a sorted array, semester minus index is constant across consecutive semesters.
    streak_ids = transform(
        "behind", lambda semester, index: semester.cast("long") - index
    )
    streak_lengths = transform(
        "runs", lambda streak_id, index: index + 2 - array_position("runs", streak_id)
    )
    return (
        scorecards.filter(~is_stub())
        .select(
            *KEY,
            "name",
            "cgpa",
            size(subjects_with_grades()).alias("fails"),
            in_backlog().alias("backlog"),
        )
        .groupBy(*STUDENT)
        .agg(
            count("*").alias("semesters"),
            F.max("semester").alias("last_semester"),
            latest_non_null("name"),
            latest_non_null("cgpa"),
            F.sum("fails").alias("f_grades"),
            count_if("backlog").alias("backlog_semesters"),
            sort_array(collect_list(when(col("backlog"), col("semester")))).alias(
                "behind"
            ),
        )
        .withColumn("runs", streak_ids)
        .withColumn("longest_streak", zeroifnull(array_max(streak_lengths)))
        .drop("behind", "runs")
    )


def count_status_transitions(scorecards: DataFrame) -> DataFrame:
    """Count each cohort's state transitions to the next semester, using MISSING when that semester has no record."""
    state = (
        when(is_stub(), "NOT_REGISTERED")
        .when(in_backlog(), "BACKLOG")
        .otherwise("NO_BACKLOG")
    )
    return (
        scorecards.select(*KEY, state.alias("from_state"))
        .withColumn(
            "to_state", coalesce(next_semester_value("from_state"), lit("MISSING"))
        )
        .groupBy(*COHORT, "from_state", "to_state")
        .agg(count("*").alias("students"))
        .withColumn(
            "share",
            col("students")
            / F.sum("students").over(Window.partitionBy(*COHORT, "from_state")),
        )
    )


def check_cgpa_consistency(records: DataFrame) -> DataFrame:
    """Flag reported CGPAs outside the student's SGPA range to date, where all SGPAs since semester 1 are known."""
    cgpa = col("cgpa")
    window = student_semester_window()
    return (
        records.filter((col("semester") >= 1) & col("sgpa").isNotNull())
        .select(
            *KEY,
            cgpa,
            avg("sgpa").over(window).alias("mean_sgpa"),
            F.min("sgpa").over(window).alias("low_sgpa"),
            F.max("sgpa").over(window).alias("high_sgpa"),
            count("*").over(window).alias("known"),
        )
        .filter((col("known") == col("semester")) & cgpa.isNotNull())
        .withColumn("impossible", ~cgpa.between(col("low_sgpa"), col("high_sgpa")))
        .drop("known")
    )
