"""Subject-level analytics: grade distributions, failure rates and co-occurrence.

Window functions here run on aggregated counts (one row per subject and grade or college), never on student rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    element_at,
    explode,
    greatest,
    grouping_id,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    try_divide,
    when,
)

from scoreloom.functions.names import class_code, college
from scoreloom.functions.points import GradeScale, grade_to_points, marks_with_points
from scoreloom.functions.results import (
    FAIL_GRADES,
    IMPLICIT_FAIL_GRADES,
    clean_grade,
    subjects_with_grades,
)
from scoreloom.functions.text import is_non_empty
from scoreloom.operators.components import component_roots
from scoreloom.operators.cross_products import cross_products
from scoreloom.operators.dedup import top_n_per_group
from scoreloom.operators.itemsets import frequent_itemsets
from scoreloom.operators.joins import join_salted, join_summary
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import CLASS, COHORT, KEY, SUBJECT
from scoreloom.session import checkpoint

# Minimum sample size; rates and correlations based on fewer students are too unreliable to report.
MIN_STUDENTS = 10
HARDEST_TOP_N = 5
OUTLIER_Z_SCORE = 2

# Minimum class size, and minimum percentage of the class taking a subject, for it to be expected of every student.
MIN_CLASS_SIZE = 5
EXPECTED_PERCENT = 90

# Two subjects are linked if the Jaccard similarity of their student sets is at least 1 / LINK_RATIO_DENOMINATOR.
LINK_RATIO_DENOMINATOR = 4

# A subject set is frequent if at least MIN_SHARED_FAILS students failed every subject in it, and they make up
# at least 1 / MIN_SUPPORT_DENOMINATOR of the students with any F.
MIN_SHARED_FAILS = 3
MIN_SUPPORT_DENOMINATOR = 100

# Sketches keep 2 ** 14 hashes, for an error of about 0.8%.
SKETCH_SIZE_LOG2 = 14


def _is_fail_grade() -> Column:
    return col("grade").isin(*FAIL_GRADES)


def compute_grade_distribution(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Compute the count and share of students per subject and grade.

    ``share_at_least`` is the cumulative share with equal or higher points, among grades that map to points.
    """
    window = Window.partitionBy(*SUBJECT)
    scored_count = when(col("points").isNotNull(), col("students"))
    cumulative_share = F.sum(scored_count).over(
        window.orderBy(desc_nulls_last("points"))
    ) / F.sum(scored_count).over(window)
    return (
        explode_marks(scorecards, *COHORT)
        .groupBy(*SUBJECT, "grade")
        .agg(count("*").alias("students"))
        .withColumn("share", col("students") / F.sum("students").over(window))
        .withColumn("points", grade_to_points(col("grade"), scale))
        .withColumn("share_at_least", when(col("points").isNotNull(), cumulative_share))
    )


def rank_hardest_subjects(
    scorecards: DataFrame, top_n: int = HARDEST_TOP_N
) -> DataFrame:
    """Return each cohort's ``top_n`` subjects by failure rate, including absences and alternative fail codes."""
    failure_rates = (
        explode_marks(scorecards, *COHORT)
        .groupBy(*SUBJECT)
        .agg(
            count("*").alias("appeared"),
            count_if(_is_fail_grade()).alias("failed"),
            count_if(col("grade").isin(*FAIL_GRADES, *IMPLICIT_FAIL_GRADES)).alias(
                "not_passed"
            ),
        )
        .filter((col("appeared") >= MIN_STUDENTS) & (col("not_passed") > 0))
        .withColumn("not_passed_rate", col("not_passed") / col("appeared"))
    )
    order_by = [desc("not_passed_rate"), desc("appeared"), "subject_code"]
    return top_n_per_group(failure_rates, COHORT, order_by, top_n, "place").select(
        *COHORT,
        "place",
        "subject_code",
        "appeared",
        "failed",
        "not_passed",
        "not_passed_rate",
    )


def compute_college_z_scores(scorecards: DataFrame) -> DataFrame:
    """Compute the z-score of each college's failure count per subject, given the cohort's failure rate."""
    window = Window.partitionBy(*SUBJECT)
    appeared = col("appeared")
    rate = col("cohort_rate")
    return (
        explode_marks(scorecards.withColumn("college", college()), *COHORT, "college")
        .groupBy(*SUBJECT, "college")
        .agg(count("*").alias("appeared"), count_if(_is_fail_grade()).alias("failed"))
        .withColumn(
            "cohort_rate", F.sum("failed").over(window) / F.sum(appeared).over(window)
        )
        .filter((appeared >= MIN_STUDENTS) & (rate > 0) & (rate < 1))
        .withColumn(
            "z_score",
            F.round(
                (col("failed") - appeared * rate) / sqrt(appeared * rate * (1 - rate)),
                6,
            ),
        )
        .withColumn("outlier", F.abs("z_score") >= OUTLIER_Z_SCORE)
    )


def compute_subject_correlations(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """For each pair of subjects taken together, compute the Pearson correlation of points and how many failed both."""
    vectors = scorecards.select(
        *COHORT, marks_with_points(scale).alias("marks")
    ).select(
        *COHORT,
        col("marks.subject_code").alias("codes"),
        array_repeat(lit(1), F.size("marks")).alias("one"),
        col("marks.points").alias("points"),
        transform("marks", lambda mark: mark["points"] * mark["points"]).alias(
            "square"
        ),
        transform(
            "marks", lambda mark: mark["grade"].isin(*FAIL_GRADES).cast("int")
        ).alias("failed"),
    )
    products = {
        "students": ("one", "one"),
        "both_failed": ("failed", "failed"),
        "sum_a": ("points", "one"),
        "sum_b": ("one", "points"),
        "sum_aa": ("square", "one"),
        "sum_bb": ("one", "square"),
        "sum_ab": ("points", "points"),
    }

    def co_moment(x: str, y: str) -> Column:
        """Compute the scaled co-moment in exact integer arithmetic, so zero variance yields exactly 0."""
        sum_cols = ("students", f"sum_{x}{y}", f"sum_{x}", f"sum_{y}")
        n, sum_xy, sum_x, sum_y = (
            col(name).cast("decimal(18, 0)") for name in sum_cols
        )
        return (n * sum_xy - sum_x * sum_y).cast("double")

    coefficient = try_divide(
        co_moment("a", "b"), sqrt(co_moment("a", "a") * co_moment("b", "b"))
    )
    return (
        cross_products(vectors, COHORT, "codes", products)
        .filter(col("students") >= MIN_STUDENTS)
        .withColumnsRenamed({"a": "subject_a", "b": "subject_b"})
        .withColumn("correlation", F.round(coefficient, 9))
        .select(
            *COHORT, "subject_a", "subject_b", "students", "both_failed", "correlation"
        )
    )


def find_curriculum_groups(scorecards: DataFrame) -> DataFrame:
    """Find each cohort's connected components of subjects taken together, labelled by their smallest subject code."""
    # Thousands of students share the same subject combination, so process only the distinct combinations.
    codes = col("marks.subject_code").alias("codes")
    combinations = checkpoint(
        scorecards.groupBy(*COHORT, codes).agg(count("*").alias("students"))
    )
    exploded = combinations.withColumn("subject_code", explode("codes"))
    subject_counts = exploded.groupBy(*SUBJECT).agg(F.sum("students").alias("holders"))

    size = F.size("codes")
    weighted = combinations.withColumns(
        {"one": array_repeat(lit(1), size), "weight": array_repeat("students", size)}
    )
    pair_counts = cross_products(weighted, COHORT, "codes", {"both": ("weight", "one")})
    for side in ("a", "b"):
        pair_counts = pair_counts.join(
            subject_counts.toDF(*COHORT, side, f"holders_{side}"), [*COHORT, side]
        )
    edges = pair_counts.filter(
        col("both") * LINK_RATIO_DENOMINATOR
        >= col("holders_a") + col("holders_b") - col("both")
    )

    roots = component_roots(edges, COHORT, "a", "b").withColumnRenamed(
        "node", "subject_code"
    )
    labelled = exploded.join(roots, SUBJECT, "left").withColumn(
        "group_code", coalesce("root", "subject_code")
    )
    group_cols = [*COHORT, "group_code"]
    group_combinations = labelled.select(*group_cols, "codes", "students").distinct()
    student_counts = group_combinations.groupBy(*group_cols).agg(
        F.sum("students").alias("group_students")
    )
    return (
        labelled.select(*SUBJECT, "group_code")
        .distinct()
        .withColumn("group_size", count("*").over(Window.partitionBy(*group_cols)))
        .join(student_counts, group_cols)
        .select(*SUBJECT, "group_code", "group_size", "group_students")
    )


def find_frequent_failure_sets(scorecards: DataFrame) -> DataFrame:
    """Find frequent itemsets of two or more failed subjects in each cohort."""
    baskets = checkpoint(
        scorecards.groupBy(*COHORT, subjects_with_grades().alias("items"))
        .count()
        .filter(F.size("items") > 0)
    )
    failing_counts = baskets.groupBy(*COHORT).agg(F.sum("count").alias("failing"))
    min_count = greatest(
        lit(MIN_SHARED_FAILS), ceil(col("failing") / MIN_SUPPORT_DENOMINATOR)
    )
    thresholds = failing_counts.withColumn("min_count", min_count)
    itemsets = frequent_itemsets(
        join_summary(baskets, thresholds, COHORT), [*COHORT, "failing"]
    )
    return itemsets.filter(F.size("items") > 1).select(
        *COHORT,
        array_join("items", ", ").alias("subjects"),
        F.size("items").alias("set_size"),
        col("count").alias("students"),
        (col("count") / col("failing")).alias("support"),
    )


def find_missing_subjects(scorecards: DataFrame) -> DataFrame:
    """For each student with at least one mark, find missing subjects that nearly all of their class has."""
    codes = col("marks.subject_code").alias("codes")
    students = checkpoint(
        scorecards.filter(F.size("marks") > 0).select(
            *KEY, class_code().alias("class_code"), codes
        )
    )
    # Each record has exactly one subject at position 0, so counting those rows gives the class size.
    class_size = F.sum("firsts").over(Window.partitionBy(*CLASS))
    enrolled = col("holders")
    expected_subjects = (
        students.select(*CLASS, posexplode("codes").alias("position", "subject_code"))
        .groupBy(*CLASS, "subject_code")
        .agg(
            count("*").alias("holders"), count_if(col("position") == 0).alias("firsts")
        )
        .withColumn("class_size", class_size)
        .filter(
            (col("class_size") >= MIN_CLASS_SIZE)
            & (enrolled * 100 >= col("class_size") * EXPECTED_PERCENT)
        )
        .groupBy(*CLASS)
        .agg(
            collect_list(struct("subject_code", "class_size", enrolled)).alias(
                "expected"
            )
        )
    )
    return (
        join_salted(students, expected_subjects, CLASS)
        .select(*KEY, "codes", inline("expected"))
        .filter(~array_contains("codes", col("subject_code")))
        .drop("codes")
    )


def estimate_distinct_students(marks: DataFrame) -> DataFrame:
    """Estimate distinct counts of all and failing students per subject within program, per program and overall.

    Theta sketches are built once per subject and unioned for the higher levels. A union retains only the
    smallest hashes, so the estimates are unaffected by duplicates or row order.
    """
    level = element_at(lit(["subject", "program", "all"]), bit_count(grouping_id()) + 1)
    metrics = {
        "students": col("roll_no"),
        "failing_students": when(_is_fail_grade(), col("roll_no")),
    }
    return (
        marks.filter(is_non_empty("roll_no"))
        .withColumn("grade", clean_grade())
        .filter(col("grade").isNotNull())
        .groupBy("program", "subject_code")
        .agg(
            *[
                theta_sketch_agg(roll_no, SKETCH_SIZE_LOG2).alias(name)
                for name, roll_no in metrics.items()
            ]
        )
        .rollup("program", "subject_code")
        .agg(
            level.alias("level"),
            *[theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name) for name in metrics],
        )
        .select(
            "level",
            "program",
            "subject_code",
            *[theta_sketch_estimate(name).alias(name) for name in metrics],
        )
    )
