"""Analytics queries over the exam results in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.analytics import cohorts, students, subjects
from scoreloom.functions.results import FAIL_GRADES, IMPLICIT_FAIL_GRADES
from scoreloom.operators.bloom import with_might_contain, write_filter
from scoreloom.operators.dedup import first_per_key
from scoreloom.records.scorecards import read_deduplicated_records, read_scorecards
from scoreloom.runs.ranges import requested_keys
from scoreloom.schemas import KEY
from scoreloom.session import output_folder
from scoreloom.sources.tables import Tables


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the batch summary by college within cohort, cohort, program and the whole university."""
    return cohorts.build_summary_rollup(read_deduplicated_records(spark, data_dir))


def college_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cohort's colleges by pass rate, with median SGPA and backlog count."""
    return cohorts.rank_colleges(
        read_scorecards(spark, data_dir, only_grades=FAIL_GRADES)
    )


def fail_definition_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differing failure counts in the summary, subject table and backlog list."""
    return cohorts.count_by_fail_definition(
        read_scorecards(spark, data_dir, only_grades=FAIL_GRADES + IMPLICIT_FAIL_GRADES)
    )


def approx_sgpa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's SGPA cutoffs from the 10th to the 99th percentile."""
    return cohorts.estimate_sgpa_percentiles(read_deduplicated_records(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% sample, stratified by cohort and pass status, for manual checks against the portal."""
    return cohorts.stratified_sample(read_deduplicated_records(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's grade distribution and the share of students at or above each grade."""
    return subjects.compute_grade_distribution(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )


def hardest_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each cohort's five hardest subjects, including absences and fails the standard report counts as passes."""
    return subjects.rank_hardest_subjects(read_scorecards(spark, data_dir))


def college_subject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag colleges whose failure rate in a subject is an outlier for the cohort, as candidates for re-marking."""
    return subjects.compute_college_z_scores(read_scorecards(spark, data_dir))


def subject_grade_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade correlation for each subject pair and count the students who failed both."""
    return subjects.compute_subject_correlations(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )


def curriculum_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects that are taken together, so a cohort's very wide sheet can be split by curriculum."""
    return subjects.find_curriculum_groups(read_scorecards(spark, data_dir))


def failed_subject_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of subjects that are frequently failed together, to schedule resits without conflicts."""
    return subjects.find_frequent_failure_sets(
        read_scorecards(spark, data_dir, only_grades=FAIL_GRADES)
    )


def missing_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records missing a subject that nearly all classmates have, suggesting a truncated page or unparsed grade."""
    return subjects.find_missing_subjects(read_scorecards(spark, data_dir))


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students who took and who failed each subject, directly from the raw marks."""
    return subjects.estimate_distinct_students(Tables(spark, data_dir).read("marks"))


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each student within their class, college and cohort."""
    return students.rank_students(read_deduplicated_records(spark, data_dir))


def student_grade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each student's grades to points and check the reported SGPA against them."""
    return students.check_grade_points(
        read_scorecards(spark, data_dir), Tables(spark, data_dir).grade_points()
    )


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's change in SGPA and rank between semesters."""
    return students.compute_progress(read_deduplicated_records(spark, data_dir))


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all semesters into one row per student."""
    return students.build_transcripts(
        read_scorecards(spark, data_dir, only_grades=FAIL_GRADES)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the no-backlog, backlog and unregistered states to show recovery and dropout."""
    return students.count_status_transitions(
        read_scorecards(spark, data_dir, only_grades=FAIL_GRADES)
    )


def captured_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the queued keys and test the requested keys for membership using only that filter."""
    tables = Tables(spark, data_dir)
    filter_dir = output_folder(spark, "key-filter")
    write_filter(tables.read("result_records"), KEY, filter_dir)
    requested = requested_keys(tables.read("key_ranges")).select(*KEY).distinct()
    return with_might_contain(requested, KEY, filter_dir, "maybe_stored")
