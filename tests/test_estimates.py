"""Tests for sketches, samples and models: check deterministic outputs against SQL and estimates against error bounds."""

import math

import numpy as np
import pytest

from scoreloom.analytics import queries as analytics
from scoreloom.functions.sql import IS_STUB
from scoreloom.models import queries as models
from scoreloom.operators.bloom import with_might_contain, write_filter
from scoreloom.records.sql import DEDUPLICATED_CTES
from tests.compare import (
    assert_same_rows,
    snapshot_file_metadata,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from tests.rows import make_marks_rows, read_rows, record, write_tables

HOLDOUT_PREDICATE = "right(roll_no, 1) IN ('0', '5')"
SPLIT_EXPR = f"CASE WHEN label IS NULL THEN 'score' WHEN {HOLDOUT_PREDICATE} THEN 'test' ELSE 'train' END AS split"

# Maps each model to its prediction column and the reference SQL for its remaining columns.
DETERMINISTIC_OUTPUT_SQL = {
    models.backlog_risk_model: (
        "risk",
        f""", registered AS (FROM cards WHERE NOT {IS_STUB})
        SELECT program, semester, roll_no, {SPLIT_EXPR}, label
        FROM registered LEFT JOIN (SELECT program, semester - 1 AS semester, roll_no, backlog AS label FROM registered)
        USING (program, semester, roll_no)""",
    ),
    models.next_sgpa_forecast: (
        "forecast",
        f""", rated AS (FROM kept WHERE sgpa BETWEEN 0 AND 10)
        SELECT program, semester, roll_no, sgpa, {SPLIT_EXPR}, label
        FROM rated LEFT JOIN (SELECT program, semester - 1 AS semester, roll_no, sgpa AS label FROM rated)
        USING (program, semester, roll_no)""",
    ),
    models.sgpa_imputation: (
        "estimate",
        f"""SELECT program, semester, roll_no, mean_points, {SPLIT_EXPR}, label
        FROM (SELECT *, CASE WHEN sgpa BETWEEN 0 AND 10 THEN sgpa END AS label FROM kept)
        JOIN (SELECT arrival_seq, avg(points) AS mean_points FROM kept_marks GROUP BY ALL) USING (arrival_seq)
        WHERE mean_points IS NOT NULL""",
    ),
    models.absent_grade_estimate: (
        "estimate",
        f"""SELECT program, semester, roll_no, subject_code, 'score' AS split, NULL::INT AS label
        FROM kept_marks WHERE grade IN ('AB', 'F(ABS)', 'F (ABS)')
        UNION ALL
        SELECT program, semester, roll_no, max(subject_code), 'test', arg_max(points, subject_code)
        FROM kept_marks WHERE points IS NOT NULL AND grade <> 'AB' AND {HOLDOUT_PREDICATE} GROUP BY 1, 2, 3""",
    ),
    models.student_segments: (
        "segment",
        """SELECT program, roll_no, avg(points) AS mean_points, stddev_pop(points) AS spread,
                  10 * avg((points = 0)::INT) AS fail_score
        FROM kept_marks WHERE points IS NOT NULL GROUP BY ALL""",
    ),
}


def rmse(estimates, labels):
    return math.sqrt(
        np.mean((np.asarray(estimates, float) - np.asarray(labels, float)) ** 2)
    )


def get_train_test_rows(result_df):
    rows = result_df.toArrow().to_pandas()
    test = rows[rows.split == "test"]
    assert len(test) >= 400
    return rows[rows.split == "train"], test


@pytest.mark.parametrize("model", DETERMINISTIC_OUTPUT_SQL)
def test_model_predicts_without_training_data(spark, tmp_path, model):
    result_record = record(1, "R5")
    result_df = model(
        spark,
        write_tables(
            tmp_path,
            result_records=[result_record],
            marks=make_marks_rows(result_record, {"KS-301": "AB"}),
        ),
    )
    assert [row[-1] is not None for row in result_df.collect()] == [True]


def test_backlog_risk_beats_base_rate(spark, sample_dir):
    train, test = get_train_test_rows(models.backlog_risk_model(spark, sample_dir))
    assert (
        rmse(test.risk, test.label) ** 2
        <= 0.95 * rmse(train.label.mean(), test.label) ** 2
    )


def test_forecast_beats_last_sgpa_baseline(spark, sample_dir):
    _, test = get_train_test_rows(models.next_sgpa_forecast(spark, sample_dir))
    assert rmse(test.forecast, test.label) <= 0.97 * rmse(test.sgpa, test.label)


def test_imputed_sgpa_beats_mean_points_baseline(spark, sample_dir):
    _, test = get_train_test_rows(models.sgpa_imputation(spark, sample_dir))
    assert rmse(test.estimate, test.label) <= 0.75 * rmse(test.mean_points, test.label)


def test_absent_grade_estimate_beats_subject_mean_baseline(spark, sample_dir):
    _, test = get_train_test_rows(models.absent_grade_estimate(spark, sample_dir))
    graded_marks = run_sql(
        sample_dir,
        f"WITH {DEDUPLICATED_CTES} FROM kept_marks WHERE points IS NOT NULL AND grade <> 'AB'",
    )
    train = (
        graded_marks.to_pandas()
        .merge(test, how="left")
        .loc[lambda marks: marks.split.isna()]
    )
    subject_means = train.groupby("subject_code").points.mean()
    baseline = test.subject_code.map(subject_means).fillna(train.points.mean())
    assert rmse(test.estimate, test.label) <= 0.8 * rmse(baseline, test.label)


def test_segments_have_lower_inertia_than_quartiles(spark, sample_dir):
    students = (
        models.student_segments(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("mean_points")
    )
    features = students[["mean_points", "spread", "fail_score"]]

    def compute_inertia(groups):
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(students.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.mean_points.is_monotonic_increasing
    )
    nearest_segment = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_segment == students.segment).mean() >= 0.95
    assert compute_inertia(students.segment) <= 0.8 * compute_inertia(
        np.arange(len(students)) * 4 // len(students)
    )


@pytest.mark.parametrize(
    "model",
    [models.backlog_risk_model, models.next_sgpa_forecast, models.sgpa_imputation],
)
def test_future_holdout_results_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model
):
    def is_future_holdout(row):
        return row["semester"] >= 4 and row["roll_no"].endswith(("0", "5"))

    records = [
        (
            {**row, "sgpa": "0.10", "cgpa": "0.10", "result_status": "FAIL"}
            if is_future_holdout(row)
            else row
        )
        for row in read_rows(sample_dir, "result_records")
    ]
    modified_dir = write_tables(
        tmp_path, result_records=records, marks=read_rows(sample_dir, "marks")
    )
    before, after = (
        [
            row
            for row in collect_dicts(model(spark, data_dir).drop("split", "label"))
            if not is_future_holdout(row)
        ]
        for data_dir in (sample_dir, modified_dir)
    )
    assert_same_rows(after, before)


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark, tmp_path):
    num_keys = 400_000
    filter_dir = str(tmp_path / "filter")
    write_filter(spark.range(num_keys), ["id"], filter_dir)
    assert (
        sum(size for size, _ in snapshot_file_metadata(filter_dir).values())
        < 3 * num_keys
    )
    matched_df = with_might_contain(
        spark.range(2 * num_keys), ["id"], filter_dir, "maybe"
    ).where("maybe")
    assert matched_df.where(f"id < {num_keys}").count() == num_keys
    assert matched_df.where(f"id >= {num_keys}").count() < 0.005 * num_keys


def test_audit_sample_is_uniform_and_ignores_row_order(spark, tmp_path):
    records = [record(seq, f"R{seq:04d}") for seq in range(2000)]
    forward_sample, reversed_sample = (
        collect_sorted_tuples(
            analytics.audit_sample(
                spark, write_tables(tmp_path / name, result_records=rows)
            ),
            "arrival_seq",
        )
        for name, rows in (
            ("forwards", records),
            ("backwards", records[::-1] + records[:50]),
        )
    )
    assert forward_sample == reversed_sample and len(forward_sample) == 100
    assert 30 < sum(seq < 1000 for (seq,) in forward_sample) < 70
