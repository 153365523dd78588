"""Shared helpers for the predictive models: train/test/score splitting and fitting on the training set."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, substring, when, zeroifnull

from scoreloom.session import checkpoint

TRAIN, TEST, SCORE = "train", "test", "score"
MAX_POINTS = 10.0
REGULARISATION = 1e-3


def is_test_student() -> Column:
    """Return whether the student is in the 20% evaluation holdout, which is the same for all semesters."""
    return substring("roll_no", -1, 1).isin("0", "5")


def null_if_out_of_range(gpa_col: str) -> Column:
    """Return the grade point average, or null if it is outside the range 0 to 10."""
    return when(col(gpa_col).between(0, MAX_POINTS), col(gpa_col))


def with_features(
    df: DataFrame, keep_cols: list[str], label: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Checkpoint ``keep_cols`` with ``split``, ``label`` and ``features``. Null features are filled with 0."""
    split = (
        when(col("label").isNull(), SCORE)
        .when(is_test_student(), TEST)
        .otherwise(TRAIN)
    )
    feature_array = array(
        *[zeroifnull(feature.cast("double")) for feature in features.values()]
    )
    labelled_df = df.select(
        *keep_cols, label.alias("label"), feature_array.alias("features")
    )
    return checkpoint(
        labelled_df.select(*keep_cols, split.alias("split"), "label", "features")
    )


def _fit_linear_predictor(
    df: DataFrame, estimator: LinearRegression | LogisticRegression, target: Column
) -> Column | float:
    """Fit on the training split and return the linear predictor, or the target value if it is constant there."""
    train_df = df.filter(col("split") == TRAIN).select(
        target.cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return min_label or 0.0
    model = estimator.fit(train_df)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def fit_predict_value(df: DataFrame, baseline: Column) -> Column:
    """Predict ``label`` for the output of ``with_features`` as ``baseline`` plus a ridge regression of the residual."""
    regression = LinearRegression(regParam=REGULARISATION, solver="normal")
    return baseline + _fit_linear_predictor(df, regression, col("label") - baseline)


def fit_predict_probability(df: DataFrame) -> Column:
    """Predict the probability of a true ``label`` for the output of ``with_features`` using logistic regression."""
    log_odds = _fit_linear_predictor(
        df, LogisticRegression(regParam=REGULARISATION, tol=1e-4), col("label")
    )
    return 1 / (1 + exp(-log_odds)) if isinstance(log_odds, Column) else lit(log_odds)
