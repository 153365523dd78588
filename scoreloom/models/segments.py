"""K-means segmentation of students by performance profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    lit,
    sqrt,
)

from scoreloom.functions.points import GradeScale, grade_to_points
from scoreloom.records.scorecards import explode_marks
from scoreloom.schemas import STUDENT
from scoreloom.session import checkpoint

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ["mean_points", "spread", "fail_score"]


def build_student_profiles(scorecards: DataFrame, scale: GradeScale) -> DataFrame:
    """Aggregate each student's grade points into a mean, a standard deviation and the fraction of zeros times ten."""
    points = col("points")
    count, total = F.count("*"), F.sum(points)
    # Compute from integer sums so that students with the same grades get identical floating-point values.
    return (
        explode_marks(scorecards, *STUDENT)
        .withColumn("points", grade_to_points(col("grade"), scale))
        .filter(points.isNotNull())
        .groupBy(*STUDENT)
        .agg(
            (total / count).alias("mean_points"),
            sqrt(
                (count * F.sum(points * points) - total * total) / (count * count)
            ).alias("spread"),
            (count_if(points == 0) * 10 / count).alias("fail_score"),
        )
    )


def _fit_centroids(
    profiles: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids to the distinct profiles, weighted by student count."""
    weighted_profiles = checkpoint(
        profiles.groupBy(array(*FEATURE_COLUMNS).alias("position"))
        .agg(F.count("*").alias("students"))
        .sortWithinPartitions("position")
        .select(array_to_vector("position").alias("features"), "students")
    )
    if len(first_rows := weighted_profiles.take(num_segments + 1)) <= num_segments:
        return [row.features.toArray().tolist() for row in first_rows] or [
            [0.0] * len(FEATURE_COLUMNS)
        ]
    model = KMeans(
        k=num_segments, seed=seed, weightCol="students", maxIter=100, tol=1e-3
    ).fit(weighted_profiles)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def with_segment(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add the ``segment`` of each profile's nearest centroid, numbered from 1 by ascending average ``mean_points``."""
    profiles = checkpoint(profiles)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(feature) - value) ** 2
            for feature, value in zip(FEATURE_COLUMNS, centroid)
        )

    distances = array(
        *map(squared_distance, _fit_centroids(profiles, num_segments, seed))
    )
    clustered_df = profiles.withColumn(
        "centre", array_position(distances, array_min(distances))
    )
    cluster_means = dict(clustered_df.groupBy("centre").avg("mean_points").collect())
    cluster_order = lit(sorted(cluster_means, key=cluster_means.get)).cast(
        "array<bigint>"
    )
    return clustered_df.withColumn(
        "segment", array_position(cluster_order, col("centre")).cast("int")
    ).drop("centre")
