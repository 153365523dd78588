"""The input tables, always read with their declared schemas."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreloom import files
from scoreloom.functions.results import GRADE_POINTS
from scoreloom.schemas import INPUT_SCHEMAS

MAX_GRADES = 1_000


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has so few partitions that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables at ``<folder>/<name>.parquet``, with path overrides in ``locations``.

    Tables in ``ignored`` are treated as not supplied.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    ignored: Collection[str] = ()

    def path(self, name: str) -> str:
        """Return a table's file or folder path."""
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a required table."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it was not supplied."""
        return (
            self.read(name)
            if self.has(name)
            else empty_table(self.spark, INPUT_SCHEMAS[name])
        )

    def pages(self) -> DataFrame:
        """Read ``captured_pages``, repartitioning if needed because parsing markup is slow even on small inputs."""
        return spread(self.read("captured_pages"))

    def has(self, name: str) -> bool:
        """Return whether a table was supplied. Path overrides are assumed to exist, so a wrong path fails on read."""
        return name not in self.ignored and (
            name in self.locations or files.exists(self.spark, self.path(name))
        )

    def grade_points(self) -> dict[str, int]:
        """Load the grading scale from ``grade_dim``, or return the standard scale if there is no such table."""
        if not self.has("grade_dim"):
            return dict(GRADE_POINTS)
        grade_rows = self.read("grade_dim").take(MAX_GRADES + 1)
        if len(grade_rows) > MAX_GRADES:
            raise ValueError(
                f"{self.path('grade_dim')} has over {MAX_GRADES} rows and is no grading scale."
            )
        return {row.grade: row.points for row in grade_rows}
