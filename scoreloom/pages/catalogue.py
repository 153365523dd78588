"""The subject catalogue, including the titles and credits that are only available from result pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_if,
    element_at,
    last,
    lit,
    lower,
    mode,
    nullif,
    row_number,
    size,
    struct,
    transform,
    upper,
    when,
)

from scoreloom.functions.names import normalize_subject_code
from scoreloom.pages.extract import (
    UNKNOWN_TITLE,
    from_code_cell,
    table_rows,
    extract_title,
)

CREDITS_HEADING = "credits"
CREDITS_PATTERN = r"\A[0-9]{1,2}\z"


def build_catalogue(pages: DataFrame) -> DataFrame:
    """Return one row per normalized subject code, with its page count and most frequent code, title and credits.

    The credits column is located from the nearest preceding header row that has one, and is only read if both
    rows have the same number of cells. Frequency ties go to the smallest value. ``credit_values`` counts the
    distinct credit values, to expose conflicts.
    """
    cells = col("cells")
    subject_cells = col("subject_cells")
    credits_pos = array_position(transform(cells, lower), CREDITS_HEADING).cast("int")
    header = when(
        credits_pos > 0,
        struct(credits_pos.alias("position"), size(cells).alias("width")),
    )
    preceding_rows = (
        Window.partitionBy("capture_id")
        .orderBy("row_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    raw_credits = when(
        size(cells) == col("heading.width"), element_at(cells, col("heading.position"))
    )
    listings = (
        table_rows(pages)
        .repartition("capture_id")
        .distinct()
        .withColumn("heading", last(header, ignorenulls=True).over(preceding_rows))
        .withColumn("subject_cells", from_code_cell(cells))
        .filter(subject_cells.isNotNull())
        .select(
            "capture_id",
            upper(subject_cells[0]).alias("code"),
            nullif(extract_title(subject_cells), lit(UNKNOWN_TITLE)).alias("title"),
            when(raw_credits.rlike(CREDITS_PATTERN), raw_credits.cast("int")).alias(
                "credits"
            ),
        )
        .withColumn("subject", normalize_subject_code("code"))
        .withColumn(
            "is_first",
            row_number().over(
                Window.partitionBy("capture_id", "subject").orderBy("code")
            )
            == 1,
        )
    )
    return listings.groupBy("subject").agg(
        count_if("is_first").alias("page_count"),
        mode("code", deterministic=True).alias("usual_code"),
        mode("title", deterministic=True).alias("title"),
        mode("credits", deterministic=True).alias("credits"),
        size(collect_set("credits")).cast("long").alias("credit_values"),
    )
