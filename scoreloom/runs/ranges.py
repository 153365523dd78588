"""Validate operator-entered run requests and expand them into roll numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    regexp_extract,
    sequence,
    when,
)

from scoreloom.functions.text import strip_whitespace, strip_to_null, zero_pad
from scoreloom.operators.intervals import with_block_start
from scoreloom.schemas import COHORT
from scoreloom.session import task_count

DEFAULT_PROGRAM = "B.Tech"
DEFAULT_THREADS = 2

# A key is a number of up to 18 digits, with an optional prefix that ends in a letter.
KEY_PATTERN = r"(?s)\A((?:.*[A-Za-z])?)([0-9]{1,18})\z"

ACCEPTED = "OK"

# Ranges are split into successively smaller blocks of these lengths to keep array sizes bounded.
BLOCK_LENGTHS = (2**44, 2**28, 2**12)


def requested_program() -> Column:
    """Return the run's program with whitespace stripped, or the default program if it is blank."""
    return coalesce(strip_to_null("program"), lit(DEFAULT_PROGRAM))


def validate_requests(key_ranges: DataFrame) -> DataFrame:
    """Apply defaults to each run, parse its key range, and add a ``verdict`` and ``key_count``.

    ``prefix`` and ``width`` come from the start key only; ``prefix_differs`` flags an end key with a different prefix.
    """

    def extract_key_part(key_col: str, group: int) -> Column:
        text = strip_whitespace(key_col)
        return when(text.rlike(KEY_PATTERN), regexp_extract(text, KEY_PATTERN, group))

    first, last, prefix, end_prefix = map(
        col, ["first_number", "last_number", "prefix", "end_prefix"]
    )
    verdict = (
        when(
            first.isNull() | last.isNull() | ((prefix == "") != (end_prefix == "")),
            "BAD_KEYS",
        )
        .when(col("semester").isNull(), "NO_SEMESTER")
        .when(col("threads") < 1, "BAD_THREADS")
        .when(last < first, "EMPTY")
        .otherwise(ACCEPTED)
    )
    return (
        key_ranges.withColumns(
            {
                "program": requested_program(),
                "threads": coalesce("threads", lit(DEFAULT_THREADS)),
                "prefix": extract_key_part("start_key", 1),
                "end_prefix": extract_key_part("end_key", 1),
                "width": F.length(extract_key_part("start_key", 2)),
                "first_number": extract_key_part("start_key", 2).cast("long"),
                "last_number": extract_key_part("end_key", 2).cast("long"),
            }
        )
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "width": when(prefix == "", 0).otherwise(col("width")),
                "key_count": when(
                    col("verdict") == ACCEPTED, last - first + 1
                ).otherwise(0),
                "prefix_differs": (
                    (prefix != "") & (end_prefix != "") & (prefix != end_prefix)
                ).eqNullSafe(True),
            }
        )
        .drop("end_prefix")
    )


def find_rejected_requests(key_ranges: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with their verdict."""
    return (
        validate_requests(key_ranges)
        .filter(col("verdict") != ACCEPTED)
        .select(*key_ranges.columns, "verdict")
    )


def requested_keys(key_ranges: DataFrame) -> DataFrame:
    """Return one row per run and roll number: ``run_id``, 0-based ``idx``, the key, ``threads`` and ``started_at``.

    A typo can make one range larger than all others combined, so to avoid skew, ranges are split into
    blocks and repartitioned before being exploded. Spark estimates the output size from the input ranges
    and would broadcast the keys however many there are, so the result has a sort-merge join hint.
    """
    idx = col("idx")
    last_idx = col("key_count") - 1
    max_length, *smaller_lengths = BLOCK_LENGTHS

    def split_blocks(blocks: DataFrame, length: int, step: int) -> DataFrame:
        block_end = least(idx + (length - 1), last_idx)
        return blocks.withColumn(
            "idx", explode(sequence(idx, block_end, lit(step).cast("long")))
        )

    block_starts = when(
        last_idx >= 0, sequence(lit(0).cast("long"), last_idx, lit(max_length))
    )
    blocks = validate_requests(key_ranges).withColumn("idx", explode(block_starts))
    for length, step in zip(BLOCK_LENGTHS, smaller_lengths):
        blocks = split_blocks(blocks, length, step)
    blocks = blocks.repartition(task_count(key_ranges.sparkSession), "run_id", "idx")
    roll_no = concat("prefix", zero_pad(col("first_number") + idx, col("width")))
    keys = split_blocks(blocks, BLOCK_LENGTHS[-1], 1)
    return keys.select(
        "run_id", "idx", *COHORT, roll_no.alias("roll_no"), "threads", "started_at"
    ).hint("merge")


def with_result_form(key_ranges: DataFrame, programs: DataFrame) -> DataFrame:
    """Add the ``endpoint`` and ``label`` of each run's program, using the default program if it is not ``known``."""
    default = programs.filter(col("program") == DEFAULT_PROGRAM).first()
    return (
        key_ranges.withColumn("program", requested_program())
        .join(programs, "program", "left")
        .withColumn("known", col("endpoint").isNotNull())
        .withColumns(
            {
                name: coalesce(name, lit(default and default[name]))
                for name in ("endpoint", "label")
            }
        )
    )


def merge_requested_ranges(key_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent requested ranges per cohort and prefix."""
    group_keys = [*COHORT, "prefix"]
    ranges = (
        validate_requests(key_ranges)
        .groupBy(*group_keys, "first_number", "last_number")
        .agg(
            count_if(col("key_count") > 0).alias("runs"),
            F.sum("key_count").alias("requested_keys"),
        )
        .filter(col("runs") > 0)
    )
    return (
        with_block_start(ranges, group_keys, "first_number", "last_number", max_gap=1)
        .groupBy(*group_keys, col("block_start").alias("first_number"))
        .agg(
            F.max("last_number").alias("last_number"),
            F.sum("runs").alias("runs"),
            (F.max("last_number") - F.min("block_start") + 1).alias("distinct_keys"),
            F.sum("requested_keys").alias("requested_keys"),
        )
    )
