"""Parse worker debug logs into events and analyse throughput, errors and lost roll numbers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    instr,
    lead,
    length,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from scoreloom.functions.text import null_if_empty, strip_whitespace

# The line format is "[HH:MM:SS] [source] message". The message prefix determines the event kind.
LINE_PATTERN = (
    r"\A\[(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\] \[(engine|Thread-[0-9]+)\] "
)
MESSAGE_PREFIXES = {
    "START": "Processing roll: ",
    "SUCCESS": "Success: ",
    "ERROR": "Error for ",
    "MERGE_FAILED": "MERGE FAILED for ",
    "FATAL": "FATAL: ",
}
SIGNATURE_LENGTH = 50

SECONDS_PER_DAY = 86_400
# With 32-bit line numbers, this bounds both the lines per block and the blocks per worker.
LINES_PER_BLOCK = 2**16


def log_events(lines: DataFrame) -> DataFrame:
    """Parse lines into ``kind``, ``second_of_day``, ``source``, ``roll_no`` and ``detail``, keeping duplicates."""
    line, message, body, kind = map(col, ["line", "message", "rest", "kind"])
    hours, minutes, seconds = (
        substring(line, position, 2).cast("int") for position in (2, 5, 8)
    )
    kind_expr = when(message.isNull(), "MALFORMED")
    body_expr = when(message.isNull(), None)
    for name, prefix in MESSAGE_PREFIXES.items():
        kind_expr = kind_expr.when(message.startswith(prefix), name)
        body_expr = body_expr.when(
            message.startswith(prefix), substr(message, lit(len(prefix) + 1))
        )
    is_roll_error = kind.isin("ERROR", "MERGE_FAILED")
    colon_pos = instr(body, ": ")
    roll_no = when(kind.isin("START", "SUCCESS"), body).when(
        is_roll_error, substring_index(body, ": ", 1)
    )
    detail = when(kind.isin("FATAL", "OTHER"), body).when(
        is_roll_error & (colon_pos > 0), substr(body, colon_pos + 2)
    )
    return (
        lines.withColumn("source", regexp_extract(line, LINE_PATTERN, 1))
        .withColumn("source", null_if_empty("source"))
        .withColumn(
            "message", substr(line, length("source") + len("[HH:MM:SS] [] ") + 1)
        )
        .withColumns(
            {"kind": kind_expr.otherwise("OTHER"), "rest": body_expr.otherwise(message)}
        )
        .select(
            "run_id",
            "line_no",
            "kind",
            when(
                col("source").isNotNull(), hours * 3600 + minutes * 60 + seconds
            ).alias("second_of_day"),
            "source",
            roll_no.alias("roll_no"),
            detail.alias("detail"),
        )
    )


def _parse_events_of_kinds(lines: DataFrame, *kinds: str) -> DataFrame:
    """Return deduplicated events of the given kinds. A substring filter drops most other lines before parsing."""
    contains_prefix = greatest(
        lit(False), *[col("line").contains(MESSAGE_PREFIXES[kind]) for kind in kinds]
    )
    return (
        log_events(lines.filter(contains_prefix))
        .dropDuplicates(["run_id", "line_no"])
        .filter(col("kind").isin(*kinds))
    )


def _duration_seconds(event: Column, next_event: Column) -> Column:
    """Return the seconds from a START to the next event if that is its SUCCESS, else null. Wraps at midnight."""
    same_student = event["roll_no"] == next_event["roll_no"]
    completed = (
        (event["kind"] == "START") & (next_event["kind"] == "SUCCESS") & same_student
    )
    return when(
        completed,
        pmod(
            next_event["second_of_day"] - event["second_of_day"], lit(SECONDS_PER_DAY)
        ),
    )


def compute_worker_throughput(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Compute each worker's start, success and error counts, and the seconds from start to success.

    The log may be skewed towards a single run. Events are therefore paired within blocks of lines,
    and a second pass over the blocks pairs each block's last event with the next block's first.
    """
    worker_keys = ["run_id", "source"]
    event, line_no = col("event"), col("line_no")
    block_window = Window.partitionBy(*worker_keys, "block").orderBy("line_no")
    kind_by_metric = {"started": "START", "succeeded": "SUCCESS", "errors": "ERROR"}
    block_stats = (
        log_events(lines.filter(col("line").rlike(LINE_PATTERN)))
        .drop("detail")
        .distinct()
        .withColumn("block", floor(line_no / lines_per_block))
        .withColumn("event", struct("kind", "roll_no", "second_of_day"))
        .withColumn("seconds", _duration_seconds(event, lead(event).over(block_window)))
        .groupBy(*worker_keys, "block")
        .agg(
            *[
                count_if(event["kind"] == kind).alias(name)
                for name, kind in kind_by_metric.items()
            ],
            count("seconds").alias("timed"),
            F.sum("seconds").alias("seconds"),
            F.max("seconds").alias("longest"),
            min_by(event, line_no).alias("first"),
            max_by(event, line_no).alias("last"),
        )
    )
    next_block_first_event = lead("first").over(
        Window.partitionBy(*worker_keys).orderBy("block")
    )
    timed_count = F.sum("timed") + count("bridging")
    return (
        block_stats.withColumn(
            "bridging", _duration_seconds(col("last"), next_block_first_event)
        )
        .groupBy(*worker_keys)
        .agg(
            *[F.sum(name).alias(name) for name in kind_by_metric],
            timed_count.alias("timed"),
            try_divide(
                F.sum(zeroifnull("seconds") + zeroifnull("bridging")), timed_count
            ).alias("mean_seconds"),
            F.max(greatest("longest", "bridging")).alias("max_seconds"),
        )
        .filter(col("started") > 0)
    )


def group_errors_by_signature(lines: DataFrame) -> DataFrame:
    """Group errors by signature: the message truncated to 50 characters, as workers do, with numbers replaced by #."""
    truncated_detail = substring(coalesce("detail", lit("")), 1, SIGNATURE_LENGTH)
    first_occurrence = F.min(struct("run_id", "line_no"))
    return (
        _parse_events_of_kinds(lines, "ERROR", "MERGE_FAILED", "FATAL")
        .groupBy(
            "kind",
            strip_whitespace(regexp_replace(truncated_detail, "[0-9]+", "#")).alias(
                "signature"
            ),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("run_id").alias("runs"),
            count_distinct("roll_no").alias("roll_numbers"),
            first_occurrence["run_id"].alias("first_run_id"),
            first_occurrence["line_no"].alias("first_line_no"),
        )
    )


def find_silent_losses(
    lines: DataFrame, records: DataFrame, skips: DataFrame
) -> DataFrame:
    """Return roll numbers that a run started but neither queued nor skipped, with a ``cause`` inferred from its log."""
    group_keys = ["run_id", "roll_no"]

    def line_no_if_kind(kind: str) -> Column:
        return when(col("kind") == kind, col("line_no"))

    # Union records and skips with the events as a separate kind, so a single aggregation is enough.
    accounted = (
        records.select(*group_keys)
        .union(skips.select(*group_keys))
        .withColumn("kind", lit("ACCOUNTED"))
    )
    cause = (
        when(bool_or(col("kind") == "ERROR"), "ERROR")
        .when(bool_or(col("kind") == "SUCCESS"), "LOST_AFTER_SUCCESS")
        .otherwise("DROPPED")
    )
    return (
        log_events(lines)
        .unionByName(accounted, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.min(line_no_if_kind("START")).alias("first_start"),
            cause.alias("cause"),
            min_by("detail", line_no_if_kind("ERROR")).alias("detail"),
            bool_or(col("kind") == "ACCOUNTED").alias("accounted"),
        )
        .filter(col("first_start").isNotNull() & ~col("accounted"))
        .select(*group_keys, col("first_start").alias("line_no"), "cause", "detail")
    )
