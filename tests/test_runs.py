"""Edge case tests for key ranges and debug logs."""

import pytest
from pyspark.sql.functions import count, count_distinct, max_by, spark_partition_id
from scoreloom.runs.debug_log import compute_worker_throughput
from scoreloom.runs.ranges import validate_requests, requested_keys
from scoreloom.runs.sql import WORKER_THROUGHPUT
from scoreloom.sources.tables import Tables
from tests.compare import get_query_plan, collect_sorted_tuples
from tests.rows import make_dataframe, make_request_row, write_tables


@pytest.mark.parametrize(
    ("start", "end", "verdict", "keys"),
    [
        ("A998", "A1002", "OK", ["A998", "A999", "A1000", "A1001", "A1002"]),
        (" AB08", "xy10\t", "OK", ["AB08", "AB09", "AB10"]),
        ("0007", "0009", "OK", ["7", "8", "9"]),
        ("A5", "A4", "EMPTY", []),
        ("A5", "7", "BAD_KEYS", []),
        ("A-5", "A-7", "BAD_KEYS", []),
        ("A5", "A" + "0" * 18 + "7", "BAD_KEYS", []),
    ],
)
def test_range_expansion(spark, start, end, verdict, keys):
    ranges_df = make_dataframe(spark, "key_ranges", [make_request_row(1, start, end)])
    assert collect_sorted_tuples(
        validate_requests(ranges_df), "verdict", "key_count"
    ) == [(verdict, len(keys))]
    assert collect_sorted_tuples(requested_keys(ranges_df), "idx", "roll_no") == list(
        enumerate(keys)
    )


def test_large_range_is_fully_expanded_across_partitions(spark):
    keys_df = requested_keys(
        make_dataframe(spark, "key_ranges", [make_request_row(1, "K1", "K3000000")])
    )
    assert tuple(
        keys_df.agg(count("*"), count_distinct("idx"), max_by("roll_no", "idx")).first()
    ) == (3e6, 3e6, "K3000000")
    partition_sizes = collect_sorted_tuples(
        keys_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert partition_sizes[-1][0] < 600_000


def test_expanded_ranges_are_never_broadcast(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(tmp_path, key_ranges=[make_request_row(1, "R1", "R90000000")]),
    )
    attempts_df = spark.range(10**9).selectExpr(
        "id AS run_id", "concat('R', id) AS roll_no"
    )
    matched_df = attempts_df.join(
        requested_keys(tables.read("key_ranges")), ["run_id", "roll_no"], "left_semi"
    )
    assert "Broadcast" not in get_query_plan(matched_df)
