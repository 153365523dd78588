"""Shared fixtures for the Spark session, the sample tables and the hand-written edge-case dataset."""

import os

import pytest

from scoreloom.session import build_session
from scoreloom.sinks.output import Output
from tests import awkward

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny plans once each, so the optimising JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}
OUTPUT_ROWS_METRIC = "number of output rows"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-data code paths: disable partition coalescing and broadcasts, and lower the hot key threshold."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("scoreloom.operators.joins.MAX_SUMMARY_BYTES", 0)
    monkeypatch.setattr("scoreloom.operators.joins.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("scoreloom.operators.joins.HOT_KEY_ROWS", 2)
    monkeypatch.setattr("scoreloom.operators.joins.HOT_KEY_SAMPLE", 1.0)


@pytest.fixture
def executed_plans(spark):
    """Return a function that gets the physical plans the test has run so far, including those upstream of checkpoints."""
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    def get_plans():
        executions = map(
            store.execution, range(baseline_id + 1, get_latest_execution_id() + 1)
        )
        return "\n".join(
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        )

    baseline_id = get_latest_execution_id()
    return get_plans


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the rows scanned from files under a directory."""
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    def count_scanned_rows(directory, action):
        baseline_id, total = get_latest_execution_id(), 0
        action()
        for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
            values = store.executionMetrics(execution_id).mkString("\n").split("\n")
            scans = [
                node
                for node in to_list(store.planGraph(execution_id).allNodes())
                if node.name().startswith("Scan")
            ]
            metrics = [
                metric
                for node in scans
                if str(directory) in node.desc()
                for metric in to_list(node.metrics())
            ]
            prefixes = tuple(
                f"{metric.accumulatorId()} -> "
                for metric in metrics
                if metric.name() == OUTPUT_ROWS_METRIC
            )
            total += sum(
                int(value.split()[-1].replace(",", ""))
                for value in values
                if value.startswith(prefixes)
            )
        return total

    return count_scanned_rows


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over the sample tables (default settings) and the edge-case dataset (large-data code paths)."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))
