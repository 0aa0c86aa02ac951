"""Tests for row packing and the shuffle cost of the delay history."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.awkward import DAYS, BASE_TIMESTAMP, write_tables
from tests.comparison import assert_same_rows, plan_of
from tracklag.analytics import network
from tracklag.dataset import Dataset
from tracklag.operators import history, packing
from tracklag.queries.history import delay_revisions, interpolate_missing_delays
from tracklag.session import create_small_dataframe
from tracklag.sources import inputs

ROUTES = [
    (
        str(train),
        day,
        pos,
        f"S{pos}",
        None if pos == 4 else 2.0 * pos,
        row_pos,
        BASE_TIMESTAMP,
    )
    for train in range(4)
    for pos in range(10)
    for row_pos, day in enumerate(DAYS[:5])
]


@pytest.fixture
def cluster(spark):
    """Return a session with adaptive query execution disabled, so plans don't change at runtime."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def routes(spark, tmp_path) -> str:
    return write_tables(tmp_path, delay_history=ROUTES)


@pytest.fixture
def long_file(cluster, routes, monkeypatch) -> str:
    """Write the routes as one file with many row groups and eight times the per-task row limit."""
    path = f"{routes}/delay_history.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=5)
    cluster.conf.set("spark.sql.files.openCostInBytes", "1")
    monkeypatch.setattr(inputs, "ROWS_PER_SCAN", 25, raising=False)
    return routes


def find_last_shuffle(df):
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node


def count_shuffled_rows(df) -> int:
    """Return the number of rows written by the last shuffle. `df` must be collected first."""
    return find_last_shuffle(df).metrics().apply("shuffleRecordsWritten").value()


def test_series_and_links_shuffle_one_row_per_run(cluster, routes):
    monthly = network._aggregate_by_train_month(Dataset(cluster, routes).delays())
    rows = monthly.collect()
    assert {len(row.links) for row in rows} == {9}
    assert [delay for row in rows for delay in row.delays if delay is not None] == [
        18.0
    ] * 20
    assert count_shuffled_rows(monthly) == 20
    aggregates = [
        line for line in plan_of(monthly).splitlines() if "ObjectHashAggregate" in line
    ]
    assert not any("station_pos" in line for line in aggregates)


def test_packing_preserves_nulls_duplicates_and_keys_spanning_batches(cluster):
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    values = [None, 0.5, math.inf]
    rows = [
        (k, n, x)
        for _ in range(2)
        for k in ("a", "", None)
        for x in values
        for n in (1, None)
    ]
    df = create_small_dataframe(cluster, rows, "train_no string, n int, x double")
    repartitioned = packing.repartition_packed(df, 5, history.TRAIN_KEY, ["n"])
    assert_same_rows(repartitioned, rows)
    assert (
        repartitioned.select("train_no", spark_partition_id()).distinct().count() == 3
    )


def test_missing_delays_are_interpolated_from_packed_runs_in_small_tasks(
    cluster, routes, monkeypatch
):
    monkeypatch.setattr(history, "STOPS_PER_TASK", 25, raising=False)
    result = interpolate_missing_delays(cluster, routes)
    assert [row[2:] for row in result.collect()] == [(4, "S4", 3, 5, 8.0)] * 20
    assert count_shuffled_rows(result) == 20
    assert result.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("query", [interpolate_missing_delays, delay_revisions])
def test_history_map_task_count_scales_with_row_count(cluster, long_file, query):
    assert find_last_shuffle(query(cluster, long_file)).numMappers() >= 8


def test_split_history_scan_preserves_rows_and_session(cluster, long_file):
    original_conf = cluster.conf.getAll
    Dataset(cluster, long_file).delay_loads().createTempView("loads")
    assert_same_rows(cluster.table("loads"), ROUTES)
    result = interpolate_missing_delays(cluster, long_file)
    assert [row[2:] for row in result.collect()] == [(4, "S4", 3, 5, 8.0)] * 20
    assert plan_of(result).count("FileScan") == 1
    assert cluster.conf.getAll == original_conf
