"""Tests for the query plan and partitioning properties that jobs need to scale on a cluster."""

from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, spark_partition_id

from tests.comparison import assert_same_rows, plan_of
from tracklag.cli import available_queries
from tracklag.dataset import Dataset
from tracklag.operators import csv_tree, graph
from tracklag.operators.history import STOP_KEY_BY_DATE
from tracklag.operators.joins import partners, salted_join
from tracklag.operators.ordering import running_total, weighted_median
from tracklag.operators.responses import resolve_fetch_outcomes, get_first_success_ids
from tracklag.schemas import INPUT_SCHEMAS
from tracklag.session import checkpoint, materialize, tune_session
from tracklag.sources.tables import KeyedTable
from tracklag.streaming.delays import get_stop_upserts

QUERIES = available_queries()


def largest_partition_share(df: DataFrame) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def cluster(spark):
    """Return a session with AQE and auto-broadcast off, so small data shuffles like large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def skewed(cluster) -> DataFrame:
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return cluster.range(8000).selectExpr("id", "if(id % 2 = 0, 0, id % 50) AS key")


@pytest.mark.parametrize(
    "name",
    [
        "page_delays",
        "summary_counts",
        "extract_payloads",
        "delay_frequency",
        "summary_reconciliation",
    ],
)
def test_pages_are_scanned_once_without_shuffle_or_python_udfs(spark, sample, name):
    plan = plan_of(QUERIES[name](spark, sample))
    assert plan.count("FileScan") == plan.count("regexp_extract_all(html") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_response_selection_prunes_body_column(spark, sample):
    data = Dataset(spark, sample)
    assert "body" not in plan_of(get_first_success_ids(data.table("weather_responses")))
    outcomes = resolve_fetch_outcomes(
        QUERIES["page_requests"](spark, sample), data.table("page_responses")
    )
    aggregates = [
        line for line in plan_of(outcomes).splitlines() if "Aggregate" in line
    ]
    assert {line.count("body") - line.count("length(body") for line in aggregates} == {
        0
    }
    weather_plan = plan_of(QUERIES["flatten_weather"](spark, sample), "formatted")
    assert "GreaterThanOrEqual(http_status,200)" in weather_plan


def test_bloom_filter_drops_unneeded_files_before_shuffle_join(cluster, sample):
    tune_session(cluster)
    cluster.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    files = Dataset(cluster, sample).table("csv_files")
    outputs = materialize(
        csv_tree.plan_parsed_outputs(Dataset(cluster, sample).trains(), files)
    )
    assert "might_contain" in plan_of(
        csv_tree.build_parsed_files(outputs, files.union(files))
    )


def test_micro_batch_resolves_stored_versions_only_for_matching_keys(
    cluster, sample, tmp_path
):
    loads = Dataset(cluster, sample).table("delay_history")
    stops = KeyedTable(
        cluster, str(tmp_path), INPUT_SCHEMAS["delay_history"], STOP_KEY_BY_DATE
    )
    for _ in range(2):
        stops.upsert(loads.dropDuplicates(STOP_KEY_BY_DATE))
    plan = plan_of(
        get_stop_upserts(materialize(loads.filter("run_date = '2024-03-05'")), stops)
    )
    assert plan.index("partial_max") < plan.index("LeftSemi")


def test_csv_path_filter_is_pushed_down_and_files_are_split_once(spark, sample):
    tables = csv_tree.parse_csv_tables(Dataset(spark, sample).table("csv_files"))
    plan = plan_of(csv_tree.unpivot_delays(tables))
    assert "StringStartsWith(file_path,parsed_csv/)" in plan
    assert plan.count("replace(body") == 1
    assert "Exchange" not in plan


def test_histories_are_pruned_and_partially_aggregated_before_shuffle(spark, sample):
    plan = plan_of(Dataset(spark, sample).weather("humidity"))
    assert "partial_max" in plan.split("Exchange")[1]
    assert "rain_sum" not in plan
    assert "station#" not in plan_of(Dataset(spark, sample).runs())


def test_rank_limit_is_applied_before_shuffle(spark, sample):
    plan = plan_of(QUERIES["worst_stations_per_month"](spark, sample))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "festival_day_curve",
        "festival_impact",
        "history_coverage",
        "nearest_weather_point",
        "similar_routes",
        "train_pair_correlation",
        "weather_lag_correlations",
        "weather_range_join",
        "wet_spell_delays",
    ],
)
def test_range_and_pair_joins_are_equi_joins_without_broadcast(cluster, sample, name):
    plan = plan_of(QUERIES[name](cluster, sample))
    assert "Cartesian" not in plan and "Broadcast" not in plan


def test_graph_iterations_use_skew_join_for_hub_nodes(cluster, monkeypatch):
    tune_session(cluster)
    for key, value in {
        "enabled": "true",
        "autoBroadcastJoinThreshold": "-1",
        "advisoryPartitionSizeInBytes": "16k",
        "skewJoin.skewedPartitionThresholdInBytes": "16k",
    }.items():
        cluster.conf.set(f"spark.sql.adaptive.{key}", value)
    steps = []
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: steps.append(df) or checkpoint(df)
    )
    nodes = cluster.range(0, 100_000, numPartitions=4).toDF("node")
    graph.page_rank(
        nodes, nodes.selectExpr("0L src", "node dst", "1 weight"), iterations=2
    )
    assert all("skew=true" in plan_of(step) for step in steps)


def test_running_total_spreads_hot_key_across_partitions(skewed):
    result = running_total(skewed, ["key"], ["id"], col("id"), "total")
    expected_total = F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(result, skewed.withColumn("total", expected_total))
    assert largest_partition_share(result) < 0.25


def test_weighted_median_is_exact(skewed):
    values = skewed.withColumn("value", col("id") * col("id") % 1013 / 4)
    counts = values.groupBy("key", "value").agg(count("*").alias("n"))
    result = weighted_median(counts, ["key"], "value", "median")
    assert_same_rows(result, values.groupBy("key").agg(median("value")))


def test_salted_join_spreads_hot_key_and_preserves_rows(cluster, skewed):
    lookup = cluster.range(30).selectExpr("id AS key", "-id AS label")
    result = salted_join(skewed, lookup, ["key"], ["id"], "left")
    assert_same_rows(result, skewed.join(lookup, "key", "left"))
    assert largest_partition_share(result) < 0.25


def test_tiled_self_join_spreads_hot_key_and_returns_all_pairs(cluster):
    members = cluster.range(130).selectExpr("id", "id < 120 AS key")
    result = partners(members, ["key"], "id", tile_size=20).select("a.id", "b.id")
    assert_same_rows(
        result, [*combinations(range(120), 2), *combinations(range(120, 130), 2)]
    )
    assert largest_partition_share(result) < 0.25
