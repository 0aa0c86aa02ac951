"""Tests for how often jobs shuffle and materialize the delay history."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparison import plan_of
from tracklag.analytics.quality import check_study_readiness
from tracklag.cli import available_queries
from tracklag.dataset import Dataset
from tracklag.operators import graph, history
from tracklag.schemas import INPUT_SCHEMAS
from tracklag.sources.tables import KeyedTable
from tracklag.streaming.delays import get_stop_upserts

QUERIES = available_queries()
BY_TRAIN = ["train_no"]
BY_RUN = ["train_no", "run_date"]


def get_shuffle_keys(*dfs: DataFrame) -> list[list[str]]:
    """Return the partition keys of every hash shuffle in the DataFrames' plans."""
    matches = re.findall(
        r"- Exchange hashpartitioning\((.*)", "".join(map(plan_of, dfs))
    )
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def get_stop_level_shuffles(*dfs: DataFrame) -> list[list[str]]:
    """Return the keys of the shuffles that split a run's stops across partitions."""
    return [
        keys for keys in get_shuffle_keys(*dfs) if {*BY_RUN, "station_pos"} <= set(keys)
    ]


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast off, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame written as Parquet during the test."""
    dfs, original_write = [], DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs


def test_hot_key_is_reduced_before_repartitioning(cluster, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    df = cluster.range(103).selectExpr("if(id < 100, 'crowded', 'plain') train_no")
    result = history.repartition_by_key(df, lambda hot_key_df: hot_key_df.distinct())
    assert (
        sorted(row.train_no for row in result.collect()) == ["crowded"] + ["plain"] * 3
    )
    assert history.repartition_by_key(df, None) is df


def test_station_visits_are_packed_by_month_before_shuffle(cluster, awkward, written):
    result = QUERIES["delay_cause_attribution"](cluster, awkward)
    date_shuffles = [
        keys for keys in get_shuffle_keys(result, *written) if "run_date" in keys
    ]
    assert not any({"train_no", "station", "lat"} & set(keys) for keys in date_shuffles)
    assert ["station", "month"] in get_shuffle_keys(*written)


def test_page_delays_are_upserted_with_one_shuffle(cluster, awkward, written):
    result = QUERIES["upsert_page_delays"](cluster, awkward)
    assert get_shuffle_keys(*written) == [BY_TRAIN, BY_TRAIN]
    assert not get_shuffle_keys(result)


def test_micro_batch_upsert_avoids_stop_level_shuffle(cluster, awkward, tmp_path):
    loads = Dataset(cluster, awkward).table("delay_history")
    keys = history.STOP_KEY_BY_DATE
    stops = KeyedTable(cluster, str(tmp_path), INPUT_SCHEMAS["delay_history"], keys)
    stops.upsert(history.current_delays(loads))
    upserts = get_stop_upserts(loads, stops)
    assert not get_stop_level_shuffles(upserts)
    assert upserts.isEmpty()


def test_shortest_paths_broadcasts_only_source_nodes(spark, written):
    edges = spark.range(3).selectExpr("id src", "id + 1 dst", "1.0 weight")
    result = graph.shortest_paths(edges, spark.range(1).toDF("node"))
    assert {row.node: row.cost for row in result.collect()} == {0: 0, 1: 1, 2: 2, 3: 3}
    joins = re.findall(r"BroadcastHashJoin.*", "".join(map(plan_of, written)))
    assert all("LeftAnti" in join for join in joins)


def test_disruption_episodes_resolve_stops_with_one_shuffle(cluster, awkward, written):
    QUERIES["disruption_episodes"](cluster, awkward)
    assert get_shuffle_keys(written[0]) == [BY_TRAIN]
    assert "Aggregate" not in plan_of(written[1]).split("Exchange")[-1]


def test_forecast_features_are_neither_materialized_nor_shuffled(
    cluster, awkward, written
):
    QUERIES["station_delay_forecast"](cluster, awkward)
    assert not any({"inputs", "surprise"} & set(df.columns) for df in written)
    assert ["run_date", "_salt"] not in get_shuffle_keys(*written)


def test_conflicts_are_counted_without_stop_level_shuffle(cluster):
    delays = cluster.range(6).selectExpr(
        "string(id div 6) train_no",
        "date_from_unix_date(int(id div 6)) run_date",
        "int(id % 3) station_pos",
        "'A' station",
        "double(id div 5) delay_min",
    )
    weather = delays.selectExpr("train_no", "run_date obs_date")
    audit = check_study_readiness(delays, delays, weather, delays.select("train_no"))
    assert not get_stop_level_shuffles(audit)
    assert [row.n_conflicts for row in audit.collect()] == [1]


def test_arrival_features_are_derived_from_materialized_totals(
    cluster, awkward, written
):
    QUERIES["arrival_delay_prediction"](cluster, awkward)
    assert not any("inputs" in df.columns for df in written)
    assert not get_stop_level_shuffles(*written)


def test_train_series_and_links_share_one_shuffle(cluster, awkward, written):
    QUERIES["train_pair_correlation"](cluster, awkward)
    assert get_shuffle_keys(written[0]) == [BY_TRAIN]


def test_inbound_runs_are_not_exploded_per_turnaround_day(cluster, awkward, written):
    result = QUERIES["turnaround_delays"](cluster, awkward)
    assert get_shuffle_keys(*written) == [BY_TRAIN]
    assert get_shuffle_keys(result).count(["period", "origin", "destination"]) == 2


def test_origin_weather_join_reuses_run_partitioning(cluster, awkward):
    result = QUERIES["origin_weather_drift"](cluster, awkward)
    assert [
        keys for keys in get_shuffle_keys(result) if keys[:2] in (BY_RUN, BY_TRAIN)
    ] == [BY_RUN]


def test_outlier_detection_does_not_sort_history_before_shuffle(
    cluster, awkward, written
):
    QUERIES["delay_outliers"](cluster, awkward)
    assert get_shuffle_keys(written[0]) == [BY_TRAIN]
    assert "Sort" not in plan_of(written[0]).split("Exchange")[-1]


def test_study_table_shuffles_each_history_once(cluster, awkward, written):
    QUERIES["delays_with_weather"](cluster, awkward)
    assert get_shuffle_keys(*written) == [BY_RUN, ["train_no", "obs_date"]]


def test_delay_revisions_use_one_shuffle(cluster, awkward):
    assert get_shuffle_keys(QUERIES["delay_revisions"](cluster, awkward)) == [BY_TRAIN]


def test_missing_delays_are_interpolated_after_one_shuffle(cluster, awkward):
    assert get_shuffle_keys(
        QUERIES["interpolate_missing_delays"](cluster, awkward)
    ) == [BY_TRAIN]
