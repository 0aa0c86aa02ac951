"""Approximate aggregations using mergeable sketches built independently by each task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tracklag.functions.measures import is_late, month_start
from tracklag.operators.history import RUN_KEY, filter_reported_delays
from tracklag.operators.stations import UNKNOWN_REGION, with_station

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_delay_percentiles(delays: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate delay percentiles per station, with a relative rank error of 1/`accuracy`.

    The row with a null `station` covers the whole network.
    """
    estimates = percentile_approx("delay_min", list(QUANTILES.values()), accuracy)
    percentile_cols = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_reported_delays(delays)
        .rollup("station")
        .agg(count("*").alias("n_calls"), estimates.alias("estimates"))
        .select("station", "n_calls", *percentile_cols)
    )


def build_late_run_sketches(
    delay_history: DataFrame, stations: DataFrame, lg_k: int = 13
) -> DataFrame:
    """Build a HyperLogLog `sketch` of the runs ever reported late in each state and month.

    With the default `lg_k`, a sketch uses at most 8 KB and has a standard error of about 1.2%.
    Rows are aggregated map-side, so only sketches are shuffled and joined.
    """
    station_sketches = (
        delay_history.filter(is_late("delay_min"))
        .groupBy("station", month_start("run_date"))
        .agg(hll_sketch_agg(xxhash64(*RUN_KEY), lg_k).alias("sketch"))
    )
    return (
        with_station(station_sketches, stations, ["state"], spread_by=["month_start"])
        .fillna(UNKNOWN_REGION, ["state"])
        .groupBy("state", "month_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_late_runs(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct `late_runs` per state and month, with all subtotals."""
    late_runs = hll_sketch_estimate(hll_union_agg("sketch")).alias("late_runs")
    return sketches.cube("state", "month_start").agg(late_runs)
