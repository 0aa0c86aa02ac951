"""Punctuality metrics by stop, month, region and track segment.

`delays` holds one current row per stop of a run, and `runs` holds one row per run with its final
delay. See `operators.history`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    month,
    percentile,
    row_number,
    unix_date,
    year,
)

from tracklag.functions.measures import (
    delay_totals,
    is_late,
    month_start,
    fraction_where,
)
from tracklag.operators.history import (
    ROUTE_STOP,
    STOP_KEY,
    build_departures,
    filter_reported_delays,
)
from tracklag.operators.stations import UNKNOWN_REGION, with_station


def aggregate_delays_by_stop(delays: DataFrame) -> DataFrame:
    """Compute the number of reported days and the mean and maximum delay per train and stop."""
    return delays.groupBy(ROUTE_STOP).agg(
        count("delay_min").alias("running_days"),
        avg("delay_min").alias("mean_delay"),
        F.max("delay_min").alias("max_delay"),
    )


def aggregate_punctuality_by_month(runs: DataFrame) -> DataFrame:
    """Compute each train's monthly on-time share, prior-year share and exact p50 and p90 delay."""
    monthly_stats = runs.groupBy("train_no", month_start("run_date")).agg(
        count("*").alias("n_runs"),
        fraction_where(~is_late("final_delay")).alias("on_time_share"),
        percentile("final_delay", [0.5, 0.9]).alias("quantiles"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("train_no").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_stats.withColumns(
        {
            "median_delay": col("quantiles")[0],
            "p90_delay": col("quantiles")[1],
            "prior_year_share": F.max("on_time_share").over(prior_year_window),
        }
    ).drop("quantiles")


def rollup_delays_by_region(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up call, train and station counts and lateness by zone and state, zone, and overall."""
    station_train_totals = (
        filter_reported_delays(delays)
        .groupBy("station", "train_no")
        .agg(*delay_totals(), count_if(is_late("delay_min")).alias("n_late"))
    )
    return (
        with_station(
            station_train_totals, stations, ["zone", "state"], spread_by=["train_no"]
        )
        .fillna(UNKNOWN_REGION, ["zone", "state"])
        .rollup("zone", "state")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            count_distinct("train_no").alias("n_trains"),
            count_distinct("station").alias("n_stations"),
            (F.sum("total_delay") / F.sum("n_calls")).alias("mean_delay"),
            (F.sum("n_late") / F.sum("n_calls")).alias("late_share"),
        )
    )


def compute_segment_delay_changes(delays: DataFrame) -> DataFrame:
    """Aggregate the minutes lost or recovered per directed segment between consecutive stops."""
    passages = build_departures(delays).dropna(subset="gain")
    return passages.groupBy("from_station", "to_station").agg(
        count("*").alias("n_passages"),
        count_distinct("train_no").alias("n_trains"),
        avg("gain").alias("mean_gain"),
        F.max("gain").alias("max_gain"),
        fraction_where(col("gain") < 0).alias("recovery_share"),
    )


def rank_most_delayed_stations(
    delays: DataFrame, top_n: int = 10, min_calls: int = 10
) -> DataFrame:
    """Return each month's `top_n` stations by mean delay, among those with at least `min_calls`.

    Spark applies the rank limit within each task before shuffling by month.
    """
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("mean_delay"), "station"
    )
    return (
        filter_reported_delays(delays)
        .groupBy("station", month_start("run_date"))
        .agg(count("*").alias("n_calls"), avg("delay_min").alias("mean_delay"))
        .filter(col("n_calls") >= min_calls)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("month_start", "place", "station", "n_calls", "mean_delay")
    )


def compute_moving_averages(delays: DataFrame) -> DataFrame:
    """Compute the mean delay over the trailing 7 and 30 calendar days for each stop of each run."""
    stop_window = Window.partitionBy(ROUTE_STOP).orderBy("day")
    window_7d = stop_window.rangeBetween(-6, 0)
    window_30d = stop_window.rangeBetween(-29, 0)
    return delays.withColumn("day", unix_date("run_date")).select(
        *STOP_KEY,
        "station",
        avg("delay_min").over(window_7d).alias("mean_7d"),
        avg("delay_min").over(window_30d).alias("mean_30d"),
        count("delay_min").over(window_30d).alias("n_30d"),
    )


def compute_daily_station_means(delays: DataFrame) -> DataFrame:
    """Compute the `mean_delay` for each station and date with a reported delay."""
    mean_delay = avg("delay_min").alias("mean_delay")
    return filter_reported_delays(delays).groupBy("station", "run_date").agg(mean_delay)
