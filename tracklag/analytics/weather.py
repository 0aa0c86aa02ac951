"""Analytics on the impact of weather on train delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    mode,
    posexplode,
    product,
    sequence,
    when,
    zeroifnull,
)

from tracklag.functions.measures import (
    count_calls_where,
    correlation,
    delay_totals,
    is_late,
    is_wet,
    lateness_aggregates,
    mean_delay_where,
    mean_where,
    month_start,
    fraction_where,
)
from tracklag.operators.history import (
    RUN_KEY,
    WEATHER_KEY,
    filter_reported_delays,
    with_weather,
)
from tracklag.operators.ordering import date_island_id
from tracklag.operators.weather import with_local_weather
from tracklag.schemas import CONTINUOUS_MEASURES, MEASURES
from tracklag.session import create_small_dataframe


def with_category(runs: DataFrame, trains: DataFrame) -> DataFrame:
    """Add the train's `category` (null if unlisted) to a DataFrame with one row per run."""
    return runs.join(trains.select("train_no", "category"), "train_no", "left")


def build_study_table(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join delays to that day's weather at the train's origin and add a `has_weather` flag."""
    joined = with_weather(delays, weather.withColumn("has_weather", lit(True)))
    return joined.select(*delays.columns, "has_weather", *MEASURES).fillna(
        {"has_weather": False}
    )


def compare_wet_dry_by_category(
    delays: DataFrame, weather: DataFrame, trains: DataFrame
) -> DataFrame:
    """Compare delays on wet and dry days per train category and correlate them with precipitation.

    All calls of a run share the same weather, so they are collected into one row for both joins.
    They are exploded only for the final aggregation, whose centred moments are numerically stable
    for nearly constant values.
    """
    runs = (
        filter_reported_delays(delays)
        .groupBy(RUN_KEY)
        .agg(collect_list("delay_min").alias("delays"))
    )
    runs_with_weather = with_weather(
        runs, weather.dropna(subset="precipitation_sum"), "inner"
    )
    return (
        with_category(runs_with_weather, trains)
        .select("category", "precipitation_sum", explode("delays").alias("delay_min"))
        .groupBy("category")
        .agg(
            count_if(is_wet()).alias("n_wet"),
            count_if(~is_wet()).alias("n_dry"),
            mean_where(is_wet(), "delay_min").alias("wet_mean"),
            mean_where(~is_wet(), "delay_min").alias("dry_mean"),
            correlation("delay_min", "precipitation_sum").alias("correlation"),
        )
    )


def compare_wet_dry_by_station(
    delays: DataFrame, stations: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compare call counts and mean delay on wet and dry days, using each station's local weather.

    Calls are pre-aggregated by station and day, so busy stations do not skew the joins.
    """
    station_days = (
        filter_reported_delays(delays)
        .groupBy("station", "run_date")
        .agg(*delay_totals())
    )
    return (
        with_local_weather(station_days, stations, archive, ["precipitation_sum"])
        .groupBy("station")
        .agg(
            count_calls_where(is_wet()).alias("n_wet"),
            count_calls_where(~is_wet()).alias("n_dry"),
            count_calls_where(is_wet().isNull()).alias("n_unknown"),
            mean_delay_where(is_wet()).alias("wet_mean"),
            mean_delay_where(~is_wet()).alias("dry_mean"),
        )
    )


def compare_origin_and_stop_precipitation(
    delays: DataFrame, weather: DataFrame, stations: DataFrame, archive: DataFrame
) -> DataFrame:
    """Compare precipitation at the origin and at each stop, grouped by position on the route.

    `n_calls` counts the calls where both values are known, `mismatch_share` is the fraction where
    one is wet and the other dry, and `mean_gap_mm` is their mean absolute difference.
    """
    origin_weather = weather.withColumnRenamed("precipitation_sum", "at_origin")
    calls = with_weather(delays, origin_weather, "inner")
    joined = with_local_weather(calls, stations, archive, ["precipitation_sum"])
    return (
        joined.dropna(subset=["at_origin", "precipitation_sum"])
        .groupBy("station_pos")
        .agg(
            count("*").alias("n_calls"),
            fraction_where(is_wet() != (col("at_origin") > 0)).alias("mismatch_share"),
            avg(F.abs(col("precipitation_sum") - col("at_origin"))).alias(
                "mean_gap_mm"
            ),
        )
    )


def aggregate_lateness_by_weather_code(
    runs: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate final delays by weather code, with the same trains' `usual_delay` as a baseline."""
    with_baseline = runs.withColumn(
        "norm", avg("final_delay").over(Window.partitionBy("train_no"))
    )
    usual_delay = avg("norm").alias("usual_delay")
    return (
        with_weather(with_baseline, weather)
        .groupBy("weathercode")
        .agg(*lateness_aggregates(), usual_delay)
    )


def compute_lagged_correlations(
    runs: DataFrame, weather: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Correlate final delay with each continuous measure, 0 to `max_lag` days before the run."""
    lags = list(range(max_lag + 1))
    readings = posexplode(array(*CONTINUOUS_MEASURES)).alias("measure_pos", "reading")
    correlations = (
        runs.withColumn("lag_days", explode(lit(lags)))
        .withColumn("obs_date", date_sub("run_date", "lag_days"))
        .join(weather, WEATHER_KEY)
        .select("lag_days", "final_delay", readings)
        .dropna(subset="reading")
        .groupBy("measure_pos", "lag_days")
        .agg(
            count("*").alias("n"),
            correlation("final_delay", "reading").alias("correlation"),
        )
    )
    measure_lag_grid = create_small_dataframe(
        runs.sparkSession,
        [(*measure, lag) for measure in enumerate(CONTINUOUS_MEASURES) for lag in lags],
        "measure_pos int, measure string, lag_days int",
    )
    return measure_lag_grid.join(
        correlations, ["measure_pos", "lag_days"], "left"
    ).select("measure", "lag_days", zeroifnull("n").alias("n_runs"), "correlation")


def aggregate_weather_by_month(weather: DataFrame) -> DataFrame:
    """Aggregate wet days, precipitation, temperatures, gusts and modal code by train and month."""
    return weather.groupBy("train_no", month_start("obs_date")).agg(
        count("*").alias("n_days"),
        count_if(is_wet()).alias("wet_days"),
        F.sum("precipitation_sum").alias("total_precipitation"),
        avg("temp_mean").alias("mean_temp"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        F.max("wind_gust").alias("max_gust"),
        mode("weathercode", deterministic=True).alias("common_code"),
    )


def find_wet_spells(
    runs: DataFrame, weather: DataFrame, min_days: int = 3, days_after: int = 3
) -> DataFrame:
    """Find spells of consecutive wet days per train, with the mean final delay during and after."""
    spell_cols = ["train_no", "start_date", "end_date", "total_precipitation"]
    spells = (
        weather.filter(is_wet())
        .withColumn("stretch", date_island_id("train_no", "obs_date"))
        .groupBy("train_no", "stretch")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            F.sum("precipitation_sum").alias("total_precipitation"),
        )
        .filter(date_diff("end_date", "start_date") + 1 >= min_days)
    )
    days = explode(sequence("start_date", date_add("end_date", days_after)))
    is_during_spell = col("run_date") <= col("end_date")
    return (
        spells.select(*spell_cols, days.alias("run_date"))
        .join(runs, RUN_KEY, "left")
        .groupBy(spell_cols)
        .agg(
            count(when(is_during_spell, col("final_delay"))).alias("n_runs"),
            mean_where(is_during_spell, "final_delay").alias("mean_during"),
            mean_where(~is_during_spell, "final_delay").alias("mean_after"),
        )
    )


def estimate_recovery_curves(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of being `still_late` after `n_stops` by weather kind.

    A spell is a sequence of consecutive late reports within a run. It recovers at the next report,
    or is right-censored at its last report if none follows.
    """
    run_window = Window.partitionBy(RUN_KEY).orderBy("station_pos")
    is_late_call = is_late("delay_min")
    spells = (
        filter_reported_delays(delays)
        .withColumn("spell", count_if(~is_late_call).over(run_window))
        .withColumn("next_pos", lead("station_pos").over(run_window))
        .filter(is_late_call)
        .groupBy(*RUN_KEY, "spell")
        .agg(
            (F.max(coalesce("next_pos", "station_pos")) - F.min("station_pos")).alias(
                "n_stops"
            ),
            bool_and(col("next_pos").isNotNull()).alias("recovered"),
        )
    )
    weather_kind = when(is_wet(), "wet").when(~is_wet(), "dry").otherwise("unknown")
    weather_window = Window.partitionBy("weather_kind")
    n_at_risk = F.sum(count("*")).over(weather_window.orderBy(desc("n_stops")))
    survival_probability = product(1 - col("n_recovered") / col("n_at_risk"))
    return (
        with_weather(spells, weather)
        .withColumn("weather_kind", weather_kind)
        .groupBy("weather_kind", "n_stops")
        .agg(
            n_at_risk.alias("n_at_risk"),
            count_if("recovered").alias("n_recovered"),
            count_if(~col("recovered")).alias("n_censored"),
        )
        .withColumn(
            "still_late", survival_probability.over(weather_window.orderBy("n_stops"))
        )
    )
