"""Queries for punctuality metrics and delay anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics import anomalies, punctuality, sketches
from tracklag.dataset import Dataset
from tracklag.workspace import Workspace


def station_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of running days and delay statistics per train and stop."""
    return punctuality.aggregate_delays_by_stop(Dataset(spark, folder).delays())


def monthly_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each train's monthly punctuality and delay percentiles, compared year over year."""
    return punctuality.aggregate_punctuality_by_month(Dataset(spark, folder).runs())


def zone_state_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up delays by railway zone and state, with subtotals."""
    dataset = Dataset(spark, folder)
    return punctuality.rollup_delays_by_region(dataset.delays(), dataset.stations())


def segment_delay_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in delay between consecutive stops."""
    return punctuality.compute_segment_delay_changes(Dataset(spark, folder).delays())


def worst_stations_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten stations with the highest mean delay in each month."""
    return punctuality.rank_most_delayed_stations(Dataset(spark, folder).delays())


def rolling_stop_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 7-day and 30-day moving averages of delay per train and stop."""
    return punctuality.compute_moving_averages(Dataset(spark, folder).delays())


def late_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find each train's streaks of consecutive runs that ended late."""
    return anomalies.find_late_run_streaks(Dataset(spark, folder).runs())


def delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Detect per-station delay outliers, which may indicate incidents or data errors."""
    return anomalies.detect_station_outliers(Dataset(spark, folder).delays())


def delay_level_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date of the largest level shift in each train's delay."""
    return anomalies.detect_level_shifts(Dataset(spark, folder).runs())


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail delay percentiles per station and for the whole network."""
    return sketches.estimate_delay_percentiles(Dataset(spark, folder).delays())


def approx_late_runs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store late-run sketches per state and month, then estimate distinct counts from them."""
    dataset = Dataset(spark, folder)
    sketches_df = sketches.build_late_run_sketches(
        dataset.table("delay_history"), dataset.stations()
    )
    stored_sketches_df = Workspace.at(spark, output).store(
        "late_run_sketches", sketches_df
    )
    return sketches.estimate_distinct_late_runs(stored_sketches_df)
