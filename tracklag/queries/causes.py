"""Core analysis queries: how weather and festivals correlate with delays."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics import festivals, weather
from tracklag.dataset import Dataset
from tracklag.operators.history import RUN_KEY
from tracklag.workspace import Workspace


def delays_with_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Join delays to same-day weather at the train's origin, then store and return the result."""
    dataset = Dataset(spark, folder)
    joined = weather.build_study_table(dataset.delays(by=RUN_KEY), dataset.weather())
    return Workspace.at(spark, output).store("delays_with_weather", joined)


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare wet- and dry-day delays per train category, and correlate them with precipitation."""
    dataset = Dataset(spark, folder)
    precipitation = dataset.weather("precipitation_sum")
    return weather.compare_wet_dry_by_category(
        dataset.delays(with_station=False), precipitation, dataset.trains()
    )


def stop_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare wet- and dry-day delays per station, using the weather at that station."""
    dataset = Dataset(spark, folder)
    archive = dataset.table("weather_archive")
    return weather.compare_wet_dry_by_station(
        dataset.delays(), dataset.stations(), archive
    )


def origin_weather_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far along the route origin weather remains a proxy for the weather at a stop."""
    dataset = Dataset(spark, folder)
    precipitation = dataset.weather("precipitation_sum")
    archive = dataset.table("weather_archive")
    return weather.compare_origin_and_stop_precipitation(
        dataset.delays(by=RUN_KEY), precipitation, dataset.stations(), archive
    )


def weather_code_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate final delays by weather code, relative to each train's baseline."""
    dataset = Dataset(spark, folder)
    return weather.aggregate_lateness_by_weather_code(
        dataset.runs(), dataset.weather("weathercode")
    )


def weather_lag_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate weather measures with delay at lags of zero to seven days."""
    dataset = Dataset(spark, folder)
    return weather.compute_lagged_correlations(dataset.runs(), dataset.weather())


def monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the weather at each train's origin by month."""
    return weather.aggregate_weather_by_month(Dataset(spark, folder).weather())


def wet_spell_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Find spells of consecutive wet days at each train's origin, with delays during and just after."""
    dataset = Dataset(spark, folder)
    return weather.find_wet_spells(dataset.runs(), dataset.weather("precipitation_sum"))


def delay_recovery_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many stops a late train takes to recover, on wet and dry days."""
    dataset = Dataset(spark, folder)
    precipitation = dataset.weather("precipitation_sum")
    return weather.estimate_recovery_curves(
        dataset.delays(with_station=False), precipitation
    )


def festival_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each train's mean delay during and outside festivals."""
    dataset = Dataset(spark, folder)
    return festivals.compare_festival_delays(
        dataset.delays(with_station=False), dataset.table("festivals")
    )


def festival_day_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delays by day offset, from a week before to a week after each festival starts."""
    dataset = Dataset(spark, folder)
    return festivals.aggregate_lateness_by_festival_offset(
        dataset.runs(), dataset.table("festivals")
    )


def festival_weather_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of final delays by train category, festival and rain, with all subtotals."""
    dataset = Dataset(spark, folder)
    precipitation = dataset.weather("precipitation_sum")
    return festivals.build_lateness_cube(
        dataset.runs(), precipitation, dataset.table("festivals"), dataset.trains()
    )
