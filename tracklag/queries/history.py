"""Compaction, incremental updates and data quality checks for delay and weather history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tracklag.analytics import quality
from tracklag.dataset import Dataset
from tracklag.operators.catalog import get_declared_frequencies
from tracklag.operators.history import (
    current_delays,
    get_latest_origins,
    find_revised_delays,
    build_route_history,
)
from tracklag.operators.weather import (
    lookup_archive_weather,
    build_daily_requests,
    with_origin_coordinates,
)
from tracklag.plans import upkeep
from tracklag.plans.exchange import export_series
from tracklag.workspace import Workspace


def compact_delay_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store and return the latest record per run and stop, with its source row count."""
    history_df = Dataset(spark, folder).delay_loads()
    compacted_df = current_delays(history_df, count("*").alias("n_source_rows")).drop(
        "row_pos"
    )
    return Workspace.at(spark, output).store("compacted_delays", compacted_df)


def upsert_page_delays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert page delays into the delay table, seeding it from the delay history if missing."""
    dataset = Dataset(spark, folder)
    table = upkeep.delay_table(Workspace.at(spark, output))
    if not table.exists():
        table.upsert(dataset.delays())
    return upkeep.merge_page_delays(table, dataset.table("history_pages")).rows


def append_missing_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append new trains and dates to the weather table, seeding it from history if missing."""
    dataset = Dataset(spark, folder)
    table = upkeep.weather_table(Workspace.at(spark, output))
    if not table.exists():
        table.append(dataset.weather())
    return upkeep.append_new_weather(table, dataset.table("weather_responses")).rows


def export_wide_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one CSV file per train, with a column per stop, and return the exported lines."""
    return export_series(Dataset(spark, folder).delays(), Workspace.at(spark, output))


def delay_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return delay values that later loads filled in, removed or updated."""
    return find_revised_delays(Dataset(spark, folder).delay_loads())


def route_versions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store and return each train's route versions with their effective date ranges."""
    routes_df = build_route_history(Dataset(spark, folder).delays())
    return Workspace.at(spark, output).store("route_versions", routes_df)


def weather_backfill_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges that need a weather backfill for each train."""
    dataset = Dataset(spark, folder)
    return quality.find_weather_gaps(
        dataset.table("delay_history"), dataset.table("train_weather")
    )


def backfill_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return archive records that fill gaps in each train's weather without an API request."""
    dataset = Dataset(spark, folder)
    origins_df = with_origin_coordinates(
        get_latest_origins(dataset.table("delay_history")), dataset.stations()
    )
    requests_df = build_daily_requests(
        origins_df, weather_backfill_ranges(spark, folder)
    )
    return lookup_archive_weather(requests_df, dataset.table("weather_archive"))


def weather_quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return daily weather records with missing or invalid values."""
    violations_df = quality.find_weather_violations(Dataset(spark, folder).weather())
    return Workspace.at(spark, output).store("quarantined_weather", violations_df)


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness and freshness of each train's delay history."""
    dataset = Dataset(spark, folder)
    return quality.compute_train_coverage(dataset.delays(), dataset.trains())


def running_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each train's weekly schedule and missed or extra runs, and compare with the catalog."""
    dataset = Dataset(spark, folder)
    return quality.infer_weekly_patterns(
        dataset.runs(), get_declared_frequencies(dataset.catalogs())
    )


def interpolate_missing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate missing delays from the previous and next reported stops of the same run."""
    return quality.interpolated_delays(Dataset(spark, folder).delays())
