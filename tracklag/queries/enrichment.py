"""Queries that enrich trains with origin station coordinates and weather."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics.quality import compare_weather_tables
from tracklag.dataset import Dataset
from tracklag.operators import stations, weather
from tracklag.operators.csv_tree import (
    parse_csv_tables,
    get_origin_stations,
    get_series_date_ranges,
    combine_summaries,
)
from tracklag.operators.pages import extract_station_names
from tracklag.operators.responses import (
    deduplicate_responses,
    filter_successful_responses,
)
from tracklag.plans.layers import Layers
from tracklag.plans.weather import post_weather_requests, requests_for
from tracklag.session import materialize
from tracklag.workspace import Workspace


def scan_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per feature in the GeoJSON station files, in source order."""
    return stations.parse_station_features(
        Dataset(spark, folder).table("station_files")
    )


def first_station_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station lookup table, deduplicated by station code."""
    return Dataset(spark, folder).stations()


def station_names(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the station name and state for each train's stops, flagging unknown codes."""
    dataset = Dataset(spark, folder)
    return stations.resolve_stop_names(
        dataset.table("delay_history"), dataset.stations()
    )


def page_station_names(spark: SparkSession, folder: str) -> DataFrame:
    """Compare station names from pages with the lookup table to find gaps and mismatches."""
    dataset = Dataset(spark, folder)
    page_names_df = extract_station_names(dataset.table("history_pages"))
    return stations.compare_names(page_names_df, dataset.stations())


def station_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station codes in each parsed summary file, with their route positions."""
    stops_df = combine_summaries(
        parse_csv_tables(Dataset(spark, folder).table("csv_files"))
    )
    return stops_df.select(
        "file_path", stops_df["row_pos"].alias("station_pos"), "train_no", "station"
    )


def nearest_weather_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest weather archive grid point within 50 km of each station."""
    dataset = Dataset(spark, folder)
    return stations.find_nearest_points(
        dataset.stations(), dataset.table("weather_archive")
    )


def origin_coords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parsed train's origin station and its coordinates."""
    dataset = Dataset(spark, folder)
    origins_df = get_origin_stations(parse_csv_tables(dataset.table("csv_files")))
    return weather.with_origin_coordinates(origins_df, dataset.stations())


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last date of each parsed series, by row order and chronologically."""
    return get_series_date_ranges(
        parse_csv_tables(Dataset(spark, folder).table("csv_files"))
    )


def weather_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build one weather request per parsed train, store valid ones and quarantine the rest."""
    return post_weather_requests(
        Layers(Dataset(spark, folder), Workspace.at(spark, output))
    )


def _read_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    responses_df = Dataset(spark, folder).table("weather_responses")
    return weather.decode_responses(deduplicate_responses(responses_df))


def scan_weather_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range of each stored weather response, or the reason it has none."""
    return weather.get_response_date_ranges(_read_weather_responses(spark, folder))


def flatten_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten successful weather responses to one row per response and day."""
    responses_df = deduplicate_responses(
        filter_successful_responses(Dataset(spark, folder).table("weather_responses"))
    )
    return weather.explode_response_days(weather.decode_responses(responses_df)).drop(
        "fetched_at"
    )


def weather_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return unusable weather responses with their rejection reasons."""
    responses_df = materialize(_read_weather_responses(spark, folder).drop("daily"))
    Workspace.at(spark, output).quarantine(
        "weather", weather.get_response_rejects(responses_df)
    )
    return weather.get_unusable_responses(responses_df)


def weather_range_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each weather request in the gridded archive instead of calling the weather API."""
    dataset = Dataset(spark, folder)
    requests_df = requests_for(dataset.table("csv_files"), dataset.stations())
    return weather.lookup_archive_weather(requests_df, dataset.table("weather_archive"))


def weather_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weather API responses with the archive to check if they are interchangeable."""
    api_weather_df = weather.deduplicate_response_days(
        _read_weather_responses(spark, folder)
    )
    return compare_weather_tables(api_weather_df, weather_range_join(spark, folder))
