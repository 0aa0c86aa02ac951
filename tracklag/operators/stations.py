"""Parse stations from GeoJSON files and match them to weather archive grid points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.functions.geo import cartesian_km, distance_km
from tracklag.functions.json_text import parse_json_document, parse_json_object
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import first_per_key

UNKNOWN_REGION = "(unknown)"

_PROPERTIES_SCHEMA = (
    "code: string, name: string, state: string, zone: string, lat: double, long: double"
)
_FEATURE_SCHEMA = f"properties struct<{_PROPERTIES_SCHEMA}>"
_COLLECTION_SCHEMA = "struct<features: array<string>>"


def _explode_features(station_files: DataFrame) -> DataFrame:
    """Explode `features` and parse each separately; a file with none gets a null `feature_pos`."""
    elements = posexplode_outer(
        parse_json_document(col("body"), _COLLECTION_SCHEMA)["features"]
    )
    exploded = station_files.select("file_id", elements.alias("feature_pos", "element"))
    return with_columns_evaluated_once(
        exploded, feature=parse_json_object(col("element"), _FEATURE_SCHEMA)
    )


def parse_station_features(station_files: DataFrame) -> DataFrame:
    """Return one row per feature in file order. Coordinates come from properties, not geometry."""
    return (
        _explode_features(station_files)
        .dropna(subset="feature_pos")
        .select("file_id", "feature_pos", "feature.properties.*")
        .withColumnRenamed("long", "lon")
    )


def get_station_rejects(station_files: DataFrame) -> DataFrame:
    """Return rejects for files that yield no features and features that are not JSON objects."""
    reason = when(col("feature_pos").isNull(), "no_features").otherwise("bad_feature")
    rejects = _explode_features(station_files).filter(col("feature").isNull())
    return rejects.select("file_id", "feature_pos", reason).toDF(
        "source", "row_pos", "reason"
    )


def build_station_directory(features: DataFrame) -> DataFrame:
    """Deduplicate features by `code`, keeping the first even if a later one is more complete."""
    return first_per_key(
        features.dropna(subset="code"), ["code"], ["file_id", "feature_pos"]
    )


def with_station(
    df: DataFrame,
    stations: DataFrame,
    fields: Sequence[str],
    spread_by: Sequence[str],
    code_column: str = "station",
) -> DataFrame:
    """Left join the station directory's `fields` on `code_column`; unknown codes get nulls."""
    lookup = stations.select(col("code").alias(code_column), *fields)
    return salted_join(df, lookup, [code_column], spread_by, "left").select(
        *df.columns, *fields
    )


def resolve_stop_names(delay_history: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each train's distinct stops across all loads, with a `known` flag, name and state."""
    stops = delay_history.select("train_no", "station_pos", "station").distinct()
    known_stations = stations.withColumn("known", lit(True))
    enriched_stops = with_station(
        stops, known_stations, ["known", "name", "state"], spread_by=["train_no"]
    )
    return enriched_stops.fillna({"known": False})


def compare_names(page_station_names: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each code's most frequent name in the pages with its name in the directory.

    `verdict` is `same`, `differs`, or `only_in_pages` if the directory has no name for the code.
    """
    name_counts = (
        page_station_names.dropna(subset="name")
        .groupBy("code", "name")
        .agg(count("*").alias("n"))
    )
    most_frequent_name = min_by("name", struct(-col("n"), "name"))
    name_stats = name_counts.groupBy("code").agg(
        most_frequent_name.alias("page_name"),
        F.sum("n").alias("n_pages"),
        count("*").alias("n_spellings"),
    )
    directory = stations.select("code", col("name").alias("directory_name"))
    verdict = (
        when(col("directory_name").isNull(), "only_in_pages")
        .when(col("directory_name") == col("page_name"), "same")
        .otherwise("differs")
    )
    return name_stats.join(directory, "code", "left").withColumn("verdict", verdict)


def find_nearest_points(
    stations: DataFrame, archive: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Find the nearest archive point to each station with coordinates; nulls if none is in range.

    Points are bucketed into cubic cells as wide as the search diameter, so each station probes at
    most eight cells. The archive's grid resolution bounds the number of points per cell.
    """
    cell_size_km = 2 * radius_km
    points = archive.select(
        col("lat").alias("point_lat"), col("lon").alias("point_lon")
    )
    point_coords = col("point_lat"), col("point_lon")
    cell_keys = {
        axis: floor(km / cell_size_km)
        for axis, km in cartesian_km(*point_coords).items()
    }

    station_coords = col("lat"), col("lon")
    probes = stations.select("code", "lat", "lon").dropna()
    for axis, km in cartesian_km(*station_coords).items():
        cell_range = sequence(
            floor((km - radius_km) / cell_size_km),
            floor((km + radius_km) / cell_size_km),
        )
        probes = probes.withColumn(axis, explode(cell_range))

    candidates = salted_join(
        probes,
        points.distinct().withColumns(cell_keys),
        list(cell_keys),
        ["code"],
        "left",
    )
    candidate = struct("distance_km", *point_coords)
    return (
        candidates.withColumn(
            "distance_km", distance_km(*station_coords, *point_coords)
        )
        .groupBy("code")
        .agg(F.min(when(col("distance_km") <= radius_km, candidate)).alias("nearest"))
        .select("code", "nearest.point_lat", "nearest.point_lon", "nearest.distance_km")
    )
