"""Build daily weather requests and read weather from service responses or the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    exists,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from tracklag.functions.cells import decimal_number, finite_or_null, iso_date
from tracklag.functions.evaluation import let, with_columns_evaluated_once
from tracklag.functions.geo import snap_to_grid
from tracklag.functions.http import is_success
from tracklag.functions.json_text import parse_json_document
from tracklag.operators.history import WEATHER_KEY
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import last_per_key
from tracklag.operators.packing import pack_rows, unpack_rows
from tracklag.operators.responses import ARRIVAL_ORDER
from tracklag.operators.stations import with_station
from tracklag.schemas import (
    CONTINUOUS_MEASURES,
    MEASURE_VARIABLES,
    MEASURES,
    REQUESTED_VARIABLES,
)

DAY_ORDER = (*ARRIVAL_ORDER, "day_pos")

_VARIABLES = tuple(MEASURE_VARIABLES.values())


def with_origin_coordinates(origins: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the `lat` and `lon` of each train's `origin`."""
    return with_station(origins, stations, ["lat", "lon"], ["train_no"], "origin")


def build_daily_requests(origins: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Build one request per train and date range; `status` is `ready`, `no_coords` or `no_dates`."""
    status = (
        when(col("lat").isNull() | col("lon").isNull(), "no_coords")
        .when(col("start_date").isNull(), "no_dates")
        .otherwise("ready")
    )
    return origins.join(date_ranges, "train_no", "left").select(
        "train_no",
        status.alias("status"),
        "lat",
        "lon",
        "start_date",
        "end_date",
        when(status == "ready", lit(list(REQUESTED_VARIABLES))).alias("daily"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's `body` with its `daily` arrays and a reject `reason`, if any.

    Non-numeric readings become null, and `odd_variables` lists the arrays that contained them.
    """
    is_successful = is_success(col("http_status"))
    decoded = with_columns_evaluated_once(
        responses, answer=when(is_successful, _decode_response_body(col("body")))
    )
    daily = col("answer.daily")
    n_days = zeroifnull(array_size(daily["time"]))
    min_array_size = least(
        *(zeroifnull(array_size(daily[name])) for name in _VARIABLES)
    )
    reason = (
        when(~is_successful, "failed")
        .when(col("answer").isNull(), "bad_json")
        .when(n_days == 0, "no_daily")
        .when(min_array_size < n_days, "ragged")
    )
    return decoded.select("*", "answer.*", reason.alias("reason")).drop(
        "body", "answer"
    )


def _decode_response_body(body: Column) -> Column:
    """Parse the arrays as doubles, falling back to strings converted element by element."""

    def parse_body(element_type: str, exact_types: bool) -> Column:
        array_fields = ", ".join(
            f"{name}: array<{element_type}>" for name in _VARIABLES
        )
        schema = f"struct<daily: struct<time: array<string>, {array_fields}>>"
        return parse_json_document(body, schema, exact_types=exact_types)

    def cast_readings(response: Column) -> Column:
        time = response["daily"]["time"]
        string_arrays = array(*(response["daily"][v] for v in _VARIABLES))

        def has_non_numeric(_: Column, idx: Column) -> Column:
            readings = array_compact(F.slice(string_arrays[idx], 1, array_size(time)))
            return exists(readings, lambda cell: decimal_number(cell).isNull())

        daily = let(
            transform(string_arrays, lambda cells: transform(cells, decimal_number)),
            lambda numeric_arrays: struct(
                time.alias("time"),
                *(numeric_arrays[idx].alias(v) for idx, v in enumerate(_VARIABLES)),
            ),
        )
        invalid_variables = F.filter(lit(list(_VARIABLES)), has_non_numeric)
        return response.withField("daily", daily).withField(
            "odd_variables", invalid_variables
        )

    return coalesce(
        let(
            parse_body("double", True),
            lambda response: response.withField("odd_variables", array()),
        ),
        let(parse_body("string", False), cast_readings),
    )


def get_response_rejects(decoded_responses: DataFrame) -> DataFrame:
    """Return the rejects from `decode_responses`.

    Includes one row per rejected response and, for valid responses, one row per array with
    non-numeric readings, named in `kind`.
    """
    kinds = when(col("reason").isNull(), col("odd_variables")).otherwise(
        array(lit(None))
    )
    return decoded_responses.select(
        "train_no",
        col("response_id").alias("source"),
        explode(kinds).alias("kind"),
        coalesce("reason", lit("bad_value")).alias("reason"),
    )


def explode_response_days(decoded_responses: DataFrame) -> DataFrame:
    """Explode the valid responses from `decode_responses` into one row per element of `time`."""
    daily = col("daily")
    measure_arrays = [
        daily[variable].alias(measure)
        for measure, variable in MEASURE_VARIABLES.items()
    ]
    zipped = arrays_zip(daily["time"].alias("time"), *measure_arrays)
    days = posexplode(F.slice(zipped, 1, array_size(daily["time"])))
    weather_code = col("day.weathercode")
    return (
        decoded_responses.filter(col("reason").isNull())
        .select("response_id", "train_no", "fetched_at", days.alias("day_pos", "day"))
        .select(
            "response_id",
            "day_pos",
            "train_no",
            iso_date(col("day.time")).alias("obs_date"),
            *(
                finite_or_null(col("day")[measure]).alias(measure)
                for measure in CONTINUOUS_MEASURES
            ),
            when(weather_code % 1 == 0, weather_code.try_cast("int")).alias(
                "weathercode"
            ),
            "fetched_at",
        )
    )


def get_response_date_ranges(decoded_responses: DataFrame) -> DataFrame:
    """Return each response's day count and date range, or its `reason` if it was rejected."""
    days = transform(when(col("reason").isNull(), col("daily.time")), iso_date)
    return decoded_responses.withColumn("days", days).select(
        "response_id",
        "train_no",
        "reason",
        array_size("days").alias("n_days"),
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
    )


def deduplicate_response_days(decoded_responses: DataFrame) -> DataFrame:
    """Return one row per train and date, keeping the last entry from the latest response."""
    days = explode_response_days(decoded_responses).dropna(subset="obs_date")
    return last_per_key(days, WEATHER_KEY, DAY_ORDER)


def get_unusable_responses(decoded_responses: DataFrame) -> DataFrame:
    """Return rejected responses, with `train_covered` set if the train also has a valid one."""
    is_valid = col("reason").isNull()
    train_coverage = decoded_responses.groupBy("train_no").agg(
        bool_or(is_valid).alias("train_covered")
    )
    rejects = salted_join(
        decoded_responses.filter(~is_valid),
        train_coverage,
        ["train_no"],
        ["response_id"],
    )
    return rejects.select("response_id", "train_no", "reason", "train_covered")


def select_archive_measures(
    archive: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Select `measures` from the archive, renamed to match the other weather tables."""
    measure_columns = [
        col(MEASURE_VARIABLES[measure]).alias(measure) for measure in measures
    ]
    return archive.select("lat", "lon", "obs_date", *measure_columns)


def _snap_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns({axis: snap_to_grid(col(axis)) for axis in ("lat", "lon")})


def lookup_archive_weather(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Look up daily archive weather for each ready request's grid point and date range.

    The month is part of the join key. This limits each request to the months overlapping its range
    and reduces skew by spreading the trains of a busy origin over one key per month.
    """
    start = col("start_date")
    end = col("end_date")
    months = sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    ready_requests = requests.filter((col("status") == "ready") & (start <= end)).drop(
        "daily"
    )
    request_months = _snap_coordinates(ready_requests).withColumn(
        "month", explode(months)
    )
    daily_weather = select_archive_measures(archive).withColumn(
        "month", trunc("obs_date", "month")
    )
    return (
        request_months.join(daily_weather, ["lat", "lon", "month"])
        .filter(col("obs_date").between(start, end))
        .select("train_no", "obs_date", *MEASURES)
    )


def with_local_weather(
    station_days: DataFrame,
    stations: DataFrame,
    archive: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Add the archive's `measures` for each row's `station` and `run_date`; nulls if unmatched."""
    geocoded = _snap_coordinates(
        with_station(station_days, stations, ["lat", "lon"], ["run_date"])
    )
    daily_weather = select_archive_measures(archive, measures).withColumnRenamed(
        "obs_date", "run_date"
    )
    joined = geocoded.join(daily_weather, ["lat", "lon", "run_date"], "left")
    return joined.select(*station_days.columns, *measures)


def unpack_with_local_weather(
    packed_df: DataFrame,
    stations: DataFrame,
    archive: DataFrame,
    measures: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Unpack the output of `pack_rows` and add weather as in `with_local_weather`.

    `packed_df` must be packed by at least `station` and `month`, and is read twice. It is
    repartitioned into `n_partitions` by station and month before unpacking.
    """
    station_keys = ["station", "month"]
    geocoded = _snap_coordinates(
        with_station(
            packed_df.select(station_keys).distinct(),
            stations,
            ["lat", "lon"],
            ["month"],
        )
    )
    daily_weather = select_archive_measures(archive, measures).withColumn(
        "month", trunc("obs_date", "month")
    )
    grid_keys = ["lat", "lon", "month"]
    local_weather = geocoded.join(
        pack_rows(daily_weather, grid_keys, "weather"), grid_keys
    ).select(*station_keys, "weather")
    unpacked_df = unpack_rows(
        packed_df.repartition(n_partitions, *station_keys).join(
            local_weather, station_keys, "left"
        )
    )
    day_idx = array_position("weather.obs_date", col("run_date")).cast("int") - 1
    return unpacked_df.withColumns(
        {m: get(f"weather.{m}", day_idx) for m in measures}
    ).drop("weather")
