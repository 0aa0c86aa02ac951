"""Explicit schemas. Avoiding inference preserves train number `01234` and station code `NA`."""

# Daily variables requested from the weather API, in request order.
REQUESTED_VARIABLES = (
    "weather_code",
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "daylight_duration",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "relative_humidity_2m_mean",
)

# Maps each weather measure to its source API variable, in table column order.
MEASURE_VARIABLES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "temp_mean": "temperature_2m_mean",
    "precipitation_sum": "precipitation_sum",
    "rain_sum": "rain_sum",
    "wind_speed": "wind_speed_10m_max",
    "wind_gust": "wind_gusts_10m_max",
    "humidity": "relative_humidity_2m_mean",
    "weathercode": "weather_code",
}
MEASURES = tuple(MEASURE_VARIABLES)
CONTINUOUS_MEASURES = tuple(name for name in MEASURES if name != "weathercode")

# Column names in the per-train CSV files.
TRAIN_COLUMN = "Train"
DATE_COLUMN = "Date"
STATION_COLUMN = "Stations"
AVERAGE_COLUMN = "Avg Delay (in min)"

MEASURE_FIELDS = ", ".join(
    [*(f"{name} double" for name in CONTINUOUS_MEASURES), "weathercode int"]
)
DAILY_WEATHER_SCHEMA = f"train_no string, obs_date date, {MEASURE_FIELDS}"
DELAYS_SCHEMA = (
    "train_no string, run_date date, station_pos int, station string, delay_min double"
)
FILES_SCHEMA = "file_path string, body string"
PAGES_SCHEMA = "file_name string, html string, stored_at timestamp_ntz"

_RESPONSE_FIELDS = (
    "response_id bigint, train_no string, fetched_at timestamp_ntz, http_status int"
)
_ARCHIVE_FIELDS = ", ".join(
    f"{name} {'int' if name == 'weather_code' else 'double'}"
    for name in REQUESTED_VARIABLES
)

INPUT_SCHEMAS = {
    "catalog_files": "catalog_id bigint, body string",
    "csv_files": FILES_SCHEMA,
    "delay_history": f"{DELAYS_SCHEMA}, row_pos int, loaded_at timestamp_ntz",
    "festivals": "festival string, start_date date, end_date date",
    "history_pages": PAGES_SCHEMA,
    "page_responses": f"{_RESPONSE_FIELDS}, redirect_to string, body string",
    "pages": "page_id bigint, url string, html string",
    "station_files": "file_id bigint, body string",
    "train_weather": f"{DAILY_WEATHER_SCHEMA}, loaded_at timestamp_ntz",
    "weather_archive": f"lat double, lon double, obs_date date, {_ARCHIVE_FIELDS}",
    "weather_responses": f"{_RESPONSE_FIELDS}, body string",
}
