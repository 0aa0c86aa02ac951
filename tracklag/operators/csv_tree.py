"""Operators for the working directory of CSV files, where each file has its own header.

Files are read as rows of `file_path` and `body` and parsed by `parse_csv_tables`. Combining the
parsed tables takes a single scan and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tracklag.functions.cells import (
    drop_first,
    get_cell_by_header,
    decimal_number,
    iso_date,
    non_empty,
    rename_at,
    whole_number,
)
from tracklag.functions.csv_text import (
    extract_csv_column,
    split_lines,
    has_extra_cells,
    split_line,
    transform_header,
)
from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.functions.names import (
    PARSED_FOLDER,
    RAW_FOLDER,
    WEATHER_FOLDER,
    base_name,
    train_file_path,
)
from tracklag.operators.ordering import first_per_key, last_per_key
from tracklag.schemas import (
    AVERAGE_COLUMN,
    CONTINUOUS_MEASURES,
    DATE_COLUMN,
    STATION_COLUMN,
    TRAIN_COLUMN,
)

# Maps each file kind (stored as `<kind>.csv`) to the folder it is published from.
SOURCE_FOLDER_BY_KIND = {
    "primary": PARSED_FOLDER,
    "time_series": PARSED_FOLDER,
    "weather": WEATHER_FOLDER,
}
FILE_NAMES = [f"{kind}.csv" for kind in SOURCE_FOLDER_BY_KIND]
TRAIN_KINDS = ("primary", "time_series")


def parse_csv_tables(files: DataFrame) -> DataFrame:
    """Parse each recognized file into `header` and `rows`; `status` is `ok`, `empty` or `ragged`.

    `lines` holds the same rows as unparsed text, which is several times cheaper to store and read.
    The lines are only split into `rows` if the caller selects that column.
    """
    file_name = base_name(col("file_path"))
    known_files = files.filter(file_name.isin(FILE_NAMES)).withColumn(
        "kind", substring_index(file_name, ".", 1)
    )
    with_lines = with_columns_evaluated_once(
        known_files, lines=split_lines(col("body"))
    )
    header = col("header")
    is_ragged = has_extra_cells(col("body"), array_size(header))
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(with_lines, header=split_line(get("lines", 0))),
        status=when(header.isNull(), "empty").when(is_ragged, "ragged").otherwise("ok"),
    )
    tables = validated.withColumn("lines", drop_first(col("lines"))).drop("body")
    return tables.withColumn("rows", transform("lines", split_line))


def is_published(kind: str) -> Column:
    """Check whether `file_path` is a file of this kind at any depth under its source folder."""
    path = col("file_path")
    return path.startswith(f"{SOURCE_FOLDER_BY_KIND[kind]}/") & path.endswith(
        f"/{kind}.csv"
    )


def filter_readable_tables(tables: DataFrame, kind: str) -> DataFrame:
    """Filter `parse_csv_tables` output to the publishable tables of one kind with status `ok`."""
    return tables.filter(is_published(kind) & (col("status") == "ok"))


def _get_cell(name: Column | str, cells: Column | None = None) -> Column:
    return get_cell_by_header(
        col("header"), col("cells") if cells is None else cells, name
    )


def _explode_data_rows(tables: DataFrame) -> DataFrame:
    lines = tables.select("*", posexplode("lines").alias("row_pos", "line"))
    return with_columns_evaluated_once(lines, cells=split_line(col("line"))).drop(
        "rows", "lines", "line"
    )


def _parse_row_dates(name: Column | str) -> Column:
    return transform(extract_csv_column(col("header"), col("lines"), name), iso_date)


def explode_cells(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per text cell, with `column_name` from its header."""
    rows = _explode_data_rows(parse_csv_tables(files).filter(col("status") == "ok"))
    return rows.select(
        "*", posexplode("header").alias("column_pos", "column_name")
    ).select(
        "file_path",
        "row_pos",
        "column_pos",
        "column_name",
        get("cells", "column_pos").alias("cell"),
    )


def unpivot_delays(tables: DataFrame) -> DataFrame:
    """Unpivot all parsed time series to one row per file, dated row and station column."""
    header = col("header")
    station_indices = F.filter(
        transform(header, lambda _, index: index),
        lambda index: ~get(header, index).isin(TRAIN_COLUMN, DATE_COLUMN),
    )
    tables = with_columns_evaluated_once(
        filter_readable_tables(tables, "time_series"), station_columns=station_indices
    )
    runs = with_columns_evaluated_once(
        _explode_data_rows(tables),
        train_no=non_empty(_get_cell(TRAIN_COLUMN)),
        run_date=iso_date(_get_cell(DATE_COLUMN)),
    ).dropna(subset="run_date")
    return runs.select(
        "*", posexplode("station_columns").alias("station_pos", "at")
    ).select(
        "file_path",
        "row_pos",
        "station_pos",
        "train_no",
        "run_date",
        get(header, "at").alias("station"),
        decimal_number(get("cells", "at")).alias("delay_min"),
    )


def _metric_names() -> Column:
    return array_except("header", lit([TRAIN_COLUMN, STATION_COLUMN, AVERAGE_COLUMN]))


def combine_summaries(tables: DataFrame) -> DataFrame:
    """Combine the rows of all parsed summaries, with each file's metrics in a `counts` map."""
    metric_names = col("metric_names")
    tables = filter_readable_tables(tables, "primary").withColumn(
        "metric_names", _metric_names()
    )
    counts = transform(metric_names, lambda name: whole_number(_get_cell(name)))
    return _explode_data_rows(tables).select(
        "file_path",
        "row_pos",
        non_empty(_get_cell(TRAIN_COLUMN)).alias("train_no"),
        non_empty(_get_cell(STATION_COLUMN)).alias("station"),
        decimal_number(_get_cell(AVERAGE_COLUMN)).alias("avg_delay_min"),
        map_from_arrays(metric_names, counts).alias("counts"),
    )


def get_summary_metric_names(tables: DataFrame) -> DataFrame:
    """Return each summary count column as `metric`, with its minimum position as `metric_pos`."""
    metrics = filter_readable_tables(tables, "primary").select(
        posexplode(_metric_names()).alias("metric_pos", "metric")
    )
    return metrics.groupBy("metric").agg(F.min("metric_pos").alias("metric_pos"))


def combine_weather(tables: DataFrame) -> DataFrame:
    """Combine all weather files by column name, dropping rows without a valid date."""
    rows = with_columns_evaluated_once(
        _explode_data_rows(filter_readable_tables(tables, "weather")),
        obs_date=iso_date(_get_cell("date")),
    )
    return rows.dropna(subset="obs_date").select(
        non_empty(_get_cell("train_no")).alias("train_no"),
        "obs_date",
        *(decimal_number(_get_cell(name)).alias(name) for name in CONTINUOUS_MEASURES),
        whole_number(_get_cell("weathercode"), "int").alias("weathercode"),
    )


def get_publishing_rejects(tables: DataFrame) -> DataFrame:
    """Return one reject per unreadable table and per row of a readable one with an invalid date."""
    date_column = when(col("kind") == "weather", "date").otherwise(DATE_COLUMN)
    bad_date_positions = array_compact(
        transform(
            _parse_row_dates(date_column),
            lambda date, index: when(date.isNull(), index),
        )
    )
    is_readable = col("status") == "ok"
    reject_positions = when(~is_readable, array(lit(None))).when(
        col("kind") != "primary", bad_date_positions
    )
    train_no = non_empty(
        regexp_extract("file_path", f"^{PARSED_FOLDER}/([^/]+)/[^/]+$", 1)
    )
    return tables.select(
        train_no.alias("train_no"),
        col("file_path").alias("source"),
        "kind",
        explode(reject_positions).alias("row_pos"),
        when(is_readable, "bad_date").otherwise(col("status")).alias("reason"),
    )


def _filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    return files.filter(col("file_path").startswith(f"{folder}/"))


def _standardize_header(header: Column) -> Column:
    renamed = rename_at(header, -1, AVERAGE_COLUMN)
    return when(col("kind") == "primary", renamed).otherwise(header)


def plan_parsed_outputs(trains: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each train's two parsed files as `invalid`, `existing` or `saved` (to be written).

    Invalid rows include a `reason`. Raw files are validated map-side, so only the validation
    results are shuffled.
    """
    kind, train_no = col("kind"), col("train_no")
    expected_files = trains.select(
        "train_no", explode(lit(list(TRAIN_KINDS))).alias("kind")
    ).select(
        "*",
        train_file_path(RAW_FOLDER, train_no, kind).alias("raw_path"),
        train_file_path(PARSED_FOLDER, train_no, kind).alias("parsed_path"),
    )
    raw_files = parse_csv_tables(_filter_by_folder(files, RAW_FOLDER)).select(
        col("file_path").alias("raw_path"),
        col("status").alias("raw_status"),
        array_size("lines").cast("bigint").alias("n_rows"),
        element_at(_standardize_header(col("header")), -1).alias("last_column"),
    )
    parsed_files = _filter_by_folder(files, PARSED_FOLDER).select(
        col("file_path").alias("parsed_path"), lit(True).alias("is_parsed")
    )
    joined = expected_files.join(raw_files, "raw_path", "left").join(
        parsed_files, "parsed_path", "left"
    )

    raw_status = coalesce("raw_status", lit("missing"))
    is_valid = raw_status == "ok"
    should_save = is_valid & col("is_parsed").isNull()
    return joined.select(
        "train_no",
        "kind",
        when(should_save, "saved")
        .when(is_valid, "existing")
        .otherwise("invalid")
        .alias("status"),
        when(should_save, col("n_rows")).alias("n_rows"),
        when(should_save, col("last_column")).alias("last_column"),
        when(~is_valid, raw_status).alias("reason"),
        "raw_path",
        "parsed_path",
    )


def build_parsed_files(outputs: DataFrame, files: DataFrame) -> DataFrame:
    """Copy the raw files `plan_parsed_outputs` marks `saved`, renaming a summary's last column."""
    to_save = outputs.filter(col("status") == "saved")
    source_files = _filter_by_folder(files, RAW_FOLDER).join(
        to_save, col("file_path") == col("raw_path")
    )
    standardized_body = transform_header(col("body"), _standardize_header)
    body = when(col("kind") == "primary", standardized_body).otherwise(col("body"))
    return source_files.select(
        col("parsed_path").alias("file_path"), body.alias("body")
    )


def get_origin_stations(tables: DataFrame) -> DataFrame:
    """Return each parsed train's first stop as `origin`, from its first summary file by path."""
    first_row = split_line(get("lines", 0))
    origins = filter_readable_tables(tables, "primary").select(
        non_empty(_get_cell(TRAIN_COLUMN, first_row)).alias("train_no"),
        non_empty(_get_cell(STATION_COLUMN, first_row)).alias("origin"),
        "file_path",
    )
    valid_origins = origins.dropna(subset="train_no")
    return first_per_key(valid_origins, ["train_no"], ["file_path"]).drop("file_path")


def get_series_date_ranges(tables: DataFrame) -> DataFrame:
    """Return each parsed train's date range, from its last series file by path with valid dates.

    `start_date` and `end_date` follow row order; `min_date` and `max_date` are chronological.
    """
    series = with_columns_evaluated_once(
        filter_readable_tables(tables, "time_series"),
        by_row=_parse_row_dates(DATE_COLUMN),
    )
    dates = col("dates")
    first_dated_line = get(
        "lines", array_position("by_row", get(dates, 0)).cast("int") - 1
    )
    date_ranges = with_columns_evaluated_once(
        series, dates=array_compact("by_row")
    ).select(
        non_empty(_get_cell(TRAIN_COLUMN, split_line(first_dated_line))).alias(
            "train_no"
        ),
        get(dates, 0).alias("start_date"),
        try_element_at(dates, lit(-1)).alias("end_date"),
        array_min(dates).alias("min_date"),
        array_max(dates).alias("max_date"),
        "file_path",
    )
    valid_ranges = date_ranges.dropna(subset="train_no")
    return last_per_key(valid_ranges, ["train_no"], ["file_path"]).drop("file_path")
