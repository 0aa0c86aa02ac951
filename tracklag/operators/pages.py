"""Parse the two tables embedded in the scripts of a train's history page.

The summary has one row per stop; the series has one row per run and one column per stop. Every
parsing step is a narrow transformation, so no shuffle is needed. Input columns other than `html`
are passed through.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    flatten,
    get,
    get_json_object,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    struct,
    transform,
    when,
)

from tracklag.functions import scripts
from tracklag.functions.cells import (
    drop_first,
    get_cell_by_header,
    decimal_number,
    iso_date,
    whole_number,
)
from tracklag.functions.csv_text import format_csv
from tracklag.functions.evaluation import let, with_columns_evaluated_once
from tracklag.functions.names import (
    PAGE_SUFFIX,
    RAW_FOLDER,
    train_no_from_path,
    page_train_no,
    train_file_path,
)
from tracklag.schemas import DATE_COLUMN, STATION_COLUMN, TRAIN_COLUMN


@dataclass(frozen=True)
class PayloadSpec:
    """Identifies the array literal assigned to `variable` in the first script containing `marker`."""

    kind: str
    marker: str
    variable: str
    multiline: bool


SUMMARY = PayloadSpec(
    "summary", "primaryData", "et.rsStat.primaryData", multiline=False
)
SERIES = PayloadSpec("series", "tooltipData", "et.rsStat.tooltipData", multiline=True)
PAYLOADS = (SUMMARY, SERIES)
STATION_NAMES_VARIABLE = "stnname"

_TABLE_COLUMNS = ("kind", "header", "rows", "reason")


def list_scripts(pages: DataFrame) -> DataFrame:
    """Return one row per script in each page, with `script_pos` in document order."""
    bodies = posexplode(scripts.script_bodies(col("html")))
    return pages.select("*", bodies.alias("script_pos", "script")).drop("html")


def find_script(pages: DataFrame, marker: str) -> DataFrame:
    """Return each page's first script containing `marker`, or nulls if none matches."""
    first_match = scripts.find_first_script(scripts.script_bodies(col("html")), marker)
    return (
        with_columns_evaluated_once(pages, found=first_match)
        .select("*", "found.*")
        .drop("html", "found")
    )


def filter_train_pages(pages: DataFrame) -> DataFrame:
    """Keep files with the page suffix and add `train_no`, parsed from the file name."""
    file_name = col("file_name")
    return pages.filter(file_name.endswith(PAGE_SUFFIX)).withColumn(
        "train_no", page_train_no(file_name)
    )


def filled_pages(pages: DataFrame) -> DataFrame:
    """Return the non-empty pages from `filter_train_pages`."""
    return filter_train_pages(pages).filter(col("html") != "")


def compute_page_digests(pages: DataFrame) -> DataFrame:
    """Compute each page's length in code points and the SHA-256 of its UTF-8 bytes."""
    return filter_train_pages(pages).select(
        "file_name",
        "train_no",
        length("html").cast("bigint").alias("n_chars"),
        sha2("html", 256).alias("digest"),
    )


def get_raw_layer_trains(files: DataFrame) -> DataFrame:
    """Return the `train_no` of every file stored under a train folder in the raw layer."""
    raw_files = files.filter(col("file_path").startswith(f"{RAW_FOLDER}/"))
    return raw_files.select(
        train_no_from_path(col("file_path")).alias("train_no")
    ).dropna()


def find_unparsed_trains(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the first non-empty page by name for each train with no raw folder in `files`."""
    return (
        filled_pages(pages)
        .groupBy("train_no")
        .agg(F.min("file_name").alias("file_name"), count("*").alias("n_pages"))
        .join(get_raw_layer_trains(files), "train_no", "left_anti")
    )


def extract_station_names(pages: DataFrame) -> DataFrame:
    """Extract station `code` and `name` from page scripts, one row per page and code."""
    bodies = scripts.script_bodies(col("html"))
    script = scripts.find_first_script(bodies, STATION_NAMES_VARIABLE)["script"]
    names = inline(scripts.extract_object_entries(script, STATION_NAMES_VARIABLE))
    return filter_train_pages(pages).select("file_name", names.alias("code", "name"))


def _extract_payload_text(bodies: Column, payload: PayloadSpec) -> Column:
    script = scripts.find_first_script(bodies, payload.marker)["script"]
    return scripts.extract_array_literal(script, payload.variable, payload.multiline)


def detect_payloads(pages: DataFrame) -> DataFrame:
    """Flag each non-empty page with `has_summary` and `has_series`, without decoding either."""

    def build_flags(bodies: Column) -> Column:
        flags = (
            _extract_payload_text(bodies, p).isNotNull().alias(f"has_{p.kind}")
            for p in PAYLOADS
        )
        return array(struct(*flags))

    flag_columns = inline(let(scripts.script_bodies(col("html")), build_flags))
    return filled_pages(pages).select("*", flag_columns).drop("html")


def extract_payload_texts(
    pages: DataFrame, payloads: Sequence[PayloadSpec] = PAYLOADS
) -> DataFrame:
    """Return the raw `payload` text (null if missing) and `empty_page` flag per page and `kind`."""

    def extract_payload(bodies: Column, payload: PayloadSpec) -> Column:
        text = _extract_payload_text(bodies, payload)
        return struct(lit(payload.kind).alias("kind"), text.alias("payload"))

    payload_texts = let(
        scripts.script_bodies(col("html")),
        lambda bodies: array(
            *(extract_payload(bodies, payload) for payload in payloads)
        ),
    )
    flagged_pages = filter_train_pages(pages).withColumn(
        "empty_page", col("html") == ""
    )
    return flagged_pages.select("*", inline(payload_texts)).drop("html")


def decode_page_tables(
    pages: DataFrame, payloads: Sequence[PayloadSpec] = PAYLOADS
) -> DataFrame:
    """Decode the payloads into one row per page and `kind`, with `header`, `rows` and `reason`.

    `rows` holds structs of `row_pos`, `cells`, `run_date` and `reason`. A non-null `reason` marks
    the table or row as rejected. A series header is `Date` followed by its station labels.
    """
    return (
        filter_train_pages(pages)
        .select("*", inline(_decode_tables(payloads)))
        .drop("html")
    )


def decode_summaries_with_series(pages: DataFrame) -> DataFrame:
    """Decode summaries as in `decode_page_tables`, adding each page's series as a `series` struct."""
    decoded = with_columns_evaluated_once(
        filter_train_pages(pages), both=_decode_tables([SUMMARY, SERIES])
    )
    summary_columns = {name: col("both")[0][name] for name in _TABLE_COLUMNS}
    return decoded.withColumns(summary_columns | {"series": col("both")[1]}).drop(
        "html", "both"
    )


def _decode_tables(payloads: Sequence[PayloadSpec]) -> Column:
    def decode_payload(bodies: Column, payload: PayloadSpec) -> Column:
        def parse_table(text: Column) -> Column:
            matrix = scripts.parse_literal_rows(
                text, date_calls=payload.kind == SERIES.kind
            )
            return let(matrix, lambda rows: _table(payload, text, rows))

        return let(_extract_payload_text(bodies, payload), parse_table)

    return let(
        scripts.script_bodies(col("html")),
        lambda bodies: array(
            *(decode_payload(bodies, payload) for payload in payloads)
        ),
    )


def _table(payload: PayloadSpec, text: Column, matrix: Column) -> Column:
    is_series = lit(payload.kind == SERIES.kind)
    first_row = coalesce(get(matrix, 0), array().cast("array<string>"))
    labels = transform(
        drop_first(first_row), lambda cell: get_json_object(cell, "$.label")
    )
    header = when(is_series, array_prepend(labels, DATE_COLUMN)).otherwise(first_row)

    def validate_row(cells: Column, row_pos: Column) -> Column:
        has_extra_cells = array_size(cells) > array_size(first_row)
        return let(
            when(is_series, iso_date(get(cells, 0))),
            lambda run_date: struct(
                row_pos.alias("row_pos"),
                cells.alias("cells"),
                run_date.alias("run_date"),
                when(has_extra_cells, "ragged")
                .when(is_series & run_date.isNull(), "bad_date")
                .alias("reason"),
            ),
        )

    return struct(
        lit(payload.kind).alias("kind"),
        header.alias("header"),
        transform(drop_first(matrix), validate_row).alias("rows"),
        when(col("html") == "", "empty_page")
        .when(text.isNull(), "no_payload")
        .when(matrix.isNull(), "bad_json")
        .when(is_series & (array_size(matrix) < 2), "no_dates")
        .alias("reason"),
    )


def filter_valid_rows(rows_column: str = "rows") -> Column:
    """Filter a decoded table's row array to the rows with no reject reason."""
    return F.filter(rows_column, lambda row: row["reason"].isNull())


def _get_page_columns(tables: DataFrame) -> list[str]:
    return [name for name in tables.columns if name not in _TABLE_COLUMNS]


def _explode_valid_rows(tables: DataFrame, payload: PayloadSpec) -> DataFrame:
    matching_tables = tables.filter(col("kind") == payload.kind)
    return matching_tables.select(
        *_get_page_columns(tables), "header", inline(filter_valid_rows())
    )


def extract_summary_stops(tables: DataFrame) -> DataFrame:
    """Extract each summary's stops in route order, with the average delay from its last column."""
    header, cells = col("header"), col("cells")
    return _explode_valid_rows(tables, SUMMARY).select(
        *_get_page_columns(tables),
        col("row_pos").alias("station_pos"),
        get_cell_by_header(header, cells, STATION_COLUMN).alias("station"),
        decimal_number(get(cells, array_size(header) - 1)).alias("avg_delay_min"),
    )


def extract_summary_metrics(tables: DataFrame) -> DataFrame:
    """Unpivot summaries to one row per stop and count column (all but the station and the last)."""
    header, cells = col("header"), col("cells")
    station_idx = array_position(header, STATION_COLUMN) - 1
    metric_indices = F.filter(
        transform(header, lambda _, idx: idx),
        lambda idx: (idx != station_idx) & (idx < array_size(header) - 1),
    )
    stops = _explode_valid_rows(tables, SUMMARY)
    return stops.select(
        "*", posexplode(metric_indices).alias("metric_pos", "at")
    ).select(
        *_get_page_columns(tables),
        col("row_pos").alias("station_pos"),
        "metric_pos",
        get_cell_by_header(header, cells, STATION_COLUMN).alias("station"),
        get(header, "at").alias("metric"),
        whole_number(get(cells, "at")).alias("n"),
    )


def extract_series_runs(tables: DataFrame) -> DataFrame:
    """Return one row per run in each series, with the parallel arrays `stations` and `delays`."""
    return _explode_valid_rows(tables, SERIES).select(
        *_get_page_columns(tables),
        "row_pos",
        "run_date",
        drop_first(col("header")).alias("stations"),
        transform(
            drop_first(col("header")),
            lambda _, idx: decimal_number(get("cells", idx + 1)),
        ).alias("delays"),
    )


def extract_series_delays(tables: DataFrame) -> DataFrame:
    """Unpivot each series to one row per run and stop, keeping missing delays as nulls."""
    stops = posexplode(drop_first(col("header"))).alias("station_pos", "station")
    run_stops = _explode_valid_rows(tables, SERIES).select("*", stops)
    return run_stops.select(
        *_get_page_columns(tables),
        "row_pos",
        "station_pos",
        "run_date",
        "station",
        decimal_number(get("cells", col("station_pos") + 1)).alias("delay_min"),
    )


def extract_series_stops(tables: DataFrame) -> DataFrame:
    """Extract the stops from each series header, in order, even if the series has no runs."""
    labels = posexplode(drop_first(col("header"))).alias("station_pos", "station")
    return tables.filter(col("kind") == SERIES.kind).select(
        *_get_page_columns(tables), labels
    )


def explode_table_rows(tables: DataFrame) -> DataFrame:
    """Explode decoded payloads into rows of string `cells`, with a `reason` on rejected rows."""
    return tables.select(*_get_page_columns(tables), "kind", inline("rows"))


def get_table_rejects(tables: DataFrame) -> DataFrame:
    """Return the `reason` for each rejected payload (null `row_pos`) or rejected row."""
    table_reject = array(struct(lit(None).cast("int").alias("row_pos"), "reason"))
    row_rejects = transform(
        F.filter("rows", lambda row: row["reason"].isNotNull()),
        lambda row: struct(
            row["row_pos"].alias("row_pos"), row["reason"].alias("reason")
        ),
    )
    rejects = when(col("reason").isNotNull(), table_reject).otherwise(row_rejects)
    return tables.select(*_get_page_columns(tables), "kind", inline(rejects))


def with_raw_files(tables: DataFrame) -> DataFrame:
    """Serialize each table's valid rows as CSV in a `file` struct, null if nothing was decoded.

    `rows` keeps only the rejects that `get_table_rejects` needs, so the result is cheap to store.
    """
    kind = when(col("kind") == SERIES.kind, "time_series").otherwise("primary")
    column_names = transform("header", lambda name: coalesce(name, lit("")))
    header = array_prepend(column_names, TRAIN_COLUMN)

    def build_record(row: Column) -> Column:
        padding = array_repeat(lit(""), array_size("header") - array_size(row["cells"]))
        return concat(array("train_no"), row["cells"], padding)

    def build_file_struct(records: Column) -> Column:
        non_empty_cells = F.filter(flatten(records), lambda cell: cell != "")
        return struct(
            kind.alias("kind"),
            header.alias("header"),
            array_size(records).cast("bigint").alias("n_rows"),
            array_size(non_empty_cells).cast("bigint").alias("n_filled"),
            train_file_path(RAW_FOLDER, col("train_no"), kind).alias("file_path"),
            format_csv(header, records).alias("body"),
        )

    file = when(
        col("rows").isNotNull(),
        let(transform(filter_valid_rows(), build_record), build_file_struct),
    )
    rejected_rows = F.filter("rows", lambda row: row["reason"].isNotNull())
    return with_columns_evaluated_once(tables, file=file).withColumn(
        "rows", rejected_rows
    )


def build_raw_csv_files(tables: DataFrame) -> DataFrame:
    """Build `raw_csv/<train_no>/<kind>.csv` and its metadata for each decoded payload.

    Tables already processed by `with_raw_files` are not serialized again.
    """
    serialized = tables if "file" in tables.columns else with_raw_files(tables)
    return serialized.filter(col("file").isNotNull()).select("train_no", "file.*")
