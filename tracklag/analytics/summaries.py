"""Reconcile each page's summary table with the daily series on the same page.

Matching happens within the page's row, so each page is scanned once and no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    get,
    lit,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tracklag.functions.cells import drop_first, get_cell_by_header, decimal_number
from tracklag.functions.evaluation import let, with_columns_evaluated_once
from tracklag.operators.pages import (
    filter_valid_rows,
    decode_summaries_with_series,
    extract_summary_metrics,
    extract_summary_stops,
)
from tracklag.schemas import STATION_COLUMN

ROUNDING_TOLERANCE_MINUTES = 0.5


def _with_series_totals(pages: DataFrame) -> DataFrame:
    """Decode the summaries and add `totals`, the series' `days` and `minutes` per summary row.

    The two tables may order stops differently, so a station's k-th summary row is matched to its
    k-th series column.
    """

    def get_station_code(row: Column) -> Column:
        code = get_cell_by_header(col("header"), row["cells"], STATION_COLUMN)
        return when(row["reason"].isNull(), code)

    def find_column_index(code: Column, row_index: Column) -> Column:
        occurrence = array_size(
            F.filter(
                F.slice("codes", 1, row_index), lambda prev_code: prev_code == code
            )
        )
        labels = drop_first(col("series.header"))
        column_indices = transform(
            labels, lambda label, index: when(label == code, index + 1)
        )
        return get(array_compact(column_indices), occurrence)

    def compute_totals(delays: Column) -> Column:
        minutes = aggregate(delays, lit(0.0), lambda acc, delay: acc + delay)
        return struct(array_size(delays).alias("days"), minutes.alias("minutes"))

    def compute_column_totals(column_index: Column) -> Column:
        delays = transform(
            "runs", lambda run: decimal_number(get(run["cells"], column_index))
        )
        return let(array_compact(delays), compute_totals)

    tables = with_columns_evaluated_once(
        decode_summaries_with_series(pages),
        codes=transform("rows", get_station_code),
        runs=filter_valid_rows("series.rows"),
    )
    row_totals = transform(transform("codes", find_column_index), compute_column_totals)
    return with_columns_evaluated_once(tables, totals=row_totals).drop(
        "series", "codes", "runs"
    )


def compute_metric_rates(pages: DataFrame) -> DataFrame:
    """Compute each summary metric's `rate` per running day of its stop."""
    running_days = zeroifnull(get("totals", "station_pos")["days"]).cast("bigint")
    rate_cols = {"running_days": running_days, "rate": try_divide("n", running_days)}
    return (
        extract_summary_metrics(_with_series_totals(pages))
        .withColumns(rate_cols)
        .drop("totals")
    )


def reconcile_averages(pages: DataFrame) -> DataFrame:
    """Compare each stop's summary average to its series mean: `agrees`, `differs` or `unknown`."""
    totals = get("totals", "station_pos")
    series_mean = try_divide(totals["minutes"], totals["days"])
    difference = F.abs(col("avg_delay_min") - series_mean)
    verdict = (
        when(difference <= ROUNDING_TOLERANCE_MINUTES, "agrees")
        .when(difference.isNotNull(), "differs")
        .otherwise("unknown")
    )
    stops = extract_summary_stops(_with_series_totals(pages))
    return stops.withColumns({"series_mean": series_mean, "verdict": verdict}).drop(
        "totals"
    )
