"""Queries that extract and validate data from stored web pages."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics.summaries import compute_metric_rates, reconcile_averages
from tracklag.operators import pages
from tracklag.plans.parse import quarantine_payloads
from tracklag.session import materialize
from tracklag.sources.inputs import read_input
from tracklag.workspace import Workspace


def _read_page_tables(
    spark: SparkSession, folder: str, *payloads: pages.PayloadSpec
) -> DataFrame:
    return pages.decode_page_tables(
        read_input(spark, folder, "history_pages"), payloads
    )


def pending_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Select one page to parse for each train that has no raw folder yet."""
    pages_df = read_input(spark, folder, "history_pages")
    return pages.find_unparsed_trains(pages_df, read_input(spark, folder, "csv_files"))


def extract_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the script bodies from each stored page, in document order."""
    return pages.list_scripts(
        read_input(spark, folder, "history_pages").drop("stored_at")
    )


def first_script_with_marker(
    spark: SparkSession, folder: str, marker: str = "track("
) -> DataFrame:
    """Return the first script containing `marker` for each row of the generic `pages` table."""
    return pages.find_script(read_input(spark, folder, "pages").drop("url"), marker)


def filter_usable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-empty pages, flagging whether each has a summary and a series payload."""
    return pages.detect_payloads(
        read_input(spark, folder, "history_pages").drop("stored_at")
    )


def extract_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw text of each page's summary and series payloads."""
    payloads_df = pages.extract_payload_texts(
        read_input(spark, folder, "history_pages")
    )
    return payloads_df.select("file_name", "kind", "train_no", "payload")


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payload row's cells as strings, including rejected rows for debugging."""
    rows_df = pages.explode_table_rows(
        _read_page_tables(spark, folder, *pages.PAYLOADS)
    )
    return rows_df.select("file_name", "kind", "row_pos", "train_no", "cells", "reason")


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page and stop, with its route position and reported average delay."""
    stops_df = pages.extract_summary_stops(
        _read_page_tables(spark, folder, pages.SUMMARY)
    )
    return stops_df.select(
        "file_name", "station_pos", "train_no", "station", "avg_delay_min"
    )


def summary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the summary count columns, whose names vary by page, to long format."""
    return pages.extract_summary_metrics(
        _read_page_tables(spark, folder, pages.SUMMARY)
    ).select(
        "file_name", "station_pos", "metric_pos", "train_no", "station", "metric", "n"
    )


def header_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's route from its series header."""
    stops_df = pages.extract_series_stops(
        _read_page_tables(spark, folder, pages.SERIES)
    )
    return stops_df.select("file_name", "station_pos", "train_no", "station")


def series_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's series as one row per run, with parallel station and delay arrays."""
    runs_df = pages.extract_series_runs(_read_page_tables(spark, folder, pages.SERIES))
    return runs_df.select(
        "file_name", "row_pos", "train_no", "run_date", "stations", "delays"
    )


def page_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's series as one row per run and stop."""
    return pages.extract_series_delays(
        _read_page_tables(spark, folder, pages.SERIES)
    ).select(
        "file_name",
        "row_pos",
        "station_pos",
        "train_no",
        "run_date",
        "station",
        "delay_min",
    )


def page_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return unusable pages, payloads and rows with their rejection reasons."""
    rejects_df = materialize(
        pages.get_table_rejects(_read_page_tables(spark, folder, *pages.PAYLOADS))
    )
    quarantine_payloads(rejects_df, Workspace.at(spark, output))
    return rejects_df.select("file_name", "kind", "row_pos", "train_no", "reason")


def delay_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each delay category's rate: its summary count divided by the stop's running days."""
    key_cols = "file_name", "station_pos", "metric_pos"
    rates_df = compute_metric_rates(read_input(spark, folder, "history_pages"))
    return rates_df.select(
        *key_cols, "train_no", "station", "metric", "n", "running_days", "rate"
    )


def summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each page's reported averages with the means computed from its series."""
    return reconcile_averages(read_input(spark, folder, "history_pages")).select(
        "file_name",
        "station_pos",
        "train_no",
        "station",
        "avg_delay_min",
        "series_mean",
        "verdict",
    )
