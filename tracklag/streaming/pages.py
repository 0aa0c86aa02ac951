"""Streaming ingestion and parsing of HTML pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from tracklag.functions.names import PAGE_SUFFIX, base_name
from tracklag.operators.ordering import first_per_key
from tracklag.operators.pages import (
    filled_pages,
    decode_page_tables,
    extract_series_delays,
    extract_summary_stops,
    get_table_rejects,
    filter_train_pages,
)
from tracklag.plans.parse import quarantine_payloads
from tracklag.schemas import PAGES_SCHEMA
from tracklag.session import temporary_steps
from tracklag.sources.files import list_files, with_bodies
from tracklag.sources.inputs import stream_parquet
from tracklag.sources.tables import Table
from tracklag.streaming.runner import run_micro_batches
from tracklag.workspace import Workspace

Transform = Callable[[DataFrame], DataFrame]


def ingested_delays_table(work: Workspace) -> Table:
    """Return the delays table, with one row per run and stop from each train's first page."""
    return work.table(
        "ingested/delays",
        "file_name string, row_pos int, station_pos int,"
        " train_no string, run_date date, station string, delay_min double",
    )


def ingested_summaries_table(work: Workspace) -> Table:
    """Return the summaries table, with one row per stop from each train's first page."""
    return work.table(
        "ingested/summaries",
        "file_name string, station_pos int, train_no string, station string, avg_delay_min double",
    )


def ingest_pages(landing: str, work: Workspace) -> DataFrame:
    """Parse the first page of each new train and return all delays ingested so far.

    `landing` receives `history_pages` rows. Later pages for the same train are never ingested.
    """
    return _ingest(
        landing, PAGES_SCHEMA, filled_pages, lambda pages: pages, work, "pages"
    )


def ingest_page_files(landing: str, work: Workspace) -> DataFrame:
    """Like `ingest_pages`, but for any `*.html` files found recursively under `landing`.

    Files must be moved into place atomically. The stream carries file paths rather than content,
    so only each train's first page is read.
    """
    manifest = work.table(
        "landed/page_files", "file_path string, stored_at timestamp_ntz"
    )
    listing = list_files(
        work.spark, landing, [f"*{PAGE_SUFFIX}"], recursive=True
    ).filter("size > 0")
    with temporary_steps(work.spark) as materialize:
        new_files = materialize(listing.join(manifest.read(), "file_path", "left_anti"))
        if not (new_files.isEmpty() and manifest.exists()):
            manifest.append(
                new_files.selectExpr("file_path", "modified_at AS stored_at")
            )

    def extract_train_no(files: DataFrame) -> DataFrame:
        return filter_train_pages(
            files.withColumn("file_name", base_name(col("file_path")))
        )

    def read_html(files: DataFrame) -> DataFrame:
        return with_bodies(files, landing).withColumnRenamed("body", "html")

    return _ingest(
        manifest.folder,
        manifest.schema,
        extract_train_no,
        read_html,
        work,
        "page_files",
    )


def _ingest(
    landing: str,
    schema: str,
    with_train: Transform,
    with_html: Transform,
    work: Workspace,
    job: str,
) -> DataFrame:
    """Ingest a Parquet stream with one row per page, keyed by `place` (file path and row index).

    Each train's first page is selected from the whole backlog using only names and timestamps,
    so the result does not depend on micro-batch boundaries during parsing.
    """
    trains = work.table(
        "ingested/trains", "train_no string, file_name string, place string"
    )
    delays = ingested_delays_table(work)
    summaries = ingested_summaries_table(work)

    def stream_pages(in_batches: bool) -> DataFrame:
        row_id = concat_ws("#", "_metadata.file_path", "_metadata.row_index")
        df = stream_parquet(work.spark, landing, schema, in_batches)
        return with_train(df.withColumn("place", row_id))

    def register_first_pages(pages: DataFrame, label: str) -> None:
        order_by = ["stored_at", "file_name", "place"]
        first_pages = first_per_key(
            pages.select("train_no", *order_by), ["train_no"], order_by
        )
        trains.append(
            first_pages.join(trains.read(), "train_no", "left_anti").drop("stored_at"),
            label,
        )

    def parse_batch(pages: DataFrame, label: str) -> None:
        # New pages may have arrived since the backlog was scanned.
        register_first_pages(pages, label)
        with temporary_steps(work.spark) as materialize:
            row_ids = materialize(
                pages.select("place").join(trains.read().select("place"), "place")
            )
            first_pages = with_html(pages.join(row_ids, "place", "left_semi"))
            tables = materialize(
                decode_page_tables(first_pages.select("file_name", "html"))
            )
            delays.append(extract_series_delays(tables), label)
            summaries.append(extract_summary_stops(tables), label)
            quarantine_payloads(get_table_rejects(tables), work, label)

    run_micro_batches(
        stream_pages(in_batches=False).drop("html"),
        work,
        f"first_{job}",
        register_first_pages,
    )
    run_micro_batches(stream_pages(in_batches=True), work, job, parse_batch)
    return delays.read()
