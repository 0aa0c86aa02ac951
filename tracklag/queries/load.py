"""Queries that run the load pipeline end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics.quality import check_study_readiness
from tracklag.dataset import Dataset
from tracklag.operators.csv_tree import explode_cells
from tracklag.operators.wide import every_metric
from tracklag.plans import publish
from tracklag.plans.exchange import export_files
from tracklag.plans.fetch import fetch_pages
from tracklag.plans.layers import Layers, raw_layer
from tracklag.plans.load import run_load
from tracklag.plans.parse import extract_pages, parse_pages
from tracklag.plans.weather import build_weather
from tracklag.session import create_small_dataframe
from tracklag.sources.inputs import read_input
from tracklag.workspace import Workspace


def _open_layers(spark: SparkSession, folder: str, output: str | None) -> Layers:
    return Layers(Dataset(spark, folder), Workspace.at(spark, output))


def full_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run all four stages and return control totals for the published tables."""
    workspace = Workspace.at(spark, output)
    run_load(spark, folder, workspace.folder)
    return publish.published_totals(workspace)


def load_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all four stages and return the quarantined records with their rejection reasons."""
    workspace = Workspace.at(spark, output)
    run_load(spark, folder, workspace.folder)
    return workspace.rejects()


def publish_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all four stages and check consistency across the published tables for each train."""
    workspace = Workspace.at(spark, output)
    run_load(spark, folder, workspace.folder)
    published_dfs = (publish.published(workspace, name) for name in publish.TABLE_NAMES)
    return check_study_readiness(*published_dfs, Dataset(spark, folder).trains())


def fetch_stage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store newly downloaded pages and return the fetch status of every listed train."""
    return fetch_pages(_open_layers(spark, folder, output)).rows


def fetch_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store newly downloaded pages and count trains by status."""
    counts = fetch_pages(_open_layers(spark, folder, output)).counts
    return create_small_dataframe(
        spark, list(counts.items()), "status string, n_trains bigint"
    )


def pages_to_raw_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each unparsed page's two tables to `raw_csv/<train_no>/` and list the new files."""
    workspace = Workspace.at(spark, output)
    files_df = extract_pages(Layers(Dataset(spark, folder), workspace)).files
    export_files(raw_layer(workspace).read(), workspace.folder, workspace)
    return files_df.drop("file_path", "body")


def parse_stage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Populate the raw and parsed layers and return the status per train and file type."""
    return parse_pages(_open_layers(spark, folder, output)).rows


def parse_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Populate the raw and parsed layers and count the saved, existing and invalid files."""
    counts = parse_pages(_open_layers(spark, folder, output)).counts
    return create_small_dataframe(
        spark, list(counts.items()), "status string, n_files bigint"
    )


def scan_mixed_header_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Explode readable CSV files to one row per cell, using each file's own header."""
    return explode_cells(read_input(spark, folder, "csv_files"))


def weather_stage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and return the daily weather at each parsed train's origin."""
    return build_weather(_open_layers(spark, folder, output)).rows


def publish_stage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the three tables and count their files, skipped files and rows."""
    files_df = read_input(spark, folder, "csv_files")
    return publish.publish_tables(files_df, Workspace.at(spark, output)).rows


def _publish_table(
    spark: SparkSession, folder: str, output: str | None, name: str
) -> DataFrame:
    workspace = Workspace.at(spark, output)
    publish.publish_tables(read_input(spark, folder, "csv_files"), workspace, [name])
    return publish.published(workspace, name)


def publish_delays(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return the long-format delay table, unpivoted from all parsed series."""
    return _publish_table(spark, folder, output, "time_series")


def publish_summaries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the summaries, unioned by column name; return one row per summary row and metric."""
    workspace = Workspace.at(spark, output)
    summaries_df = _publish_table(spark, folder, workspace.folder, "primary")
    return every_metric(summaries_df, publish.published_metrics(workspace)).select(
        "file_path", "row_pos", "metric", "train_no", "station", "avg_delay_min", "n"
    )


def publish_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish and return the weather table as the union of all weather files."""
    return _publish_table(spark, folder, output, "weather")
