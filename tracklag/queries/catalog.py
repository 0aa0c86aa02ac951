"""Queries on the train catalogs and the downloads derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.dataset import Dataset
from tracklag.operators.catalog import (
    audit_catalogs,
    explode_catalog_entries,
    get_catalog_rejects,
    build_history_requests,
)
from tracklag.operators.responses import classify_attempts
from tracklag.plans.fetch import post_page_requests
from tracklag.plans.layers import Layers
from tracklag.session import materialize
from tracklag.workspace import Workspace


def flatten_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one row per catalog entry in file order, and quarantine malformed input."""
    catalogs = Dataset(spark, folder).catalogs()
    Workspace.at(spark, output).quarantine("catalog", get_catalog_rejects(catalogs))
    return explode_catalog_entries(catalogs)


def distinct_trains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name and category from the last catalog entry for each train number."""
    return Dataset(spark, folder).trains()


def catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each catalog parses, declares the correct total and contributes entries."""
    return audit_catalogs(Dataset(spark, folder).catalogs())


def page_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each train's history URL and file name, storing pending requests for the downloader."""
    dataset = Dataset(spark, folder)
    workspace = Workspace.at(spark, output)
    requests = materialize(
        build_history_requests(dataset.trains(), Layers(dataset, workspace).pages())
    )
    post_page_requests(requests.filter("pending"), workspace)
    return requests


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page and weather responses as successful, redirected or failed, numbered per train."""
    dataset = Dataset(spark, folder)
    return classify_attempts(
        dataset.table("page_responses"), dataset.table("weather_responses")
    )
