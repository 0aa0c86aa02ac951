"""Storage layers populated by the load.

The input tables are never modified or copied. Each layer is the union of the input data and the
rows added in the workspace.
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tracklag.dataset import Dataset
from tracklag.schemas import DAILY_WEATHER_SCHEMA, FILES_SCHEMA, PAGES_SCHEMA
from tracklag.session import materialize_with_metrics
from tracklag.sources.tables import Table
from tracklag.workspace import Workspace


def page_layer(workspace: Workspace) -> Table:
    """Return the table of fetched pages, stored unmodified."""
    return workspace.table("layers/pages", PAGES_SCHEMA)


def raw_layer(workspace: Workspace) -> Table:
    """Return the table of CSV files extracted from pages, one file per row."""
    return workspace.table("layers/raw", FILES_SCHEMA)


def parsed_layer(workspace: Workspace) -> Table:
    """Return the table of validated CSV files with standard headers, one file per row."""
    return workspace.table("layers/parsed", FILES_SCHEMA)


def weather_layer(workspace: Workspace) -> Table:
    """Return the table of daily weather at each parsed train's origin."""
    return workspace.table("layers/weather", DAILY_WEATHER_SCHEMA)


class Layers:
    """Combined view of the input dataset and workspace additions for the stages of one run."""

    def __init__(self, dataset: Dataset, workspace: Workspace):
        self.data, self.work = dataset, workspace

    def pages(self) -> DataFrame:
        """Return all pages stored so far."""
        return _union_layers(self._given_pages, page_layer(self.work))

    def files(self) -> DataFrame:
        """Return all input, raw and parsed files stored so far."""
        return _union_layers(
            self._given_files, raw_layer(self.work), parsed_layer(self.work)
        )

    # A run only adds new file names, so the duplicate check only needs to run once.

    @cached_property
    def _given_pages(self) -> DataFrame:
        return _exclude_stored_files(
            self.data.table("history_pages"), "file_name", page_layer(self.work)
        )

    @cached_property
    def _given_files(self) -> DataFrame:
        layers = raw_layer(self.work), parsed_layer(self.work)
        return _exclude_stored_files(self.data.table("csv_files"), "file_path", *layers)


def _union_layers(input_df: DataFrame, *layers: Table) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (t.read() for t in layers if t.exists()), input_df
    )


def _exclude_stored_files(input_df: DataFrame, name: str, *layers: Table) -> DataFrame:
    """Drop input files that already exist in a layer, so a stored file is never replaced.

    Duplicates are rare, so names are compared first and full rows are anti-joined only if needed.
    """
    stored_names = [layer.read().select(name) for layer in layers if layer.exists()]
    if not stored_names:
        return input_df
    matching_names = reduce(DataFrame.union, stored_names).join(
        input_df, name, "left_semi"
    )
    duplicates, metrics = materialize_with_metrics(matching_names, n=count("*"))
    return input_df.join(duplicates, name, "left_anti") if metrics["n"] else input_df
