"""Shared model utilities: time-based splitting, fitting, persistence and holdout evaluation."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, avg, col, count, lit, when, zeroifnull

from tracklag.session import new_scratch_path
from tracklag.workspace import Workspace

logger = logging.getLogger("tracklag")

HOLDOUT_START_DATE = date(2024, 7, 1)

# `weathercode` values returned by the weather service.
FOG_CODE = 45
STORM_CODE = 95


@dataclass(frozen=True)
class Backtest:
    """A fitted `model`, its holdout `predictions` and a single-row DataFrame of `errors`.

    The model is None if the training set was empty; predictions then fall back to historical means.
    """

    model: Model | None
    predictions: DataFrame
    errors: DataFrame

    def save(self, workspace: Workspace, name: str) -> DataFrame:
        """Save a new model version, log and store its error metrics, and return the predictions.

        The table `models/<name>/backtest` is written last and records the new `model_path`.
        """
        model_path = None
        if self.model is not None:
            model_path = workspace.path(f"models/{name}/fitted-{uuid.uuid4().hex}")
            self.model.save(model_path)
        record = self.errors.withColumn("model_path", lit(model_path).cast("string"))
        logger.info(
            "%s: %s",
            name,
            workspace.store(f"models/{name}/backtest", record).first().asDict(),
        )
        return self.predictions


def get_saved_model_path(workspace: Workspace, name: str) -> str | None:
    """Return the path of the latest model saved under `name`."""
    return workspace.table(f"models/{name}/backtest").read().first().model_path


def prior_dates_window(*keys: Column | str, last: int | None = None) -> WindowSpec:
    """Return a window over all (or the `last` N) prior rows. `run_date` must be unique per key."""
    start = Window.unboundedPreceding if last is None else -last
    return Window.partitionBy(*keys).orderBy("run_date").rowsBetween(start, -1)


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip `value` to [`low`, `high`] to limit the influence of outliers on a model."""
    value = col(value) if isinstance(value, str) else value
    return when(value < low, low).when(value > high, high).otherwise(value)


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with zero."""
    values = (zeroifnull(feature.cast("double")) for feature in features.values())
    return array(*values).alias("inputs")


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add the `features` vector column that Spark ML expects, from the `feature_array` output."""
    return df.withColumn("features", array_to_vector("inputs"))


def fit(estimator: Estimator, training_df: DataFrame, label: Column) -> Model | None:
    """Fit a model, or return None if the training set is empty."""
    if training_df.isEmpty():
        return None
    model = estimator.fit(
        with_feature_vector(training_df).select("features", label.alias("label"))
    )
    # A newly fitted model serializes its session into every task, which fails once that session
    # has observed metrics. Saving and reloading the model drops the session reference.
    model.save(path := new_scratch_path(training_df.sparkSession, "model"))
    return type(model).load(path)


def compute_mse(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> DataFrame:
    """Return one row with `n_rows` and the mean squared errors of the model and the baseline."""
    return df.agg(
        count("*").alias("n_rows"),
        avg((predicted - actual) ** 2).alias("model_mse"),
        avg((baseline - actual) ** 2).alias("baseline_mse"),
    )
