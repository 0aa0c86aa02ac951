"""Forecast each station's mean delay one day ahead."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_add,
    date_diff,
    lit,
    weekday,
    when,
    zeroifnull,
)

from tracklag.models import training
from tracklag.models.training import Backtest, clip, prior_dates_window
from tracklag.session import materialize, get_sort_task_count


def build_forecast_features(station_days: DataFrame) -> DataFrame:
    """Build `inputs` for each row of `compute_daily_station_means`, using prior dates only.

    To forecast a future day, pass it with a null `mean_delay`.
    """
    historical_mean = avg("mean_delay").over(prior_dates_window("station"))
    days = station_days.withColumn("usual", historical_mean).withColumn(
        "surprise", clip(col("mean_delay") - col("usual"), -120, 120)
    )
    network_deviations = materialize(
        days.groupBy(date_add("run_date", 1).alias("run_date")).agg(
            avg("surprise").alias("network_yesterday")
        )
    )

    def smoothed_deviation(window: WindowSpec) -> Column:
        return F.sum("surprise").over(window) / (count("surprise").over(window) + 1)

    previous_row_window = prior_dates_window("station", last=1)
    days_since_previous = date_diff(
        "run_date", F.max("run_date").over(previous_row_window)
    )
    features = {
        "usual": col("usual"),
        "last_day": smoothed_deviation(previous_row_window) / days_since_previous,
        "last_7": smoothed_deviation(prior_dates_window("station", last=7)),
        "last_28": smoothed_deviation(prior_dates_window("station", last=28)),
        "last_90": smoothed_deviation(prior_dates_window("station", last=90)),
        "this_weekday": smoothed_deviation(
            prior_dates_window("station", weekday("run_date"))
        ),
        "any_weekday": smoothed_deviation(prior_dates_window("station")),
        "network_yesterday": col("network_yesterday"),
    }
    # Broadcast the network aggregate (only one row per date) to avoid shuffling the station rows.
    return days.join(broadcast(network_deviations), "run_date", "left").select(
        "station", "run_date", "mean_delay", "usual", training.feature_array(features)
    )


def score_forecasts(
    features: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Return `forecast_delay` per station and day: the historical mean plus predicted deviation."""
    if model is None:
        scored, deviation = features, lit(0.0)
    else:
        scored = model.transform(training.with_feature_vector(features))
        deviation = col("prediction")
    forecast = (zeroifnull("usual") + deviation).alias("forecast_delay")
    return scored.select(*features.columns, forecast).drop("usual", "inputs")


def backtest_forecasts(
    station_days: DataFrame,
    holdout_start: date = training.HOLDOUT_START_DATE,
    min_days: int = 14,
) -> Backtest:
    """Fit a pooled linear model and evaluate it on stations with at least `min_days` training days.

    The baseline is each station's mean over its training dates. The features are much larger than
    the underlying daily means, so they are computed on demand and never materialized.
    """
    is_holdout = col("run_date") >= holdout_start
    actual = col("mean_delay")
    training_delay = when(~is_holdout, actual)
    window = Window.partitionBy("station")
    days = materialize(station_days)
    days = days.repartition(
        get_sort_task_count(days.sparkSession, days.count()), "station"
    )
    days = days.sortWithinPartitions("station", "run_date").persist()
    try:
        training_df = build_forecast_features(days.filter(~is_holdout)).dropna(
            subset="usual"
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        model = training.fit(estimator, training_df, actual - col("usual"))

        features = build_forecast_features(days).withColumns(
            {
                "n_learned": count(training_delay).over(window),
                "baseline": avg(training_delay).over(window),
            }
        )
        holdout_df = features.filter(is_holdout & (col("n_learned") >= min_days))
        scored = materialize(score_forecasts(holdout_df, model))
    finally:
        days.unpersist()
    errors = training.compute_mse(
        scored, actual, col("forecast_delay"), col("baseline")
    )
    return Backtest(model, scored.drop("n_learned", "baseline"), errors)
