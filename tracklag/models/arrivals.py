"""Predict a running train's arrival delay at its final stop."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, sqrt, try_divide, when, zeroifnull

from tracklag.models import training
from tracklag.models.training import Backtest, clip, prior_dates_window
from tracklag.operators.history import (
    ROUTE_STOP,
    RUN_KEY,
    STOP_KEY,
    filter_reported_delays,
    with_weather,
)
from tracklag.session import materialize

WEATHER_FEATURES = ("precipitation_sum", "weathercode")


def build_arrival_features(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Build `inputs` for each reported stop before a run's last, with `arrival_delay` if known.

    Features use the run's reports up to that stop and the remaining route's history on prior dates.
    """
    return _with_features(materialize(_build_stop_records(delays, weather)))


def _build_stop_records(delays: DataFrame, weather: DataFrame) -> DataFrame:
    """Return reported non-final stops with prior-date totals, far smaller to store than `inputs`."""
    run_window = Window.partitionBy(RUN_KEY).orderBy("station_pos")
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    labeled = delays.withColumns(
        {
            "arrival_delay": last("delay_min").over(full_run_window),
            "stops_left": last("station_pos").over(full_run_window)
            - col("station_pos"),
        }
    )
    stops = with_weather(
        filter_reported_delays(labeled).filter(col("stops_left") > 0), weather
    )

    gain = col("arrival_delay") - col("delay_min")
    prior_window = prior_dates_window(*ROUTE_STOP)
    return stops.repartition("train_no").withColumns(
        {
            "total_gain": F.sum(gain).over(prior_window),
            "n_gains": count(gain).over(prior_window),
            "total_delay": F.sum("delay_min").over(prior_window),
            "n_calls": count("delay_min").over(prior_window),
        }
    )


def _with_features(records: DataFrame) -> DataFrame:
    history = records.withColumn(
        "usual_gain", zeroifnull("total_gain") / (col("n_gains") + 2)
    )
    excess = col("delay_min") - try_divide("total_delay", "n_calls")
    stops_left = col("stops_left")
    features = {
        "usual_gain": col("usual_gain"),
        "stops_left": stops_left,
        "excess": excess,
        "small_excess": clip(excess, -30, 30),
        "excess_ahead": excess * sqrt(stops_left),
        "small_excess_ahead": clip(excess, -30, 30) * sqrt(stops_left),
        "rain_ahead": clip("precipitation_sum", 0, 100) * stops_left,
        "fog_ahead": when(col("weathercode") == training.FOG_CODE, stops_left),
        "storm_ahead": when(col("weathercode") == training.STORM_CODE, stops_left),
    }
    return history.select(
        *STOP_KEY,
        "delay_min",
        "arrival_delay",
        "usual_gain",
        training.feature_array(features)
    )


def score_arrivals(
    features: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Return each stop's `predicted_delay` on arrival: the current delay plus the expected gain."""
    if model is None:
        scored, gain = features, col("usual_gain")
    else:
        scored = model.transform(training.with_feature_vector(features))
        gain = col("prediction")
    predicted = (col("delay_min") + gain).alias("predicted_delay")
    return scored.select(*STOP_KEY, "delay_min", "arrival_delay", predicted)


def backtest_arrivals(
    delays: DataFrame,
    weather: DataFrame,
    holdout_start: date = training.HOLDOUT_START_DATE,
) -> Backtest:
    """Backtest a linear model fit on pre-holdout runs. The baseline predicts no change in delay."""
    features = build_arrival_features(delays, weather).dropna(subset="arrival_delay")
    is_holdout = col("run_date") >= holdout_start
    arrival_delay = col("arrival_delay")
    current_delay = col("delay_min")

    estimator = LinearRegression(solver="normal", regParam=1e-3)
    model = training.fit(
        estimator, features.filter(~is_holdout), arrival_delay - current_delay
    )
    predictions = score_arrivals(features.filter(is_holdout), model)
    errors = training.compute_mse(
        predictions, arrival_delay, col("predicted_delay"), current_delay
    )
    return Backtest(model, predictions, errors)
