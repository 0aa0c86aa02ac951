"""Predict the probability that a run ends late, using data available on the morning of the run."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    dayofyear,
    lit,
    log,
    log1p,
    sin,
    weekday,
    zeroifnull,
)

from tracklag.functions.measures import LATE_THRESHOLD_MINUTES, is_late
from tracklag.models import training
from tracklag.models.training import Backtest, clip, prior_dates_window
from tracklag.operators.festivals import with_festival_flag
from tracklag.operators.history import RUN_KEY, with_weather
from tracklag.session import materialize

WEATHER_INPUTS = ("precipitation_sum", "wind_speed", "weathercode")


def build_late_run_features(
    runs: DataFrame, weather: DataFrame, festivals: DataFrame
) -> DataFrame:
    """Build each run's `inputs` using only that day's conditions and the train's prior runs.

    To score a run that has not ended, pass it with a null `final_delay`.
    """
    late = is_late("final_delay").cast("int")
    margin = clip(col("final_delay") - LATE_THRESHOLD_MINUTES, -45, 45)
    prior_window = prior_dates_window("train_no")
    recent_window = prior_dates_window("train_no", last=30)

    def smoothed_late_rate(window: WindowSpec) -> Column:
        return (zeroifnull(F.sum(late).over(window)) + 0.5) / (
            count(late).over(window) + 1
        )

    def log_odds(rate: Column) -> Column:
        return log(rate / (1 - rate))

    season_angle = 2 * math.pi * dayofyear("run_date") / 365.25
    features = {
        "late_ever": log_odds(smoothed_late_rate(prior_window)),
        "late_lately": log_odds(smoothed_late_rate(recent_window)),
        "margin_ever": avg(margin).over(prior_window),
        "margin_lately": avg(margin).over(recent_window),
        "margin_last_run": avg(margin).over(prior_dates_window("train_no", last=1)),
        "rain": log1p(clip("precipitation_sum", 0, 300)),
        "wind": clip("wind_speed", 0, 120),
        "fog": col("weathercode") == training.FOG_CODE,
        "storm": col("weathercode") == training.STORM_CODE,
        "no_weather": col("precipitation_sum").isNull(),
        "festival": col("is_festival"),
        "weekend": weekday("run_date") >= 5,
        "season_sine": sin(season_angle),
        "season_cosine": cos(season_angle),
    }
    return with_festival_flag(with_weather(runs, weather), festivals).select(
        *RUN_KEY,
        is_late("final_delay").alias("is_late"),
        smoothed_late_rate(prior_window).alias("past_late_share"),
        training.feature_array(features),
    )


def score_late_runs(
    features: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Predict each run's `late_probability`."""
    if model is None:
        scored = features
        probability = col("past_late_share")
    else:
        scored = model.transform(training.with_feature_vector(features))
        probability = vector_to_array("probability")[1]
    return scored.select(*RUN_KEY, "is_late", probability.alias("late_probability"))


def backtest_late_runs(
    runs: DataFrame,
    weather: DataFrame,
    festivals: DataFrame,
    holdout_start: date = training.HOLDOUT_START_DATE,
) -> Backtest:
    """Backtest a logistic regression fit on pre-holdout runs. The baseline is their late rate."""
    features = materialize(build_late_run_features(runs, weather, festivals))
    is_holdout = col("run_date") >= holdout_start
    training_df = features.filter(~is_holdout)
    label = col("is_late").cast("double")

    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
    )
    model = training.fit(estimator, training_df, label)
    predictions = score_late_runs(features.filter(is_holdout), model)
    baseline = lit(training_df.agg(avg(label)).first()[0])
    errors = training.compute_mse(predictions, label, col("late_probability"), baseline)
    return Backtest(model, predictions, errors)
