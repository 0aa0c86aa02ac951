"""Queries that fit models to estimate effects and predict delays."""

from pyspark.sql import DataFrame, SparkSession

from tracklag.analytics.punctuality import compute_daily_station_means
from tracklag.dataset import Dataset
from tracklag.models import arrivals, late_runs, regression
from tracklag.models.attribution import attribute_delays, compute_run_exposures
from tracklag.models.bootstrap import bootstrap_rain_effect
from tracklag.models.regimes import fit_regimes
from tracklag.models.station_forecast import backtest_forecasts
from tracklag.operators.history import RUN_KEY
from tracklag.workspace import Workspace


def rain_effect_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate extra delay on wet days by train category, with a 95% bootstrap interval."""
    dataset = Dataset(spark, folder)
    return bootstrap_rain_effect(
        dataset.runs(), dataset.weather("precipitation_sum"), dataset.trains()
    )


def weather_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effects of rain, heat, wind, humidity and festivals on run delay in minutes."""
    dataset = Dataset(spark, folder)
    weather_df = dataset.weather(*regression.WEATHER_TERMS)
    return regression.estimate_weather_effects(
        dataset.runs(), weather_df, dataset.table("festivals")
    )


def train_rain_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Regress delay on precipitation for each train."""
    dataset = Dataset(spark, folder)
    return regression.fit_rain_slopes(
        dataset.runs(), dataset.weather("precipitation_sum")
    )


def late_run_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict each held-out run's probability of ending late; save the model and metrics."""
    dataset = Dataset(spark, folder)
    weather_df = dataset.weather(*late_runs.WEATHER_INPUTS)
    backtest = late_runs.backtest_late_runs(
        dataset.runs(), weather_df, dataset.table("festivals")
    )
    return backtest.save(Workspace.at(spark, output), "late_runs")


def arrival_delay_prediction(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict arrival delay at each stop of each held-out run; save the model and metrics."""
    dataset = Dataset(spark, folder)
    weather_df = dataset.weather(*arrivals.WEATHER_FEATURES)
    backtest = arrivals.backtest_arrivals(dataset.delays(by=RUN_KEY), weather_df)
    return backtest.save(Workspace.at(spark, output), "arrivals")


def station_delay_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Forecast day-ahead mean delay per station on held-out dates; save the model and metrics."""
    backtest = backtest_forecasts(
        compute_daily_station_means(Dataset(spark, folder).delays())
    )
    return backtest.save(Workspace.at(spark, output), "station_forecast")


def weather_regimes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster archive days into five weather regimes; save the scaling parameters and centroids."""
    archive_df = Dataset(spark, folder).table("weather_archive")
    model = fit_regimes(archive_df)
    model.save(Workspace.at(spark, output))
    return model.label(archive_df)


def delay_cause_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each run's delay to route weather, festivals, other trains and baseline delay."""
    dataset = Dataset(spark, folder)
    archive_df = dataset.table("weather_archive")
    festivals_df = dataset.table("festivals")
    return attribute_delays(
        compute_run_exposures(
            dataset.delays(), dataset.stations(), archive_df, festivals_df
        )
    )
