"""Tests for sketches and models against exact values, simulated effects and holdout data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, posexplode, when

from tests.awkward import BASE_TIMESTAMP, write_tables
from tests.comparison import assert_same_rows, to_tuples, run_sql
from tracklag.analytics.punctuality import compute_daily_station_means
from tracklag.analytics.weather import compare_wet_dry_by_category
from tracklag.dataset import Dataset
from tracklag.models import arrivals, attribution, late_runs, regimes, station_forecast
from tracklag.models.bootstrap import bootstrap_rain_effect
from tracklag.models.moments import Moments
from tracklag.models.regression import WEATHER_TERMS
from tracklag.models.training import HOLDOUT_START_DATE, get_saved_model_path
from tracklag.operators.history import final_delays
from tracklag.queries import models, punctuality
from tracklag.queries.statements import load_statement
from tracklag.session import create_small_dataframe


def get_sql_dataframe(name: str, folder: str) -> pd.DataFrame:
    return run_sql(load_statement(name), folder).to_pandas()


def mean_squared_error(errors) -> float:
    return float(np.mean(np.square(errors.astype(float))))


def read_backtest_errors(work, name: str):
    return work.table(f"models/{name}/backtest").read().drop("model_path")


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    stops = get_sql_dataframe("current_delays", folder).dropna()
    groups = {None: stops.delay_min, **dict(list(stops.groupby("station").delay_min))}
    rows = to_tuples(punctuality.approx_delay_percentiles(spark, folder))
    assert {row[0]: row[1] for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for station, n, *estimates in rows:
        sorted_delays = np.sort(groups[station])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((q - 0.005) * n)
            high = math.ceil((q + 0.005) * n + 1)
            assert (
                sorted_delays[max(low, 1) - 1]
                <= estimate
                <= sorted_delays[min(high, n) - 1]
            )


def test_approx_late_run_counts_are_within_five_percent(spark, larger):
    exact_sql = f"""
        SELECT coalesce(state, '(unknown)') AS region, date_trunc('month', run_date)::DATE AS month,
            count(DISTINCT (train_no, run_date))
        FROM delay_history LEFT JOIN ({load_statement("first_station_per_code")}) ON code = station
        WHERE delay_min > 15 GROUP BY CUBE (region, month)"""
    expected = {row[:2]: row[2] for row in to_tuples(run_sql(exact_sql, larger))}
    estimated = {
        row[:2]: row[2]
        for row in to_tuples(punctuality.approx_late_runs(spark, larger))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_confidence_interval_matches_reference_bootstrap(spark, larger):
    runs = get_sql_dataframe("runs_with_weather", larger).dropna(
        subset="precipitation_sum"
    )
    runs = runs.merge(get_sql_dataframe("distinct_trains", larger), how="left").fillna(
        {"category": ""}
    )
    actual = {
        row[0] or "": row[1:]
        for row in to_tuples(models.rain_effect_interval(spark, larger))
    }
    rng = np.random.default_rng(0)
    for category, group in runs.groupby("category"):
        is_wet = group.precipitation_sum > 0
        wet, dry = (
            group.final_delay[is_wet].to_numpy(),
            group.final_delay[~is_wet].to_numpy(),
        )
        if min(len(wet), len(dry)) >= 200:
            wet_means, dry_means = (
                rng.choice(x, (5000, len(x))).mean(axis=1) for x in (wet, dry)
            )
            effects, row = wet_means - dry_means, actual.pop(category)
            assert row[:3] == pytest.approx(
                (len(wet), len(dry), wet.mean() - dry.mean())
            )
            bounds = np.percentile(effects, [2.5, 97.5])
            assert row[3:] == pytest.approx(bounds, abs=0.3 * effects.std())
    assert not actual


def make_daily_runs(spark, n_runs: int, delay_expr: str, rain_expr: str):
    """Return delay and weather DataFrames with one stop per run, plus an empty trains table."""
    runs = spark.range(n_runs).selectExpr(
        "string(id DIV 500) AS train_no",
        "date_add(DATE '2023-01-01', int(id % 500)) AS run_date",
        "0 AS station_pos",
        f"double({delay_expr}) AS delay_min",
        f"double({rain_expr}) AS precipitation_sum",
    )
    weather = runs.selectExpr("train_no", "run_date AS obs_date", "precipitation_sum")
    trains = create_small_dataframe(spark, [], "train_no string, category string")
    return runs.drop("precipitation_sum"), weather, trains


def test_confidence_interval_for_fractional_delays_is_independent_of_partitioning(
    spark,
):
    delays, *other_tables = make_daily_runs(
        spark, 6000, "id * 37 % 6000 / 100 + id % 2 * 5", "id % 2"
    )
    result, repartitioned_result = (
        bootstrap_rain_effect(
            final_delays(delays).repartition(n), *other_tables
        ).first()
        for n in (1, 7)
    )
    assert result == pytest.approx(repartitioned_result)
    std_error = math.sqrt(2 * 60**2 / 12 / 3000)
    bounds = result.effect - 1.96 * std_error, result.effect + 1.96 * std_error
    assert (result.ci_low, result.ci_high) == pytest.approx(bounds, abs=0.2 * std_error)


def test_correlation_of_nearly_constant_values_is_accurate(spark):
    tables = make_daily_runs(spark, 900, "1e6 + id % 3 / 1000", "1e5 - id % 3 / 1000")
    assert compare_wet_dry_by_category(*tables).first().correlation == pytest.approx(
        -1, abs=1e-6
    )


def test_regression_matches_the_normal_equations(spark, folder):
    runs = (
        get_sql_dataframe("runs_with_weather", folder)
        .dropna(subset=list(WEATHER_TERMS))
        .assign(one=1)
    )
    design = runs[["one", *WEATHER_TERMS, "is_festival"]].to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, runs.final_delay)
    std_errors = np.sqrt(
        rss / (len(runs) - 6) * np.diag(np.linalg.inv(design.T @ design))
    )
    terms = ["intercept", *WEATHER_TERMS, "festival"]
    expected = zip(
        terms, coefficients.tolist(), std_errors.tolist(), [len(runs)] * 6, strict=True
    )
    assert_same_rows(models.weather_delay_regression(spark, folder), expected)


def test_fit_returns_none_for_collinear_features_or_too_few_rows(spark):
    df = spark.range(50).selectExpr(
        "id % 7 y", "id x", "0.1d flat", "id * 0.3d + 1 twin"
    )
    moments = Moments.of(df, df.columns)
    assert moments.fit("y", ["x"]) is not None
    assert moments.fit("y", ["x", "flat"]) is None
    assert moments.fit("y", ["x", "twin"]) is None
    assert Moments.of(df.limit(2), ["y", "x"]).fit("y", ["x"]) is None


def test_classifier_beats_base_rate_and_saved_model_reproduces_predictions(
    spark, larger, work
):
    predictions = models.late_run_classifier(spark, larger, work.folder)
    runs = get_sql_dataframe("final_delays", larger).assign(
        late=lambda df: df.final_delay > 15
    )
    is_holdout = runs.run_date >= HOLDOUT_START_DATE
    actual = predictions.toArrow().to_pandas().merge(runs[is_holdout], how="outer")
    assert (actual.is_late == actual.late).all() and actual.late_probability.between(
        0, 1
    ).all()
    model_mse = mean_squared_error(actual.late_probability - actual.late)
    baseline_mse = mean_squared_error(runs[~is_holdout].late.mean() - actual.late)
    assert model_mse <= 0.9 * baseline_mse
    backtest_metrics = work.table("models/late_runs/backtest").read().first()
    assert backtest_metrics[:3] == pytest.approx((len(actual), model_mse, baseline_mse))

    data = Dataset(spark, larger)
    features = late_runs.build_late_run_features(
        data.runs(), data.weather(), data.table("festivals")
    )
    model = LogisticRegressionModel.load(get_saved_model_path(work, "late_runs"))
    rescored = late_runs.score_late_runs(features, model).where(
        col("run_date") >= HOLDOUT_START_DATE
    )
    assert_same_rows(rescored, predictions)


def test_arrival_model_beats_persistence_baseline(spark, larger, work):
    stops = get_sql_dataframe("current_delays", larger).sort_values("station_pos")
    final_stops = stops.drop_duplicates(["train_no", "run_date"], keep="last")
    expected = (
        stops.drop(final_stops.index)
        .merge(final_stops, on=["train_no", "run_date"])
        .dropna()
    )
    expected = expected[expected.run_date >= HOLDOUT_START_DATE]
    actual = models.arrival_delay_prediction(spark, larger, work.folder).toArrow()
    columns = ["train_no", "run_date", "station_pos_x", "delay_min_x", "delay_min_y"]
    assert_same_rows(actual.select(range(5)), expected[columns].itertuples(index=False))
    actual = actual.to_pandas()
    baseline_mse = mean_squared_error(actual.delay_min - actual.arrival_delay)
    assert actual.predicted_delay.notna().all()
    model_mse = mean_squared_error(actual.predicted_delay - actual.arrival_delay)
    assert model_mse <= 0.97**2 * baseline_mse
    assert_same_rows(
        read_backtest_errors(work, "arrivals"), [(len(actual), model_mse, baseline_mse)]
    )

    data = Dataset(spark, larger)
    features = arrivals.build_arrival_features(data.delays(), data.weather())
    holdout_df = features.where(col("run_date") >= HOLDOUT_START_DATE).dropna(
        subset="arrival_delay"
    )
    model = LinearRegressionModel.load(get_saved_model_path(work, "arrivals"))
    assert_same_rows(
        arrivals.score_arrivals(holdout_df, model), actual.itertuples(index=False)
    )


def test_forecast_beats_station_mean_baseline(spark, larger, work):
    stops = get_sql_dataframe("current_delays", larger).dropna()
    daily = stops.groupby(["station", "run_date"]).delay_min.mean().reset_index()
    training_delays = (
        daily[daily.run_date < HOLDOUT_START_DATE].groupby("station").delay_min
    )
    expected = daily[
        (daily.run_date >= HOLDOUT_START_DATE)
        & (daily.station.map(training_delays.size()) >= 14)
    ]
    actual = models.station_delay_forecast(spark, larger, work.folder).toArrow()
    assert_same_rows(
        actual.drop_columns("forecast_delay"), expected.itertuples(index=False)
    )
    actual = actual.to_pandas()
    baseline_mse = mean_squared_error(
        actual.station.map(training_delays.mean()) - actual.mean_delay
    )
    assert actual.forecast_delay.notna().all()
    model_mse = mean_squared_error(actual.forecast_delay - actual.mean_delay)
    assert model_mse <= 0.98**2 * baseline_mse
    assert_same_rows(
        read_backtest_errors(work, "station_forecast"),
        [(len(actual), model_mse, baseline_mse)],
    )


def test_features_do_not_leak_future_data(spark, awkward):
    data = Dataset(spark, awkward)
    on_cutoff_date = col("run_date") == date(2024, 7, 3)
    on_or_after_cutoff = col("run_date") >= date(2024, 7, 3)

    def assert_no_leakage(build_features, is_future, row_filter):
        perturbed_delay = col("delay_min") + when(is_future, 500).otherwise(0)
        original_features, perturbed_features = (
            to_tuples(
                build_features(delays).where(row_filter).select(posexplode("inputs"))
            )
            for delays in (
                data.delays(),
                data.delays().withColumn("delay_min", perturbed_delay),
            )
        )
        assert original_features
        assert_same_rows(perturbed_features, original_features)

    weather = data.weather()
    festivals = data.table("festivals")
    assert_no_leakage(
        lambda df: late_runs.build_late_run_features(
            final_delays(df), weather, festivals
        ),
        on_or_after_cutoff,
        on_cutoff_date,
    )
    assert_no_leakage(
        lambda df: station_forecast.build_forecast_features(
            compute_daily_station_means(df)
        ),
        on_or_after_cutoff,
        on_cutoff_date,
    )
    is_observed = (
        on_cutoff_date & (col("train_no") == "20002") & (col("station_pos") <= 2)
    )
    assert_no_leakage(
        lambda df: arrivals.build_arrival_features(df, weather),
        on_or_after_cutoff & ~is_observed,
        is_observed,
    )


@pytest.mark.parametrize("first_day", [date(2024, 6, 10), HOLDOUT_START_DATE])
def test_models_handle_constant_or_empty_training_data(spark, tmp_path, first_day):
    history = [
        ("1", first_day + timedelta(n), pos, "AB"[pos], 5.0, n, BASE_TIMESTAMP)
        for n in range(25)
        for pos in (0, 1)
    ]
    folder = write_tables(tmp_path, delay_history=history)
    probabilities = [
        row[-1] for row in to_tuples(models.late_run_classifier(spark, folder))
    ]
    assert probabilities and all(
        0 <= probability <= 0.5 for probability in probabilities
    )
    assert {
        row[-1] for row in to_tuples(models.arrival_delay_prediction(spark, folder))
    } == {5.0}
    assert {
        row[-1] for row in to_tuples(models.station_delay_forecast(spark, folder))
    } <= {5.0}


def test_regime_clusters_are_compact_converged_and_ordered_by_precipitation(
    spark, sample, work
):
    labels = models.weather_regimes(spark, sample, work.folder)
    variables = list(regimes.VARIABLES)
    archive = (
        run_sql("FROM weather_archive", sample).to_pandas().dropna(subset=variables)
    )
    days = archive.merge(labels.toArrow().to_pandas(), how="outer")
    scaled = (days[variables] - days[variables].mean()) / days[variables].std(ddof=0)
    centroids = scaled.groupby(days.regime).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.precipitation_sum.is_monotonic_increasing
    )
    distances = np.square(scaled.to_numpy()[:, None] - centroids.to_numpy()).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == days.regime) >= 0.95
    assert (
        distances[days.index, days.regime].sum()
        <= np.square(scaled.to_numpy()).sum() / 2
    )

    saved_model = regimes.Regimes.load(work)
    assert_same_rows(
        saved_model.label(Dataset(spark, sample).table("weather_archive")), labels
    )


@pytest.mark.parametrize("n_kinds", [1, 3, 5])
def test_each_distinct_weather_vector_gets_its_own_regime(spark, tmp_path, n_kinds):
    rain = [0.0] * 300 + [1e-3, 2e-3, 3e-3, 500.0][: n_kinds - 1]
    archive = [
        (0.0, 0.0, date(2024, 1, 1) + timedelta(n), 0, 0.1, 0.1, 0.1, mm, *[0.1] * 5)
        for n, mm in enumerate(rain)
    ]
    labels = models.weather_regimes(
        spark, write_tables(tmp_path, weather_archive=archive)
    )
    assert [row[-1] for row in sorted(to_tuples(labels))] == [0] * 299 + list(
        range(n_kinds)
    )


def test_attribution_recovers_simulated_effects(spark):
    rng, runs = random.Random(1), []
    for n in range(3000):
        base_delay = 10 * (n % 3)
        rain = rng.choice([0.0, 20.0])
        festival = int(n % 10 == 0)
        congestion = rng.gauss(0, 5)
        delay = (
            base_delay + 0.5 * rain + 12 * festival + 2 * congestion + rng.gauss(0, 0.5)
        )
        day = date(2020, 1, 1) + timedelta(n)
        runs.append(
            (str(base_delay), day, delay, rain, 0, 0, congestion + 0.3 * rain, festival)
        )
    schema = (
        "train_no string, run_date date, final_delay double,"
        " rain double, fog int, storm int, traffic double, festival int"
    )
    actual = (
        attribution.attribute_delays(create_small_dataframe(spark, runs, schema))
        .toArrow()
        .to_pandas()
    )
    assert actual.weather_min.max() == pytest.approx(10, abs=1)
    assert actual.festival_min.max() == pytest.approx(12, abs=1.5)
    assert actual.habit_min.to_numpy() == pytest.approx(
        actual.train_no.astype(float), abs=1.5
    )
    assert actual.traffic_min.std() == pytest.approx(10, abs=0.5)
    assert actual.unexplained_min.std() == pytest.approx(0.5, abs=0.1)


def test_attributed_minutes_sum_to_final_delay_and_shares_sum_to_one(spark, folder):
    actual = models.delay_cause_attribution(spark, folder).toArrow()
    assert_same_rows(
        actual.select(range(3)), run_sql(load_statement("final_delays"), folder)
    )
    actual = actual.to_pandas()
    minutes = actual.filter(like="_min")
    shares = actual.filter(like="_share")
    assert minutes.sum(axis=1, skipna=False).to_numpy() == pytest.approx(
        actual.final_delay
    )
    is_delayed = actual.final_delay > 0
    assert shares[is_delayed].sum(axis=1).to_numpy() == pytest.approx(1)
    assert (shares[is_delayed] >= 0).all(axis=None) and shares[~is_delayed].isna().all(
        axis=None
    )
