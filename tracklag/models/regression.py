"""Linear regressions of a run's final delay on the weather."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, try_divide, var_pop

from tracklag.functions.measures import correlation, varies
from tracklag.models.moments import Moments
from tracklag.operators.festivals import with_festival_flag
from tracklag.operators.history import with_weather
from tracklag.session import create_small_dataframe

WEATHER_TERMS = ("precipitation_sum", "temp_mean", "wind_speed", "humidity")


def estimate_weather_effects(
    runs: DataFrame, weather: DataFrame, festivals: DataFrame
) -> DataFrame:
    """Estimate minutes of delay per unit of each term by ordinary least squares over all trains."""
    complete_runs = with_weather(runs, weather.dropna(subset=WEATHER_TERMS), "inner")
    observations = with_festival_flag(complete_runs, festivals).withColumn(
        "festival", col("is_festival").cast("double")
    )
    terms = [*WEATHER_TERMS, "festival"]
    moments = Moments.of(observations, ["final_delay", *terms])
    fit = moments.fit("final_delay", terms) or [(None, None)] * (len(terms) + 1)
    return create_small_dataframe(
        runs.sparkSession,
        [
            (term, *estimate, moments.n)
            for term, estimate in zip(["intercept", *terms], fit, strict=True)
        ],
        "term string, coefficient double, std_error double, n_runs bigint",
    )


def fit_rain_slopes(
    runs: DataFrame, weather: DataFrame, min_runs: int = 30
) -> DataFrame:
    """Fit a least squares line of final delay on precipitation per train in one aggregation."""
    delay, rain = "final_delay", "precipitation_sum"
    slope = try_divide(covar_pop(delay, rain), var_pop(rain))
    return (
        with_weather(runs, weather.dropna(subset=rain), "inner")
        .groupBy("train_no")
        .agg(
            count("*").alias("n_runs"),
            slope.alias("slope"),
            (avg(delay) - slope * avg(rain)).alias("intercept"),
            (correlation(delay, rain) ** 2).alias("r_squared"),
            varies(rain).alias("rain_varies"),
        )
        .filter((col("n_runs") >= min_runs) & col("rain_varies"))
        .drop("rain_varies")
    )
