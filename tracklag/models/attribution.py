"""Attribute each run's delay to its likely causes.

The attribution is statistical: it reflects within-train associations with delay and does not
establish causation for any individual run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tracklag.models.moments import Moments
from tracklag.models.training import FOG_CODE, STORM_CODE
from tracklag.operators.festivals import with_festival_flag
from tracklag.operators.history import RUN_KEY, filter_reported_delays
from tracklag.operators.packing import pack_rows, unpack_rows
from tracklag.operators.weather import unpack_with_local_weather
from tracklag.session import materialize, materialize_with_metrics, get_sort_task_count

CAUSES = ("weather", "festival", "traffic", "habit", "unexplained")
_WEATHER_TERMS = ("rain", "fog", "storm")
_EXTERNAL_TERMS = (*_WEATHER_TERMS, "festival")


def compute_run_exposures(
    delays: DataFrame, stations: DataFrame, archive: DataFrame, festivals: DataFrame
) -> DataFrame:
    """Compute each run's `final_delay` and its exposures at the stations where it reported.

    `rain` is the total precipitation in mm at those stations, and `fog` and `storm` count the
    stations affected. `traffic` is the mean excess delay of all other trains there that day.
    """
    # Visits are shuffled by station and then back by train, packed by month for both shuffles.
    pack_keys = ["train_no", "station", "month"]
    mean_delay = avg("delay").over(Window.partitionBy("train_no", "station"))
    visits = (
        filter_reported_delays(delays)
        .groupBy(*RUN_KEY, "station")
        .agg(
            F.max("station_pos").alias("station_pos"),
            max_by("delay_min", "station_pos").alias("delay"),
        )
        .withColumns({"usual": mean_delay, "month": trunc("run_date", "month")})
    )
    n_visits = zeroifnull(F.sum(array_size("days.run_date")))
    packed, metrics = materialize_with_metrics(
        pack_rows(visits, [*pack_keys, "usual"]), n=n_visits
    )
    n_tasks = get_sort_task_count(delays.sparkSession, metrics["n"])
    weather_columns = ["precipitation_sum", "weathercode"]
    visit_weather = unpack_with_local_weather(
        packed, stations, archive, weather_columns, n_tasks
    )

    # Leave-one-out mean: subtract the run's own excess from the station total to avoid a self-join.
    day_window = Window.partitionBy("station", "month", "run_date")
    excess = expr("delay - usual")
    others_excess = try_divide(
        F.sum(excess).over(day_window) - excess, count("*").over(day_window) - 1
    )
    visit_exposures = visit_weather.withColumn("others", others_excess).drop("usual")
    weather_code = col("weathercode")
    runs = (
        unpack_rows(
            pack_rows(visit_exposures, pack_keys).repartition(n_tasks, "train_no")
        )
        .groupBy(RUN_KEY)
        .agg(
            max_by("delay", "station_pos").alias("final_delay"),
            F.sum(greatest("precipitation_sum", lit(0.0))).alias("rain"),
            count_if(weather_code == FOG_CODE).alias("fog"),
            count_if(weather_code == STORM_CODE).alias("storm"),
            avg(zeroifnull("others")).alias("traffic"),
        )
    )
    flagged = with_festival_flag(runs, festivals)
    return flagged.withColumn("festival", col("is_festival").cast("int")).drop(
        "is_festival"
    )


def attribute_delays(exposures: DataFrame) -> DataFrame:
    """Compute `<cause>_min` (minutes) and `<cause>_share` per run for each of `CAUSES`.

    Weather and festivals are attributed first because they also delay other trains; traffic gets
    only its residual effect. Habit is the train's mean delay without weather or festival effects.
    The minutes sum to the final delay. Shares are normalized over the positive contributions
    and are null unless the final delay is positive.
    """
    train_window = Window.partitionBy("train_no")
    columns = ["final_delay", *_EXTERNAL_TERMS, "traffic"]
    centred = [
        (col(name) - avg(name).over(train_window)).alias(name) for name in columns
    ]
    runs = materialize(exposures.withColumn("centred", struct(*centred)))

    moments = Moments.of(runs.select("centred.*"), columns)
    *weather_slopes, festival_slope = moments.slopes(
        "final_delay", _EXTERNAL_TERMS
    ).tolist()
    traffic_slope = moments.slopes("final_delay", [*_EXTERNAL_TERMS, "traffic"])[
        -1
    ].item()
    expected_traffic = _weighted_sum(
        [f"centred.{term}" for term in _EXTERNAL_TERMS],
        moments.slopes("traffic", _EXTERNAL_TERMS).tolist(),
    )

    delay = col("final_delay")
    weather_effect = _weighted_sum(_WEATHER_TERMS, weather_slopes)
    festival_effect = festival_slope * col("festival")
    contributions = runs.select(
        *RUN_KEY,
        delay,
        weather_effect.alias("weather_min"),
        festival_effect.alias("festival_min"),
        (traffic_slope * (col("centred.traffic") - expected_traffic)).alias(
            "traffic_min"
        ),
        avg(delay - weather_effect - festival_effect)
        .over(train_window)
        .alias("habit_min"),
    ).withColumn(
        "unexplained_min", delay - sum(col(f"{cause}_min") for cause in CAUSES[:-1])
    )

    positive_minutes = {cause: greatest(f"{cause}_min", lit(0.0)) for cause in CAUSES}
    total = when(delay > 0, sum(positive_minutes.values()))
    return contributions.withColumns(
        {
            f"{cause}_share": try_divide(value, total)
            for cause, value in positive_minutes.items()
        }
    )


def _weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return sum(
        col(name) * weight for name, weight in zip(columns, weights, strict=True)
    )
