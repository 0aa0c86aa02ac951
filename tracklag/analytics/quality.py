"""Data quality checks for the completeness and validity of the history tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    expr,
    floor,
    lag,
    lead,
    lit,
    pmod,
    struct,
    transform,
    weekday,
    when,
)

from tracklag.operators.history import (
    RUN_KEY,
    STOP_KEY,
    WEATHER_KEY,
    deduplicate_by_train,
)
from tracklag.schemas import CONTINUOUS_MEASURES, MEASURES
from tracklag.session import materialize


def find_weather_gaps(delay_history: DataFrame, train_weather: DataFrame) -> DataFrame:
    """Find date ranges with no weather data between each train's first and last run."""
    # Add a sentinel day at each end of a train's date range so every gap lies between two rows.
    sentinel_dates = array(
        date_sub(F.min("run_date"), 1), date_add(F.max("run_date"), 1)
    )
    sentinels = (
        delay_history.groupBy("train_no")
        .agg(sentinel_dates.alias("outside"))
        .select("train_no", explode("outside").alias("day"), lit(1).alias("fence"))
    )
    weather_days = train_weather.select(*WEATHER_KEY, lit(0)).distinct()
    train_window = Window.partitionBy("train_no").orderBy("day", "fence")
    days = sentinels.union(weather_days).withColumns(
        {
            "next_day": lead("day").over(train_window),
            "inside": F.sum("fence").over(train_window) == 1,
        }
    )
    n_days = date_diff("next_day", "day") - 1
    return days.filter(col("inside") & (n_days > 0)).select(
        "train_no",
        date_add("day", 1).alias("start_date"),
        date_sub("next_day", 1).alias("end_date"),
        n_days.alias("n_days"),
    )


def weather_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each daily weather validation rule, keyed by name."""
    temp_min = col("temp_min")
    temp_mean = col("temp_mean")
    temp_max = col("temp_max")
    precipitation = col("precipitation_sum")
    rain = col("rain_sum")
    return {
        "missing_value": reduce(or_, (col(measure).isNull() for measure in MEASURES)),
        "temp_order": (temp_min > temp_mean)
        | (temp_min > temp_max)
        | (temp_mean > temp_max),
        "negative_precipitation": (precipitation < 0) | (rain < 0),
        "rain_over_precipitation": rain > precipitation,
        "gust_below_wind": col("wind_gust") < col("wind_speed"),
        "humidity_range": ~col("humidity").between(0, 100),
    }


def find_weather_violations(weather: DataFrame) -> DataFrame:
    """Return one row per train, day and violated `rule` from `weather_violation_conditions`."""
    violations = array(
        *(
            when(condition, rule)
            for rule, condition in weather_violation_conditions().items()
        )
    )
    return weather.select(*WEATHER_KEY, explode(violations).alias("rule")).dropna(
        subset="rule"
    )


def compare_weather_tables(served: DataFrame, archived: DataFrame) -> DataFrame:
    """Compare two daily weather tables on their overlapping days, per train and `measure`.

    `mean_difference` is the mean of `served` minus `archived`.
    """
    joined = served.alias("served").join(archived.alias("archived"), WEATHER_KEY)
    differences = [
        (col(f"served.{measure}") - col(f"archived.{measure}")).alias(measure)
        for measure in CONTINUOUS_MEASURES
    ]
    return (
        joined.unpivot("train_no", differences, "measure", "difference")
        .dropna(subset="difference")
        .groupBy("train_no", "measure")
        .agg(
            count("*").alias("n_days"),
            avg("difference").alias("mean_difference"),
            F.max(F.abs("difference")).alias("largest_difference"),
        )
    )


def compute_train_coverage(delays: DataFrame, trains: DataFrame) -> DataFrame:
    """Compute run counts, longest gap and days behind the latest run for trains in either input."""
    gap_days = date_diff(
        "run_date",
        lag("run_date").over(Window.partitionBy("train_no").orderBy("run_date")),
    )
    coverage = materialize(
        delays.groupBy(RUN_KEY)
        .agg((count("delay_min") == 0).alias("silent"))
        .withColumn("gap", gap_days)
        .groupBy("train_no")
        .agg(
            count("*").alias("n_runs"),
            count_if("silent").alias("n_silent_runs"),
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    latest_date = coverage.agg(F.max("last_date")).scalar()
    listed_trains = trains.select("train_no", lit(True).alias("listed"))
    return (
        listed_trains.join(coverage, "train_no", "full")
        .fillna({"listed": False, "n_runs": 0, "n_silent_runs": 0})
        .withColumn("days_behind", date_diff(latest_date, "last_date"))
    )


def interpolated_delays(delays: DataFrame) -> DataFrame:
    """Return stops with missing delays, linearly interpolated from the run's nearest reports."""
    run_window = Window.partitionBy(RUN_KEY).orderBy("station_pos")
    report = when(col("delay_min").isNotNull(), struct("station_pos", "delay_min"))
    with_neighbours = delays.withColumn("report", report).withColumns(
        {
            "before": expr("lag(report) IGNORE NULLS").over(run_window),
            "after": expr("lead(report) IGNORE NULLS").over(run_window),
        }
    )
    prev_report = col("before")
    next_report = col("after")
    delay_change = next_report["delay_min"] - prev_report["delay_min"]
    start_pos = prev_report["station_pos"].cast("double")
    delay_offset = (
        delay_change
        * (col("station_pos") - start_pos)
        / (next_report["station_pos"] - start_pos)
    )
    return with_neighbours.filter(col("delay_min").isNull()).select(
        *STOP_KEY,
        "station",
        prev_report["station_pos"].alias("before_pos"),
        next_report["station_pos"].alias("after_pos"),
        (prev_report["delay_min"] + delay_offset).alias("estimated_delay"),
    )


def infer_weekly_patterns(
    runs: DataFrame, declared_frequencies: DataFrame
) -> DataFrame:
    """Infer each train's regular `weekdays` and compare them with its runs and `declared_per_week`.

    A weekday (Monday = 1) is regular if the train ran on more than half of its occurrences between
    the first and last run.
    """
    weekday_counts = array(*(count_if(weekday("run_date") == day) for day in range(7)))
    trains = runs.groupBy("train_no").agg(
        count("*").alias("n_running_days"),
        weekday(F.min("run_date")).alias("first_weekday"),
        date_diff(F.max("run_date"), F.min("run_date")).alias("span"),
        weekday_counts.alias("per_weekday"),
    )

    def build_weekday_stats(n_runs: Column, day: Column) -> Column:
        n_dates = floor((col("span") - pmod(day - col("first_weekday"), 7)) / 7) + 1
        return struct(
            (day + 1).alias("day"), n_runs.alias("runs"), n_dates.alias("dates")
        )

    def sum_regular(field: str) -> Column:
        return aggregate(
            f"regular.{field}", lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    regular_days = F.filter(
        transform("per_weekday", build_weekday_stats),
        lambda w: 2 * w["runs"] > w["dates"],
    )
    return (
        trains.withColumn("regular", regular_days)
        .join(declared_frequencies, "train_no", "left")
        .select(
            "train_no",
            "n_running_days",
            col("regular.day").alias("weekdays"),
            (sum_regular("dates") - sum_regular("runs")).alias("n_missed"),
            (col("n_running_days") - sum_regular("runs")).alias("n_extra"),
            "declared_per_week",
            (col("declared_per_week") == array_size("regular")).alias(
                "frequency_matches"
            ),
        )
    )


def check_study_readiness(
    summaries: DataFrame, delays: DataFrame, weather: DataFrame, trains: DataFrame
) -> DataFrame:
    """Count inconsistencies across the published tables per train and flag whether it is `ready`.

    Each check emits (`train_no`, `fact`) rows, which are counted in a single aggregation.
    """

    def flag_key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        combined = left.select("train_no", key, lit(True).alias("is_left")).union(
            right.select("train_no", key, lit(False))
        )
        is_left = col("is_left")
        return combined.groupBy("train_no", key).agg(
            bool_or(is_left).alias("in_left"), bool_or(~is_left).alias("in_right")
        )

    days = flag_key_presence(
        delays, weather.withColumnRenamed("obs_date", "run_date"), "run_date"
    )
    stations = flag_key_presence(summaries, delays, "station")
    stops = delays.dropna(subset="train_no").select(*STOP_KEY, "station", "delay_min")
    version_counts = deduplicate_by_train(stops).groupBy(STOP_KEY).count()
    checks = [
        (trains, "'listed'"),
        (days, "CASE WHEN in_left THEN if(in_right, 'covered_day', 'bare_day') END"),
        (
            stations,
            "CASE WHEN station IS NOT NULL AND in_left != in_right THEN 'unmatched' END",
        ),
        (version_counts, "CASE WHEN count > 1 THEN 'conflict' END"),
    ]
    check_results = (
        df.selectExpr("train_no", f"{fact_expr} AS fact") for df, fact_expr in checks
    )

    def count_facts(*names: str) -> Column:
        return count_if(col("fact").isin(*names))

    n_violations = count_facts("bare_day", "unmatched", "conflict")
    is_ready = (
        (count_facts("listed") > 0)
        & (count_facts("covered_day") > 0)
        & (n_violations == 0)
    )
    return (
        reduce(DataFrame.union, check_results)
        .dropna(subset="train_no")
        .groupBy("train_no")
        .agg(
            (count_facts("listed") > 0).alias("listed"),
            count_facts("covered_day", "bare_day").alias("n_run_days"),
            count_facts("bare_day").alias("n_days_without_weather"),
            count_facts("unmatched").alias("n_unmatched_stations"),
            count_facts("conflict").alias("n_conflicts"),
            is_ready.alias("ready"),
        )
    )
