"""Anomaly detection for delays: late-run streaks, outliers and level shifts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    min_by,
    struct,
)

from tracklag.functions.measures import is_late
from tracklag.operators.history import STOP_KEY, filter_reported_delays
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import weighted_median
from tracklag.session import preserve_file_partitions, materialize


def find_late_run_streaks(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of consecutive late runs per train. Days without a run do not break a streak."""
    late = is_late("final_delay")
    streak_id = count_if(~late).over(Window.partitionBy("train_no").orderBy("run_date"))
    return (
        runs.withColumn("streak", streak_id)
        .filter(late)
        .groupBy("train_no", "streak")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            count("*").alias("n_runs"),
            avg("final_delay").alias("mean_delay"),
            F.max("final_delay").alias("max_delay"),
        )
        .filter(col("n_runs") >= min_runs)
        .drop("streak")
    )


def detect_station_outliers(delays: DataFrame, threshold: float = 10) -> DataFrame:
    """Return delays more than `threshold` median absolute deviations (MAD) from the station median.

    Both medians are exact. They are computed from value counts per station, so a hub's rows are
    never sorted or held in a single partition. Scoring uses a minimum MAD of one minute.
    """
    stops = materialize(filter_reported_delays(delays))
    deviation = col("delay_min") - col("median_delay")
    with preserve_file_partitions(stops):
        counts = materialize(
            stops.groupBy("station", "delay_min").agg(count("*").alias("n"))
        )
    medians = weighted_median(counts, ["station"], "delay_min", "median_delay")
    deviation_counts = materialize(
        salted_join(counts, medians, ["station"], ["delay_min"])
        .groupBy("station", "median_delay", F.abs(deviation).alias("distance"))
        .agg(F.sum("n").alias("n"))
    )
    station_stats = weighted_median(
        deviation_counts, ["station", "median_delay"], "distance", "mad"
    )
    score = deviation / greatest("mad", lit(1.0))
    return (
        salted_join(stops, station_stats, ["station"], ["train_no", "run_date"])
        .filter(F.abs(score) > threshold)
        .select(
            *STOP_KEY,
            "station",
            "delay_min",
            "median_delay",
            "mad",
            score.alias("score")
        )
    )


def detect_level_shifts(runs: DataFrame, min_segment_size: int = 20) -> DataFrame:
    """Find the least-squares change point in each train's mean final delay.

    Minimizing the within-segment sum of squares maximizes the between-segment sum of squares, which
    running sums give for every candidate split in one pass. Ties resolve to the earliest date.
    """
    train_window = Window.partitionBy("train_no").orderBy("run_date")
    prior_rows = train_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = train_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Subtract the train's first delay so a constant series sums to exactly zero, preserving ties.
    with_baseline = runs.withColumn("base", first("final_delay").over(all_rows))
    offset = col("final_delay") - col("base")
    splits = with_baseline.select(
        "train_no",
        "run_date",
        "base",
        count("*").over(prior_rows).alias("n_before"),
        (count("*").over(all_rows) - count("*").over(prior_rows)).alias("n_after"),
        F.sum(offset).over(prior_rows).alias("sum_before"),
        (F.sum(offset).over(all_rows) - F.sum(offset).over(prior_rows)).alias(
            "sum_after"
        ),
    )
    n_before = col("n_before")
    n_after = col("n_after")
    sum_before = col("sum_before")
    sum_after = col("sum_after")
    split_score = (sum_before * n_after - sum_after * n_before) ** 2 / (
        n_before * n_after
    )
    split = struct(
        col("run_date").alias("shift_date"),
        n_before,
        n_after,
        (col("base") + sum_before / n_before).alias("mean_before"),
        (col("base") + sum_after / n_after).alias("mean_after"),
    )
    return (
        splits.filter((n_before >= min_segment_size) & (n_after >= min_segment_size))
        .groupBy("train_no")
        .agg(min_by(split, struct(-split_score, "run_date")).alias("best"))
        .select("train_no", "best.*")
    )
