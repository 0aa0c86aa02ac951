"""Reports on the impact of festivals on train delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from tracklag.analytics.weather import with_category
from tracklag.functions.measures import is_late, is_wet, lateness_aggregates, mean_where
from tracklag.operators.festivals import filter_valid_festivals, with_festival_flag
from tracklag.operators.history import filter_reported_delays, with_weather

UNLISTED_CATEGORY = "(unlisted)"


def compare_festival_delays(delays: DataFrame, festivals: DataFrame) -> DataFrame:
    """Return each train's reported stop count and mean delay on festival and non-festival days."""
    is_festival = col("is_festival")
    return (
        with_festival_flag(filter_reported_delays(delays), festivals)
        .groupBy("train_no")
        .agg(
            count_if(is_festival).alias("n_inside"),
            count_if(~is_festival).alias("n_outside"),
            mean_where(is_festival, "delay_min").alias("inside_mean"),
            mean_where(~is_festival, "delay_min").alias("outside_mean"),
        )
    )


def aggregate_lateness_by_festival_offset(
    runs: DataFrame, festivals: DataFrame, max_offset_days: int = 7
) -> DataFrame:
    """Aggregate final delays by festival and `day_offset` from its start date, across all years."""
    daily_totals = runs.groupBy("run_date").agg(
        count("*").alias("n"),
        F.sum("final_delay").alias("total_delay"),
        count_if(is_late("final_delay")).alias("n_late"),
    )
    return (
        filter_valid_festivals(festivals)
        .select("festival", "start_date")
        .distinct()
        .withColumn(
            "day_offset", explode(sequence(lit(-max_offset_days), lit(max_offset_days)))
        )
        .withColumn("run_date", date_add("start_date", "day_offset"))
        .join(daily_totals, "run_date")
        .groupBy("festival", "day_offset")
        .agg(
            F.sum("n").alias("n_runs"),
            (F.sum("total_delay") / F.sum("n")).alias("mean_delay"),
            (F.sum("n_late") / F.sum("n")).alias("late_share"),
        )
    )


def build_lateness_cube(
    runs: DataFrame, weather: DataFrame, festivals: DataFrame, trains: DataFrame
) -> DataFrame:
    """Cube final-delay metrics by category, day type and weather type. Null marks a subtotal."""
    enriched_runs = with_category(
        with_festival_flag(with_weather(runs, weather), festivals), trains
    )
    dimensions = {
        "category": coalesce("category", lit(UNLISTED_CATEGORY)),
        "day_kind": when(col("is_festival"), "festival").otherwise("ordinary"),
        "weather_kind": when(is_wet(), "wet")
        .when(~is_wet(), "dry")
        .otherwise("unknown"),
    }
    return (
        enriched_runs.withColumns(dimensions)
        .cube(*dimensions)
        .agg(*lateness_aggregates())
    )
