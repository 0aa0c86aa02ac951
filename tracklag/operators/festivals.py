"""Operators for the manually maintained festival calendar."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence


def filter_valid_festivals(festivals: DataFrame) -> DataFrame:
    """Keep festivals with non-null dates where `start_date` is on or before `end_date`."""
    return festivals.filter(col("start_date") <= col("end_date"))


def with_festival_flag(df: DataFrame, festivals: DataFrame) -> DataFrame:
    """Add `is_festival`, which is true when `run_date` falls within any festival's date range."""
    festival_dates = explode(sequence("start_date", "end_date")).alias("run_date")
    flags = (
        filter_valid_festivals(festivals)
        .select(festival_dates, lit(True).alias("is_festival"))
        .distinct()
    )
    return df.join(flags, "run_date", "left").fillna({"is_festival": False})
