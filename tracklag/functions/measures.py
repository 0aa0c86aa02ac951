"""Metric definitions and aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

LATE_THRESHOLD_MINUTES = 15


def is_late(delay_col: str) -> Column:
    """Check whether a delay exceeds `LATE_THRESHOLD_MINUTES`."""
    return col(delay_col) > LATE_THRESHOLD_MINUTES


def is_wet() -> Column:
    """Check whether the day had any precipitation; return null if unknown."""
    return col("precipitation_sum") > 0


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def fraction_where(condition: Column) -> Column:
    """Compute the fraction of rows in a group that match a condition."""
    return avg(condition.cast("double"))


def mean_where(condition: Column, value: str) -> Column:
    """Average `value` over the rows that match a condition; return null if none match."""
    return avg(when(condition, col(value)))


def delay_totals() -> list[Column]:
    """Return the `n_calls` and `total_delay` aggregates, used to roll up means to larger groups."""
    return [
        count("delay_min").alias("n_calls"),
        F.sum("delay_min").alias("total_delay"),
    ]


def count_calls_where(condition: Column) -> Column:
    """Sum `n_calls` over the `delay_totals` rows that match a condition."""
    return F.sum(when(condition, col("n_calls")).otherwise(0))


def mean_delay_where(condition: Column) -> Column:
    """Compute the mean delay per call over matching `delay_totals` rows; null if no calls match."""
    return try_divide(
        F.sum(when(condition, col("total_delay"))), count_calls_where(condition)
    )


def lateness_aggregates() -> list[Column]:
    """Return the `n_runs`, `mean_delay` and `late_share` aggregates over runs."""
    return [
        count("*").alias("n_runs"),
        avg("final_delay").alias("mean_delay"),
        fraction_where(is_late("final_delay")).alias("late_share"),
    ]


def varies(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Compares min and max because rounding can give a constant column a non-zero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation; null if either column is constant, where `corr` raises.

    In each row the two values must be both null or both non-null.
    """
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), pearson)
