"""Order-dependent operations that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from tracklag.session import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order_by`, plus any `aggregates` over the key's rows."""
    return _select_one_per_key(F.min, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by `order_by`, plus any `aggregates` over the key's rows."""
    return _select_one_per_key(F.max, df, keys, order_by, aggregates)


def _select_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    # With partial aggregation, each task shuffles at most one row per key.
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_winner"), *aggregates
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the running sum of `weight` per key; a weight of 1 gives row numbers.

    A plain window would sort each key in one task. Instead, rows are range-partitioned evenly, so a
    large key spans many partitions. Each is summed independently and then offset by the total of
    the preceding ones. Keys must not be null, and `order_by` must be unique within a key.
    """
    prefix_sums = _with_prefix_sums(df, keys, order_by, weight)
    return prefix_sums.select(*df.columns, col("_so_far").alias(name))


def _with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    range_keys = [*keys, "_range"]
    key_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *range_keys,
            (F.sum("_sum").over(key_window.orderBy("_range")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(key_window).alias("_in_all"),
        )
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    running_sum = F.sum("_weight").over(range_window) + col("_offset")
    return partitioned.join(offsets, range_keys).withColumn("_so_far", running_sum)


def weighted_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median per key from one row per key and distinct value with count `n`."""

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("_so_far") >= rank, col(value_col)))

    median_rank = (col("_in_all") + 1) / 2
    median = (value_at_rank(floor(median_rank)) + value_at_rank(ceil(median_rank))) / 2
    return (
        _with_prefix_sums(counts, keys, [value_col], col("n"))
        .groupBy(*keys)
        .agg(median.alias(name))
    )


def date_island_id(key_col: str, date_col: str) -> Column:
    """Return a gaps-and-islands ID for each sequence of consecutive dates within a key.

    Requires one row per key and date, which also bounds each window by the number of calendar days.
    """
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(key_col).orderBy(date_col)
    )
