"""Bootstrap confidence intervals for the extra delay on wet days."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    lit,
    percentile,
    pmod,
    posexplode_outer,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tracklag.analytics.weather import with_category
from tracklag.functions.measures import is_wet
from tracklag.operators.history import with_weather
from tracklag.operators.joins import salted_join
from tracklag.session import materialize, get_task_count

_DELAYS_PER_BLOCK = 1000


def bootstrap_rain_effect(
    runs: DataFrame,
    weather: DataFrame,
    trains: DataFrame,
    min_runs: int = 200,
    n_replicates: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Estimate `effect` (wet minus dry mean final delay) per category, with a 95% bootstrap CI.

    Uses the Poisson bootstrap (Chamandy et al., 2012): each run gets a Poisson(1) weight per
    replicate, so tasks resample independently and only sums are shuffled. The n runs with the
    same delay share a single Poisson(n) draw.
    """
    runs_with_weather = with_weather(
        runs, weather.dropna(subset="precipitation_sum"), "inner"
    )
    # Wrap the category in an array to make the join key null-safe.
    counts = materialize(
        with_category(runs_with_weather, trains)
        .groupBy(
            array("category").alias("category"), is_wet().alias("wet"), "final_delay"
        )
        .agg(count("*").alias("n"))
    )
    observed = materialize(
        counts.withColumn("total", col("n") * col("final_delay"))
        .groupBy("category")
        .agg(
            _sum_by_wet_flag("n", True).alias("n_wet"),
            _sum_by_wet_flag("n", False).alias("n_dry"),
            _mean_difference(),
            ceil(count("*") / _DELAYS_PER_BLOCK).alias("n_blocks"),
        )
        .filter((col("n_wet") >= min_runs) & (col("n_dry") >= min_runs))
    )
    eligible_counts = salted_join(counts, observed, ["category"], ["final_delay"])
    bounds = (
        _compute_replicate_totals(eligible_counts, n_replicates, seed)
        .groupBy("category", "replicate")
        .agg(_mean_difference())
        .groupBy("category")
        .agg(
            percentile("effect", 0.025).alias("ci_low"),
            percentile("effect", 0.975).alias("ci_high"),
        )
    )
    intervals = observed.drop("n_blocks").join(bounds, "category")
    return intervals.withColumn("category", col("category")[0])


def _sum_by_wet_flag(column: str, wet: bool) -> Column:
    return F.sum(when(col("wet") == wet, col(column)))


def _mean_difference() -> Column:
    wet_mean, dry_mean = (
        try_divide(_sum_by_wet_flag("total", wet), _sum_by_wet_flag("n", wet))
        for wet in (True, False)
    )
    return (wet_mean - dry_mean).alias("effect")


def _compute_replicate_totals(
    counts: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Compute each replicate's run count `n` and `total` delay per block of distinct delays."""

    @arrow_udf("n array<bigint>, total array<double>")
    def resample(blocks: pa.Array, seeds: pa.Array) -> pa.Array:
        sizes, totals = [], []
        for block, block_seed in zip(blocks, seeds.to_pylist(), strict=True):
            delays, n = (field.to_numpy() for field in block.values.flatten())
            weights = np.random.default_rng(block_seed).poisson(
                n, (n_replicates, len(n))
            )
            sizes.append(weights.sum(axis=1))
            totals.append(weights @ delays)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(totals)], ["n", "total"]
        )

    # Derive blocks and seeds from the data so draws are deterministic across partitionings and retries.
    keys = ["category", "wet", "block"]
    blocks = (
        counts.withColumn("block", pmod(xxhash64("final_delay"), "n_blocks"))
        .repartition(get_task_count(counts.sparkSession), *keys)
        .groupBy(keys)
        .agg(sort_array(collect_list(struct("final_delay", "n"))).alias("delays"))
    )
    block_seed = shiftrightunsigned(xxhash64(lit(seed), *keys), 1)
    exploded = posexplode_outer(arrays_zip("sums.n", "sums.total")).alias(
        "replicate", "drawn"
    )
    resampled = blocks.withColumn("sums", resample("delays", block_seed)).select(
        *keys, exploded
    )
    return resampled.select("category", "wet", "replicate", "drawn.*")
