"""Mix corpus sources to target weights, with a cap on the number of epochs per source.

The sampling plan has one row per source and is computed from ids and sizes only. It is applied as a
lookup join, so a document's repeat count depends only on the plan and the document.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tracklag.llm.frames import unpack_rows, sanitize_text
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import running_total
from tracklag.session import materialize, temporary_steps

# Null-safe join key: null is a valid source. Both columns are non-null and sort that source last.
_SOURCE_KEY_COLUMNS = ["is_unnamed", "name"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    ranked_sources = running_total(
        docs.select(*_source_key()).distinct(), [], _SOURCE_KEY_COLUMNS, lit(1), "place"
    )
    weight = array(*map(lit, cycle))[((col("place") - 1) % len(cycle)).cast("int")]
    source = when(~col("is_unnamed"), col("name"))
    return ranked_sources.select(
        source.alias("source"), weight.cast("double").alias("weight")
    )


def plan_repeats(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, its `source_size`, `target` and number of `repeats`.

    A total of `budget` times the corpus word count is allocated by the `weight` of each `source`.
    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Every document is included once per full epoch. The remainder is sampled in a random
    order determined by `seed`, so a source misses its target by at most half of one document.

    A null text counts as zero words. A source with no words, or without a positive, finite weight,
    gets no allocation. Rows with the same id and text are sampled together as one document.
    Existing columns with the same names as the added ones are replaced.
    """
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "needs a finite budget of zero or more and a finite, positive max_epochs"
        )
    word_count = (
        regexp_count(sanitize_text(), lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("size")
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    keyed_docs = docs.select(
        struct("*").alias("row"), *_source_key(), word_count, sample_hash
    )
    with temporary_steps(docs.sparkSession) as save:
        doc_sizes = save(
            keyed_docs.groupBy(*_SOURCE_KEY_COLUMNS, "draw").agg(
                F.sum("size").alias("size")
            )
        )
        targets = _allocate_epochs(
            save(_join_source_weights(doc_sizes, weights)), budget, max_epochs
        )
        plan = materialize(_with_sampling_cutoff(targets, doc_sizes))

    is_sampled = coalesce(col("draw") <= col("last_draw"), lit(False))
    return unpack_rows(
        salted_join(keyed_docs, plan, _SOURCE_KEY_COLUMNS, ["draw"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("epochs") * col("source_size"),
        repeats=(floor("epochs") + is_sampled.cast("int")).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    with_epoch: bool = False,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated the number of times given by `plan_repeats`.

    If `with_epoch` is set, add a zero-based repeat index as `epoch`, replacing any such column.
    """
    packed = docs.select("doc_id", "text", "source", struct("*").alias("document"))
    planned = plan_repeats(packed, weights, budget, max_epochs, seed)
    epochs = posexplode(array_repeat(lit(0), col("repeats"))).alias("epoch", "unused")
    mixed = planned.select(col("document").alias("row"), epochs)
    return (
        unpack_rows(mixed, epoch=col("epoch")) if with_epoch else mixed.select("row.*")
    )


def _source_key() -> list[Column]:
    source = col("source").cast("string")
    return [
        source.isNull().alias(_SOURCE_KEY_COLUMNS[0]),
        coalesce(source, lit("")).alias(_SOURCE_KEY_COLUMNS[1]),
    ]


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    finite_weights = weights.filter(col("weight") < math.inf)
    source_weights = finite_weights.groupBy(*_source_key()).agg(
        F.max("weight").alias("weight")
    )
    return (
        doc_sizes.groupBy(*_SOURCE_KEY_COLUMNS)
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, _SOURCE_KEY_COLUMNS, "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )


def _allocate_epochs(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's `epochs` with the water-filling algorithm.

    The level is the number of words per unit of weight. Capping the sources that exceed
    `max_epochs` raises the level for the others, so iterate until no more sources are capped.
    """
    size = col("source_size")
    weight = col("weight")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * level > size * max_epochs
        remaining_words = (
            F.sum(size) * budget - F.sum(size * is_capped.cast("int")) * max_epochs
        )
        n_capped, next_level = sources.agg(
            count_if(is_capped),
            try_divide(remaining_words, F.sum(when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_level is None:
            epochs = least(
                zeroifnull(try_divide(weight * level, size)), lit(max_epochs)
            )
            return sources.select(*_SOURCE_KEY_COLUMNS, size, epochs.alias("epochs"))
        level = max(level, next_level)
        prev_n_capped = n_capped


def _with_sampling_cutoff(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add `last_draw`, the largest sampling hash in each source's fractional epoch, or null."""
    cumulative_sizes = running_total(
        doc_sizes, _SOURCE_KEY_COLUMNS, ["draw"], col("size"), "so_far"
    )
    cutoffs = (
        salted_join(cumulative_sizes, targets, _SOURCE_KEY_COLUMNS, ["draw"])
        .filter("so_far - size / 2 < (epochs - floor(epochs)) * source_size")
        .groupBy(*_SOURCE_KEY_COLUMNS)
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, _SOURCE_KEY_COLUMNS, "left")
