"""Exact set similarity join."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tracklag.operators.joins import partners, salted_join
from tracklag.session import materialize


def find_similar_sets(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    `items` holds distinct rows of `owner` and `item`. Returns `owner_a`, `owner_b` (the greater),
    `n_shared` and `similarity`.

    Identical sets are deduplicated before comparison. Two sets can only meet the threshold if
    their prefixes of rarest items overlap (prefix filtering; Xiao, Wang, Lin and Yu, 2008), so an
    item that appears in nearly every set produces no candidate pairs.
    """
    items = materialize(items)
    item_frequencies = items.groupBy("item").agg(count("*").alias("n_owners"))
    items_by_frequency = sort_array(collect_list(struct("n_owners", "item")))["item"]
    owner_sets = materialize(
        salted_join(items, item_frequencies, ["item"], ["owner"])
        .groupBy("owner")
        .agg(items_by_frequency.alias("items"))
        .withColumn("set_id", unhex(sha2(to_json("items"), 256)))
    )
    owners = owner_sets.select("owner", "set_id", array_size("items").alias("size"))

    identical_pairs = partners(owners, ["set_id"], "owner").select(
        col("a.owner").alias("owner_a"),
        col("b.owner").alias("owner_b"),
        col("a.size").alias("n_shared"),
        lit(1.0).alias("similarity"),
    )
    similar_pairs = (
        _find_similar_distinct_sets(
            owner_sets.select("set_id", "items").distinct(), threshold
        )
        .join(
            owners.select(col("set_id").alias("set_a"), col("owner").alias("a")),
            "set_a",
        )
        .join(
            owners.select(col("set_id").alias("set_b"), col("owner").alias("b")),
            "set_b",
        )
        .select(least("a", "b"), greatest("a", "b"), "n_shared", "similarity")
    )
    return identical_pairs.union(similar_pairs).withColumn(
        "n_shared", col("n_shared").cast("bigint")
    )


def _find_similar_distinct_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = array_size("items")
    prefix = F.slice(
        "items", 1, (size - ceil(size * numerator / denominator) + 1).cast("int")
    )
    prefix_items = sets.select(
        "set_id", size.alias("size"), posexplode(prefix).alias("at", "item")
    )

    # Positional filter: overlap is bounded by the shorter suffix starting at the first common item.
    max_overlap = least(col("a.size") - col("a.at"), col("b.size") - col("b.at"))
    candidates = (
        partners(prefix_items, ["item"], "set_id")
        .filter(
            max_overlap * (numerator + denominator)
            >= (col("a.size") + col("b.size")) * numerator
        )
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )
    overlap = array_size(array_intersect("items_a", "items_b"))
    union_size = array_size("items_a") + array_size("items_b") - overlap
    return (
        candidates.join(sets.toDF("set_a", "items_a"), "set_a")
        .join(sets.toDF("set_b", "items_b"), "set_b")
        .filter(overlap * denominator >= union_size * numerator)
        .select(
            "set_a",
            "set_b",
            overlap.alias("n_shared"),
            (overlap / union_size).alias("similarity"),
        )
    )
