"""Joins on potentially skewed keys, such as a hub station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

NUM_SALTS = 16
TILE_SIZE = 1000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner or left join to a much smaller `lookup`, salting the keys with a hash of `salt_cols`.

    The salt also forces a new shuffle on both sides. Adaptive query execution needs that to split a
    skewed partition further, which it cannot do if the lookup was just grouped by the same keys.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def partners(
    df: DataFrame, keys: Sequence[str], id_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Self-join on `keys`, returning pairs as structs `a` and `b` with the lower `id_col` in `a`.

    Keys should be selective enough that nearly every match ends up in the caller's result. A key
    with more than `tile_size` rows is split into tiles of about that many rows per side, each
    handled by one task.
    """
    block_counts = df.groupBy(*keys).agg(ceil(count("*") / tile_size).alias("_blocks"))
    with_blocks = salted_join(df, block_counts, keys, [id_col])
    block_id = pmod(xxhash64(id_col), col("_blocks"))
    all_block_ids = explode(sequence(lit(0), col("_blocks") - 1))
    payload = struct(*(name for name in df.columns if name not in keys))
    left = with_blocks.select(
        *keys, payload.alias("a"), block_id.alias("_i"), all_block_ids.alias("_j")
    )
    right = with_blocks.select(
        *keys, payload.alias("b"), all_block_ids.alias("_i"), block_id.alias("_j")
    )
    pairs = left.join(right, [*keys, "_i", "_j"])
    return pairs.filter(col("a")[id_col] < col("b")[id_col]).select("a", "b")
