"""Pack rows into one array per column to reduce shuffle size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, inline, struct
from pyspark.sql.types import ArrayType, StructField, StructType


def pack_rows(df: DataFrame, keys: Sequence[str], name: str = "days") -> DataFrame:
    """Pack each key's rows into a struct of one array per non-key column. Groups must be small."""
    value_cols = df.drop(*keys).columns
    collected = df.groupBy(*keys).agg(collect_list(struct(*value_cols)).alias(name))
    return collected.withColumn(
        name, struct(*(col(name)[c].alias(c) for c in value_cols))
    )


def repartition_packed(
    df: DataFrame,
    n_partitions: int,
    partition_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition, shuffling nearby rows with equal `partition_cols` and `group_cols` as one row.

    Rows are packed within each Arrow batch, so no sorting or buffering is needed and a packed row
    never exceeds one batch. Input order only affects how much the shuffle shrinks.
    """
    keys = list(dict.fromkeys([*partition_cols, *group_cols]))
    value_cols = df.drop(*keys).columns

    def pack_batches(batches):
        for batch in filter(len, batches):
            indexed = pa.table(batch.select(keys)).append_column(
                "_at", [np.arange(len(batch))]
            )
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_at", "list")]
            )
            row_indices = groups["_at_list"].combine_chunks()
            packed = groups.select(keys)
            for name in value_cols:
                values = batch[name].take(row_indices.values)
                packed = packed.append_column(
                    name, pa.ListArray.from_arrays(row_indices.offsets, values)
                )
            yield from packed.to_batches()

    array_fields = [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_cols
    ]
    packed = df.mapInArrow(
        pack_batches, StructType([*df.select(keys).schema, *array_fields])
    )
    repartitioned = packed.repartition(n_partitions, *partition_cols)
    return repartitioned.select(*keys, inline(arrays_zip(*value_cols))).select(
        df.columns
    )


def unpack_rows(df: DataFrame, name: str = "days") -> DataFrame:
    """Explode `pack_rows` output back into rows, keeping any columns joined on after packing."""
    fields = df.schema[name].dataType.names
    zipped = arrays_zip(*(col(name)[field] for field in fields))
    return df.select(*df.drop(name).columns, inline(zipped).alias(*fields))
