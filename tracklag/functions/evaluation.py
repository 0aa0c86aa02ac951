"""Helpers to avoid re-evaluating expensive expressions, such as a regex over a whole page."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often it is referenced."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Predicate pushdown moves a filter below `withColumn` by inlining the column's expression.
    Spark never does this for generator output, so these columns come from a one-row generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))
