"""Parse text cells into typed values. Invalid values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    get,
    lit,
    nanvl,
    transform,
    when,
)

_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_NON_ZERO_MANTISSA_PATTERN = r"^[^eE]*[1-9]"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN doubles with null."""
    # x % inf is x for finite x, and NaN otherwise.
    return nanvl(number % math.inf, lit(None).cast("double"))


def decimal_number(cell: Column) -> Column:
    """Parse a cell as a finite double. Unlike a cast, this rejects padding, `0x1p3` and `5d`."""
    return when(cell.rlike(_DECIMAL_PATTERN), finite_or_null(cell.try_cast("double")))


def whole_number(cell: Column, data_type: str = "bigint") -> Column:
    """Parse a cell as an integer if it has no fractional part: `5.0` is 5 and `5.5` is null."""
    magnitude = F.abs(decimal_number(cell))
    decimal = cell.try_cast("decimal(38,18)")
    # Guard the decimal cast against extreme exponents, which it would expand digit by digit.
    integer = when(
        magnitude.between(1, 1e19), when(decimal % 1 == 0, decimal.try_cast(data_type))
    )
    return integer.when((magnitude == 0) & ~cell.rlike(_NON_ZERO_MANTISSA_PATTERN), 0)


def iso_date(cell: Column) -> Column:
    """Parse a cell as a date, or return null unless it is a valid date in yyyy-mm-dd format."""
    return when(cell.rlike(_ISO_DATE_PATTERN), cell.try_cast("date"))


def non_empty(cell: Column) -> Column:
    """Replace empty strings with null."""
    return when(cell != "", cell)


def get_cell_by_header(header: Column, cells: Column, name: Column | str) -> Column:
    """Return the cell in the first column named `name`; null if the column or cell is missing."""
    return get(cells, array_position(header, name).cast("int") - 1)


def drop_first(items: Column) -> Column:
    """Drop the first element of an array."""
    return F.slice(items, 2, array_size(items))


def rename_at(header: Column, position: int, name: str) -> Column:
    """Rename the header cell at `position`, or return null if the position is out of range.

    Negative positions count from the end, as in Python.
    """
    n_columns = array_size(header)
    index = lit(position) if position >= 0 else n_columns + position
    renamed = transform(header, lambda cell, i: when(i == index, name).otherwise(cell))
    return when((index >= 0) & (index < n_columns), renamed)
