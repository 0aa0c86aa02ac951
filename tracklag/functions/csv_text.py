"""Convert between CSV text and arrays of cells.

Spark's CSV reader applies one header to every file in a scan. Here each file has its own header,
so files are read whole and their headers are treated as data.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    when,
)

from tracklag.functions.evaluation import let

_CELL_PATTERN = r'(?:"(?:[^"\n]++|"")*+"?+)?+[^,\n]*+'
_CELL_AFTER_COMMA_PATTERN = f",({_CELL_PATTERN})"
_NEEDS_QUOTES_PATTERN = '[,"\r\n]'
_QUOTED_CELL_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def split_line(line: Column) -> Column:
    """Split a CSV line into unquoted cells, preserving whitespace."""
    cells = regexp_extract_all(
        concat(lit(","), line), lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping empty lines."""
    return array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")


def parse_csv_records(content: Column) -> Column:
    """Parse CSV text into one record per non-empty line (LF or CRLF), header first."""
    return transform(split_lines(content), split_line)


def has_extra_cells(content: Column, n_cells: Column) -> Column:
    """Check whether any line after the first exceeds `n_cells` cells, without splitting lines."""
    return rlike(
        content,
        concat(lit(rf"\n(?:{_CELL_PATTERN},){{"), n_cells.cast("string"), lit("}+")),
    )


def extract_csv_column(header: Column, lines: Column, name: Column | str) -> Column:
    """Extract the first column named `name` from each line, with null for missing cells.

    Lines without quotes are split only as far as that column.
    """

    def get_cell(line: Column, index: Column) -> Column:
        cells = when(line.contains('"'), split_line(line)).otherwise(
            split(line, ",", index + 2)
        )
        return get(cells, index)

    column_index = array_position(header, name).cast("int") - 1
    return let(
        column_index, lambda index: transform(lines, lambda line: get_cell(line, index))
    )


def quote(cell: Column) -> Column:
    """Format a cell for CSV output, quoting only when required. Null becomes an empty string."""
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(
        coalesce(cell, lit(""))
    )


def join_line(cells: Column) -> Column:
    """Join cells into a CSV line without a line terminator."""
    needs_quotes = array_join(cells, "").rlike(_NEEDS_QUOTES_PATTERN)
    escaped_cells = when(needs_quotes, transform(cells, quote)).otherwise(cells)
    return array_join(escaped_cells, ",", null_replacement="")


def format_csv(header: Column, rows: Column) -> Column:
    """Format a header and rows as CSV text, ending every line with LF."""
    lines = transform(concat(array(header), rows), join_line)
    return concat(array_join(lines, "\n"), lit("\n"))


def transform_header(content: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a CSV file's array of header cells, without parsing the other lines."""

    def rebuild_content(parts: Column) -> Column:
        header = join_line(let(split_line(parts[0]), func))
        return concat(header, lit("\n"), coalesce(get(parts, 1), lit("")))

    return let(
        split(regexp_replace(content, r"^(?:\r?\n)++", ""), r"\r?\n", 2),
        rebuild_content,
    )
