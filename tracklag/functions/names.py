"""Naming conventions for train URLs, files and folders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    format_string,
    get,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

PAGE_SUFFIX = ".html"
RAW_FOLDER = "raw_csv"
PARSED_FOLDER = "parsed_csv"
WEATHER_FOLDER = "weather"

_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+\z"


def spaces_to_underscores(name: Column) -> Column:
    """Replace each space in a train name with an underscore."""
    return replace(name, lit(" "), lit("_"))


def history_url(name: Column, train_no: Column, base_url: str, duration: str) -> Column:
    """Build the URL of a train's history page."""
    return format_string(
        "%s/train/%s-%s/history?d=%s", lit(base_url), name, train_no, lit(duration)
    )


def page_file_name(name: Column, train_no: Column) -> Column:
    """Build the file name used to store a train's page."""
    stem = regexp_replace(name, _OUTER_WHITE_SPACE, "")
    return concat(stem, lit("_"), train_no, lit(PAGE_SUFFIX))


def page_train_no(file_name: Column) -> Column:
    """Extract the train number, which follows the last underscore in a page's file stem."""
    stem = left(file_name, length(file_name) - len(PAGE_SUFFIX))
    return substring_index(stem, "_", -1)


def train_file_path(folder: str, train_no: Column, kind: Column) -> Column:
    """Build the relative path `<folder>/<train_no>/<kind>.csv`."""
    return concat(lit(f"{folder}/"), train_no, lit("/"), kind, lit(".csv"))


def train_no_from_path(file_path: Column) -> Column:
    """Extract the train number from `<folder>/<train_no>/...`; null if there is no train folder."""
    parts = split(file_path, "/")
    return when(array_size(parts) > 2, get(parts, 1))


def base_name(file_path: Column) -> Column:
    """Return the last component of a path."""
    return substring_index(file_path, "/", -1)
