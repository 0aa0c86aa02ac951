"""Job results and helpers for reporting their counts."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tracklag.session import materialize_with_metrics

logger = logging.getLogger("tracklag")


class JobResult(NamedTuple):
    """A job's detailed `rows` and summary `counts`."""

    rows: DataFrame
    counts: Mapping[str, int]


def materialize_with_value_counts(
    df: DataFrame, column: str, values: Sequence[str]
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the row count for each of `values` in `column`."""
    counts = {value: count_if(col(column) == value) for value in values}
    return materialize_with_metrics(df, **counts)


def log_counts(job_name: str, counts: Mapping[str, int]) -> Mapping[str, int]:
    """Log a job's counts and return them unchanged."""
    logger.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={count}" for name, count in counts.items()),
    )
    return counts


def report_result(
    job_name: str, rows: DataFrame, counts: Mapping[str, int]
) -> JobResult:
    """Log a job's counts and return them with its rows as a `JobResult`."""
    return JobResult(rows, log_counts(job_name, counts))
