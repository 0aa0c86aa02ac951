"""Classify HTTP status codes. A null status represents a transport error."""

from pyspark.sql import Column
from pyspark.sql.functions import when

TOO_MANY_REQUESTS = 429


def classify_status(status: Column) -> Column:
    """Return `ok` for 2xx, `redirect` for 3xx and `failed` for anything else."""
    return (
        when(status.between(200, 299), "ok")
        .when(status.between(300, 399), "redirect")
        .otherwise("failed")
    )


def is_success(status: Column) -> Column:
    """Check whether the status is 2xx. The result is never null."""
    return status.isNotNull() & status.between(200, 299)
