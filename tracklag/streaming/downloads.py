"""Downloader monitoring. Each `landing` folder receives `page_responses` rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    window,
)

from tracklag.functions.http import TOO_MANY_REQUESTS, classify_status, is_success
from tracklag.sources.inputs import stream_input
from tracklag.sources.tables import KeyedTable
from tracklag.streaming.runner import run_stateful_micro_batches, deduplicate_stream
from tracklag.workspace import Workspace

_HEALTH_SCHEMA = (
    "window_start timestamp_ntz, n_responses bigint,"
    " n_ok bigint, n_redirect bigint, n_failed bigint, n_throttled bigint"
)
_SESSIONS_SCHEMA = (
    "train_no string, first_at timestamp_ntz, last_at timestamp_ntz,"
    " n_attempts bigint, succeeded boolean"
)


def _stream_attempts(landing: str, work: Workspace) -> DataFrame:
    responses = stream_input(work.spark, landing, "page_responses")
    attempts = responses.select("response_id", "train_no", "fetched_at", "http_status")
    return deduplicate_stream(attempts, "response_id")


def watch_fetch_health(landing: str, work: Workspace) -> DataFrame:
    """Update and return response counts by outcome, in 1-hour windows sliding every 15 minutes."""
    health = KeyedTable(
        work.spark, work.path("live/fetch_health"), _HEALTH_SCHEMA, ["window_start"]
    )
    status = col("http_status")
    counts = (
        _stream_attempts(landing, work)
        .groupBy(window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("n_responses"),
            count_if(classify_status(status) == "ok").alias("n_ok"),
            count_if(classify_status(status) == "redirect").alias("n_redirect"),
            count_if(classify_status(status) == "failed").alias("n_failed"),
            count_if(status == TOO_MANY_REQUESTS).alias("n_throttled"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    run_stateful_micro_batches(counts, work, "fetch_health", health.upsert, "update")
    return health.read()


def group_retry_sessions(
    landing: str, work: Workspace, gap_minutes: int = 30
) -> DataFrame:
    """Update and return each train's retry sessions, split at gaps longer than `gap_minutes`.

    Spark's session windows cannot be updated without a watermark, so each batch is merged with
    the existing sessions of its trains. Attempts are pre-aggregated into tumbling windows of
    `gap_minutes`, so a train stuck in a retry loop adds at most one row per window to the merge.
    """
    keys = ["train_no", "first_at"]
    sessions = KeyedTable(
        work.spark, work.path("live/retry_sessions"), _SESSIONS_SCHEMA, keys
    )

    def process_batch(attempts: DataFrame, label: str) -> None:
        intervals = attempts.select(
            "train_no",
            col("fetched_at").alias("first_at"),
            col("fetched_at").alias("last_at"),
            lit(1).alias("n_attempts"),
            is_success(col("http_status")).alias("succeeded"),
        )
        windowed = _merge_intervals(
            intervals, window("first_at", f"{gap_minutes} minutes")
        )
        existing = sessions.read(matching=attempts.select("train_no").distinct())
        merged = _sessionize_intervals(existing.unionByName(windowed), gap_minutes)
        stale_keys = existing.select(keys).join(merged, keys, "left_anti")
        changes = merged.subtract(existing).unionByName(
            stale_keys, allowMissingColumns=True
        )
        sessions.upsert(changes, label, delete_if=col("n_attempts").isNull())

    run_stateful_micro_batches(
        _stream_attempts(landing, work), work, "retry_sessions", process_batch, "append"
    )
    return sessions.read()


def _merge_intervals(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("group", group_key)
        .groupBy("train_no", "group")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_attempts").alias("n_attempts"),
            bool_or("succeeded").alias("succeeded"),
        )
        .drop("group")
    )


def _sessionize_intervals(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    train_window = Window.partitionBy("train_no").orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        train_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = make_dt_interval(mins=lit(gap_minutes))
    flagged = intervals.withColumn(
        "starts_session", col("first_at") > max_prior_end + gap
    )
    return _merge_intervals(flagged, count_if("starts_session").over(train_window))
