"""Streaming ingestion of daily weather from weather API responses."""

from pyspark.sql import DataFrame

from tracklag.operators.history import WEATHER_KEY
from tracklag.operators.weather import (
    DAY_ORDER,
    get_response_rejects,
    decode_responses,
    deduplicate_response_days,
)
from tracklag.schemas import DAILY_WEATHER_SCHEMA, MEASURES
from tracklag.session import temporary_steps
from tracklag.sources.inputs import stream_input
from tracklag.sources.tables import KeyedTable
from tracklag.streaming.runner import run_micro_batches
from tracklag.workspace import Workspace


def latest_weather_table(work: Workspace) -> KeyedTable:
    """Return the table of last-fetched weather per train and day, regardless of arrival order."""
    return KeyedTable(
        work.spark,
        work.path("live/weather"),
        f"{DAILY_WEATHER_SCHEMA}, fetched_at timestamp_ntz, response_id bigint, day_pos int",
        keys=WEATHER_KEY,
        version=DAY_ORDER,
    )


def ingest_weather(landing: str, work: Workspace) -> DataFrame:
    """Ingest new `weather_responses` rows and return the weather table."""
    table = latest_weather_table(work)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_steps(work.spark) as materialize:
            batch_df = materialize(batch_df)
            work.quarantine("weather", get_response_rejects(batch_df).distinct())
            table.upsert(deduplicate_response_days(batch_df), label)

    responses = stream_input(work.spark, landing, "weather_responses")
    run_micro_batches(decode_responses(responses), work, "weather", process_batch)
    return table.read().select(*WEATHER_KEY, "response_id", *MEASURES)
