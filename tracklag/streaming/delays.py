"""Streaming views of delay data. Each `landing` folder receives `delay_history` rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc, when

from tracklag.functions.measures import is_late
from tracklag.operators.history import (
    LOAD_ORDER,
    RUN_KEY,
    STOP_KEY,
    STOP_KEY_BY_DATE,
    pair_row_versions,
    filter_reported_delays,
)
from tracklag.operators.ordering import last_per_key
from tracklag.plans.upkeep import within_months_of
from tracklag.schemas import INPUT_SCHEMAS
from tracklag.session import preserve_file_partitions, temporary_steps
from tracklag.sources.inputs import stream_input
from tracklag.sources.tables import KeyedTable
from tracklag.streaming.runner import (
    run_micro_batches,
    run_stateful_micro_batches,
    deduplicate_stream,
)
from tracklag.workspace import Workspace

_HISTORY_SCHEMA = INPUT_SCHEMAS["delay_history"]
_WEEK_KEY = ["station", "week_start"]
_DECIMAL_TYPE = "decimal(38,18)"
_WEEKLY_SCHEMA = (
    "station string, week_start date, n_calls bigint, n_late bigint,"
    f" total_delay {_DECIMAL_TYPE}, freak_delay double"
)


def track_trains(landing: str, work: Workspace) -> DataFrame:
    """Update and return each train's last reported stop. State is one row per train."""
    board = KeyedTable(
        work.spark, work.path("live/train_board"), _HISTORY_SCHEMA, ["train_no"]
    )
    reports = filter_reported_delays(stream_input(work.spark, landing, "delay_history"))
    latest_stops = last_per_key(
        reports, ["train_no"], ["run_date", "station_pos", *LOAD_ORDER]
    )
    run_stateful_micro_batches(
        latest_stops, work, "train_board", board.upsert, "update"
    )
    return board.read().drop("row_pos")


def total_station_weeks(landing: str, work: Workspace) -> DataFrame:
    """Update and return the stop count, late stop count and mean delay per station and week.

    A correction retracts the stop's previous contribution. This requires the current row of every
    stop, which is kept in a table because the full history is too large for the state store.
    """
    stops = KeyedTable(
        work.spark, work.path("live/stops"), _HISTORY_SCHEMA, STOP_KEY_BY_DATE
    )
    weeks = KeyedTable(
        work.spark, work.path("live/station_weeks"), _WEEKLY_SCHEMA, _WEEK_KEY
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_steps(work.spark) as materialize:
            changes = materialize(get_stop_upserts(materialize(batch_df), stops))
            retractions = changes.select(
                "run_date", "before.station", "before.delay_min"
            )
            stop_deltas = _compute_weekly_deltas(changes, 1).union(
                _compute_weekly_deltas(retractions, -1)
            )
            with preserve_file_partitions(changes):
                weekly_deltas = materialize(_aggregate_weeks(stop_deltas))
                totals = weeks.read(matching=weekly_deltas.select(_WEEK_KEY))
                weeks.upsert(
                    _aggregate_weeks(totals.union(weekly_deltas)),
                    label,
                    col("n_calls") == 0,
                )
                # Write stops last so that a retried batch computes the same changes.
                stops.upsert(changes.drop("before"), label)

    run_micro_batches(
        stream_input(work.spark, landing, "delay_history"),
        work,
        "station_weeks",
        process_batch,
    )
    total = col("total_delay").cast("double") + col("freak_delay")
    mean_delay = (total / col("n_calls")).alias("mean_delay")
    return weeks.read().select(*_WEEK_KEY, "n_calls", "n_late", mean_delay)


def get_stop_upserts(incoming: DataFrame, stops: KeyedTable) -> DataFrame:
    """Return each stop's latest incoming row if new or newer, with the existing row as `before`.

    Reads only the months in `incoming` and resolves row versions only for the affected runs.
    """
    run_keys = incoming.select(RUN_KEY).distinct()
    existing = within_months_of(stops.read(matching=run_keys), incoming, "run_date")
    columns = [*STOP_KEY, *LOAD_ORDER, "station", "delay_min"]
    paired = pair_row_versions(
        existing.select(columns), incoming.select(columns), STOP_KEY, incoming
    )

    def get_version(side: str) -> Column:
        return struct(*(col(side)[name].alias(name) for name in LOAD_ORDER))

    is_newer = col("before").isNull() | (get_version("after") > get_version("before"))
    return paired.filter(col("after").isNotNull() & is_newer).select(
        *STOP_KEY, "after.*", "before"
    )


def _compute_weekly_deltas(delays: DataFrame, sign: int) -> DataFrame:
    """Return signed deltas per stop, using decimals so retractions leave no rounding error.

    Outliers (delays of thousands of years) could overflow decimal sums and are summed separately.
    """
    delay = sign * col("delay_min")
    is_outlier = F.abs(delay) >= 1e9
    return filter_reported_delays(delays).select(
        "station",
        trunc("run_date", "week").alias("week_start"),
        lit(sign).alias("n_calls"),
        when(is_late("delay_min"), sign).otherwise(0).alias("n_late"),
        when(is_outlier, 0).otherwise(delay).cast(_DECIMAL_TYPE).alias("total_delay"),
        when(is_outlier, delay).otherwise(0).alias("freak_delay"),
    )


def _aggregate_weeks(df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in df.columns if name not in _WEEK_KEY]
    return df.groupBy(_WEEK_KEY).agg(*sums)


def raise_rain_alerts(
    landing: str,
    weather_landing: str,
    work: Workspace,
    delay_above: float = 60,
    precipitation_from: float = 10,
) -> DataFrame:
    """Alert once per run and station with both a long delay and heavy rain; return all alerts.

    `weather_landing` receives `train_weather` rows. Both streams are filtered by their thresholds
    and deduplicated before the join, so only distinct qualifying keys are kept in state.
    """
    alerts = work.table(
        "live/rain_alerts", "train_no string, run_date date, station string"
    )
    long_delays = (
        stream_input(work.spark, landing, "delay_history")
        .filter(col("delay_min") > delay_above)
        .select(*RUN_KEY, "station")
    )
    heavy_rain = (
        stream_input(work.spark, weather_landing, "train_weather")
        .filter(col("precipitation_sum") >= precipitation_from)
        .select("train_no", col("obs_date").alias("run_date"))
    )
    new_alerts = deduplicate_stream(long_delays).join(
        deduplicate_stream(heavy_rain), RUN_KEY
    )
    run_stateful_micro_batches(new_alerts, work, "rain_alerts", alerts.append, "append")
    return alerts.read()
