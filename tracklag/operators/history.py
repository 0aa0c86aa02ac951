"""Current-state views of the delay and weather histories, whose loads overlap and repeat.

Raw histories can hold any number of rows per key. These views deduplicate to one row per stop of a
run, or per day, and pre-aggregate skewed keys before the shuffle. A run is then bounded by its
route length, and a train's runs or a station's days by the number of calendar days, so window
functions over them are safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_count,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tracklag.operators.ordering import last_per_key
from tracklag.operators.packing import repartition_packed
from tracklag.schemas import MEASURES
from tracklag.session import ROWS_PER_TASK, get_sort_task_count

TRAIN_KEY = ["train_no"]
RUN_KEY = ["train_no", "run_date"]
STOP_KEY = [*RUN_KEY, "station_pos"]
STOP_KEY_BY_DATE = ["run_date", "train_no", "station_pos"]
ROUTE_STOP = ["train_no", "station_pos", "station"]
WEATHER_KEY = ["train_no", "obs_date"]
LOAD_ORDER = ["loaded_at", "row_pos"]
# Sorting this many stops takes about 40 MB, leaving a task enough memory for downstream steps.
STOPS_PER_TASK = 250_000


def repartition_by_key(
    rows: DataFrame,
    reduce_skewed: Callable[[DataFrame], DataFrame] | None,
    by: Sequence[str] = TRAIN_KEY,
    sized_like: DataFrame | None = None,
    packed_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition `by` train or run so downstream aggregations and windows share one shuffle.

    No sort precedes the shuffle, so adjacent rows stay together and compress well. `rows` (or
    `sized_like`, if given) is counted first so that each partition can be sorted in memory. Trains
    too large for one task are passed through `reduce_skewed`, which drops redundant rows. If that
    is None, a skewed input is returned unchanged for downstream aggregations to reduce.

    Stops with equal `packed_by` values are packed into one row for the shuffle. Map tasks then
    buffer far less data, so they can write to more, smaller partitions.
    """
    train_counts = (
        (rows if sized_like is None else sized_like).groupBy("train_no").count()
    )
    skewed_train_no = when(col("count") > ROWS_PER_TASK, col("train_no"))
    n_rows, skewed_trains = train_counts.agg(
        zeroifnull(F.sum("count")), collect_list(skewed_train_no)
    ).first()
    if skewed_trains:
        if reduce_skewed is None:
            return rows
        is_skewed = col("train_no").isin(skewed_trains).eqNullSafe(True)
        rows = rows.filter(~is_skewed).unionByName(
            reduce_skewed(rows.filter(is_skewed))
        )
    if packed_by:
        n_partitions = get_sort_task_count(rows.sparkSession, n_rows, STOPS_PER_TASK)
        return repartition_packed(rows, n_partitions, by, packed_by)
    return rows.repartition(get_sort_task_count(rows.sparkSession, n_rows), *by)


def deduplicate_by_train(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, partitioned by train."""
    return repartition_by_key(
        rows, lambda skewed_rows: skewed_rows.distinct()
    ).distinct()


def pair_row_versions(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Pair each key's maximum existing row (`before`) with its maximum incoming row (`after`).

    A missing side is null. Rows are compared by their non-key columns, from left to right. Both
    sides are deduplicated and matched in a single shuffle, which leaves them partitioned by train.
    """

    def nest_values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, struct(*rows.drop(*keys).columns).alias(name))

    def max_per_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(F.max(name).alias(name) for name in ("before", "after"))
        )

    combined = nest_values(existing, "before").unionByName(
        nest_values(incoming, "after"), allowMissingColumns=True
    )
    return max_per_key(repartition_by_key(combined, max_per_key, sized_like=sized_like))


def current_delays(
    delay_history: DataFrame, *aggregates: Column, by: Sequence[str] = TRAIN_KEY
) -> DataFrame:
    """Return the latest loaded row for each stop of each run, even if its delay is null.

    The result is partitioned by train. Callers that go on to join on runs can partition `by` run.
    """

    def keep_latest(rows: DataFrame) -> DataFrame:
        return last_per_key(rows, STOP_KEY, LOAD_ORDER, *aggregates)

    # Keys are never null, but joins would infer this filter on only some branches of a plan.
    # Applying it here gives every branch an identical scan, so they reuse one shuffle.
    filtered = delay_history.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in STOP_KEY)
    )
    reduce_skewed = None if aggregates else keep_latest
    return keep_latest(
        repartition_by_key(
            filtered, reduce_skewed, by, packed_by=[*RUN_KEY, *LOAD_ORDER]
        )
    )


def filter_reported_delays(delays: DataFrame) -> DataFrame:
    """Keep rows with a non-null delay. A missing report is never treated as zero."""
    return delays.filter(col("delay_min").isNotNull())


def final_delay() -> Column:
    """Return an aggregate expression for the delay at a run's last reporting stop."""
    reported_pos = when(col("delay_min").isNotNull(), col("station_pos"))
    return max_by("delay_min", reported_pos).alias("final_delay")


def final_delays(delays: DataFrame) -> DataFrame:
    """Return the `final_delay` of each run that has at least one reported delay."""
    return filter_reported_delays(delays).groupBy(RUN_KEY).agg(final_delay())


def build_departures(delays: DataFrame) -> DataFrame:
    """Pair each stop of a run (`from_station`) with the `to_station` at the next position, if any.

    `gain` is the change in delay between the two stops, or null unless both reported a delay.
    """
    route_window = Window.partitionBy(RUN_KEY).orderBy("station_pos")
    lead_cols = ("station_pos", "station", "delay_min")
    with_next_stop = delays.withColumns(
        {f"next_{name}": lead(name).over(route_window) for name in lead_cols}
    )
    is_adjacent = col("next_station_pos") - 1 == col("station_pos")
    return with_next_stop.select(
        *STOP_KEY,
        "delay_min",
        col("station").alias("from_station"),
        when(is_adjacent, col("next_station")).alias("to_station"),
        when(is_adjacent, col("next_delay_min") - col("delay_min")).alias("gain"),
    )


def get_current_weather(
    train_weather: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the latest loaded `measures` for each train and day."""
    versions = train_weather.select(*WEATHER_KEY, *measures, "loaded_at")
    return last_per_key(versions, WEATHER_KEY, ["loaded_at"]).drop("loaded_at")


def with_weather(rows: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Join the weather at the train's origin on `run_date`, as given by `get_current_weather`."""
    return rows.join(weather.withColumnRenamed("obs_date", "run_date"), RUN_KEY, how)


def build_delay_load(
    file_delays: DataFrame, delay_history: DataFrame, own_files_win: bool = False
) -> DataFrame:
    """Build one history load, without `loaded_at`, from the delays unpivoted from files.

    Each stop of a run is deduplicated to the last row of the last file by path that contains it.
    With `own_files_win`, a train's own file takes precedence over copies in deeper folders. The
    stop's current history row, if any, is included as `before`.
    """
    depth = regexp_count("file_path", lit("/")) if own_files_win else lit(0)
    incoming = file_delays.dropna(subset="train_no").withColumn("height", -depth)
    stops = pair_row_versions(
        delay_history.select(*STOP_KEY, *LOAD_ORDER, "station", "delay_min"),
        incoming.select(
            *STOP_KEY, "height", "file_path", "row_pos", "station", "delay_min"
        ),
        STOP_KEY,
    ).filter(col("after").isNotNull())
    row_pos = dense_rank().over(Window.partitionBy("train_no").orderBy("run_date")) - 1
    value_cols = "after.station", "after.delay_min"
    return stops.select(*STOP_KEY, *value_cols, row_pos.alias("row_pos"), "before")


def get_latest_origins(delay_history: DataFrame) -> DataFrame:
    """Return each train's `origin`: the latest loaded version of its latest run's first stop."""
    sort_key = struct("run_date", -col("station_pos"), *LOAD_ORDER)
    origin = max_by("station", sort_key).alias("origin")
    return delay_history.groupBy("train_no").agg(origin)


def find_revised_delays(delay_history: DataFrame) -> DataFrame:
    """Find stops whose first and latest delays differ, as `filled`, `withdrawn` or `changed`."""
    first_delay = col("first_delay")
    last_delay = col("last_delay")
    return (
        deduplicate_by_train(delay_history.drop("station"))
        .groupBy(STOP_KEY)
        .agg(
            min_by("delay_min", struct(*LOAD_ORDER)).alias("first_delay"),
            max_by("delay_min", struct(*LOAD_ORDER)).alias("last_delay"),
            F.max("loaded_at").alias("last_loaded_at"),
            count("*").alias("n_versions"),
        )
        .filter(~first_delay.eqNullSafe(last_delay))
        .withColumn(
            "revision",
            when(first_delay.isNull(), "filled")
            .when(last_delay.isNull(), "withdrawn")
            .otherwise("changed"),
        )
    )


def build_route_history(delays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 route history: one row per train's consecutive runs on the same route."""
    stops = sort_array(collect_list(struct("station_pos", "station")))
    runs = delays.groupBy(RUN_KEY).agg(stops["station"].alias("route"))
    date_window = Window.partitionBy("train_no").orderBy("run_date")
    route_changed = ~col("route").eqNullSafe(lag("route").over(date_window))
    versions = (
        runs.withColumn("changed", route_changed.cast("int"))
        .withColumn("version_no", F.sum("changed").over(date_window).cast("int"))
        .groupBy("train_no", "version_no", "route")
        .agg(F.min("run_date").alias("valid_from"), count("*").alias("n_runs"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("train_no").orderBy("version_no")
    )
    return versions.select(
        "train_no",
        "version_no",
        "route",
        "valid_from",
        valid_to.alias("valid_to"),
        "n_runs",
    )
