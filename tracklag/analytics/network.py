"""Graph analytics on the rail network and delay propagation between stations and trains."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    arrays_overlap,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    md5,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from tracklag.analytics.punctuality import compute_segment_delay_changes
from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.functions.measures import correlation, is_late, mean_where, month_start
from tracklag.operators.graph import connected_components, page_rank, shortest_paths
from tracklag.operators.history import (
    RUN_KEY,
    build_departures,
    final_delay,
    filter_reported_delays,
)
from tracklag.operators.joins import partners, salted_join
from tracklag.operators.ordering import first_per_key, date_island_id
from tracklag.operators.similarity import find_similar_sets
from tracklag.session import materialize, get_sort_task_count
from tracklag.sources.tables import fingerprint

_EDGE_COLUMN_MAPPING = {"from_station": "src", "to_station": "dst"}


def _build_station_graph(delays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return station nodes and edges weighted by train movements, scanning the input once."""
    movement_counts = (
        build_departures(delays)
        .groupBy(*_EDGE_COLUMN_MAPPING)
        .agg(count("*").alias("weight"))
    )
    edges = materialize(movement_counts.withColumnsRenamed(_EDGE_COLUMN_MAPPING))
    return edges.select(col("src").alias("node")).distinct(), edges.dropna(subset="dst")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def find_station_components(delays: DataFrame) -> DataFrame:
    """Return each station's connected component: its lowest station code (`network`) and size."""
    stations = _with_component(*_build_station_graph(delays))
    components = stations.groupBy("component").agg(
        F.min("node").alias("network"), count("*").alias("n_stations")
    )
    return salted_join(stations, components, ["component"], ["node"]).select(
        col("node").alias("station"), "network", "n_stations"
    )


def find_busiest_station(delay_history: DataFrame) -> DataFrame:
    """Return the single `station` served by the most distinct trains over the full history."""
    return (
        delay_history.groupBy("station")
        .agg(count_distinct("train_no").alias("n_trains"))
        .orderBy(desc("n_trains"), "station")
        .limit(1)
        .select("station")
    )


def find_least_delay_routes(delays: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the path with the least accumulated delay to each station reachable from `sources`."""
    edges = (
        compute_segment_delay_changes(delays)
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .withColumn("weight", greatest("mean_gain", lit(0.0)))
    )
    return shortest_paths(edges, sources.select(col("station").alias("node"))).select(
        col("node").alias("station"),
        col("cost").alias("least_delay"),
        col("links").alias("min_links"),
        col("previous").alias("previous_station"),
    )


def compute_station_pagerank(delays: DataFrame) -> DataFrame:
    """Compute each station's PageRank `score`, weighting edges by train movements."""
    return page_rank(*_build_station_graph(delays)).withColumnRenamed("node", "station")


def detect_disruptions(delays: DataFrame, delay_threshold: float = 60) -> DataFrame:
    """Group station-days with a mean delay above `delay_threshold` into connected disruptions.

    Station-days are connected if they are adjacent on a route or consecutive at one station.
    Consecutive days are collapsed into one node up front, so the connected components step only
    has to process edges between stations.
    """
    calls = materialize(
        build_departures(delays).select("run_date", *_EDGE_COLUMN_MAPPING, "delay_min")
    )
    # Few rows in a file share a station and date, so map-side aggregation would only cause spills.
    disrupted_days = materialize(
        filter_reported_delays(calls)
        .select(col("from_station").alias("station"), "run_date", "delay_min")
        .repartition(
            get_sort_task_count(calls.sparkSession, calls.count()),
            "station",
            "run_date",
        )
        .groupBy("station", "run_date")
        .agg(avg("delay_min").alias("mean_delay"))
        .filter(col("mean_delay") > delay_threshold)
        .withColumn(
            "node", concat_ws(" ", date_island_id("station", "run_date"), "station")
        )
    )
    edges = calls
    for station_col, endpoint_col in _EDGE_COLUMN_MAPPING.items():
        nodes = disrupted_days.select("run_date", "station", "node").toDF(
            "run_date", station_col, endpoint_col
        )
        edges = edges.join(nodes, ["run_date", station_col])

    first_day = F.min(struct("run_date", "station"))
    return (
        _with_component(disrupted_days, edges)
        .groupBy("component")
        .agg(
            first_day["run_date"].alias("start_date"),
            first_day["station"].alias("first_station"),
            F.max("run_date").alias("end_date"),
            count_distinct("station").alias("n_stations"),
            count("*").alias("n_station_days"),
            F.max("mean_delay").alias("peak_delay"),
        )
        .drop("component")
    )


def compute_shared_track_correlations(
    delays: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate the final delays of each pair of trains that share a track segment.

    Only trains with at least `min_days` runs are joined, and the join key is the link rather than
    the station. Each row carries its train's delay series, so a pair is evaluated within one row,
    at its first shared link. No data that scales with the number of pairs is shuffled.
    """
    trains = materialize(
        _aggregate_by_train_month(delays)
        .groupBy("train_no")
        .agg(
            array_distinct(flatten(collect_set("links"))).alias("links"),
            map_from_entries(collect_list(struct("month_start", "delays"))).alias(
                "months"
            ),
            F.sum(array_size(array_compact("delays"))).alias("n_runs"),
        )
        .filter(col("n_runs") >= min_days)
    )
    train_links = materialize(
        _merge_equivalent_links(
            trains.select("train_no", explode("links").alias("link"))
        )
        .groupBy("train_no")
        .agg(sort_array(collect_list("link")).alias("links"))
        .join(trains.select("train_no", "months"), "train_no")
    ).select("*", posexplode("links").alias("place", "link"))

    train_links = train_links.selectExpr(
        "train_no", "link", "months", "slice(links, 1, place) AS earlier"
    )
    shares_earlier_link = arrays_overlap("a.earlier", "b.earlier")
    pairs = partners(train_links, ["link"], "train_no").filter(~shares_earlier_link)
    pair_stats = with_columns_evaluated_once(
        pairs, found=_correlate_series(col("a.months"), col("b.months"))
    )
    correlations = pair_stats.selectExpr(
        "a.train_no AS train_a", "b.train_no AS train_b", "found.*"
    )
    return correlations.filter(col("n_days") >= min_days)


def _merge_equivalent_links(train_links: DataFrame) -> DataFrame:
    """Replace each shared `link` with a hash of its train set, merging links with equal sets."""
    hashes = (fingerprint(xxhash64(lit(seed), "train_no")) for seed in range(2))
    train_set_hash = md5(concat(*hashes)).alias("name")
    link_hashes = train_links.groupBy("link").agg(train_set_hash, count("*").alias("n"))
    shared_links = salted_join(
        train_links, link_hashes.filter("n > 1"), ["link"], ["train_no"]
    )
    return shared_links.select("train_no", col("name").alias("link")).distinct()


def _correlate_series(left: Column, right: Column) -> Column:
    """Return the overlapping `n_days` and `correlation` of two maps of month to daily delays."""

    def get_common_days(month: Column) -> Column:
        days = arrays_zip(left[month].alias("x"), right[month].alias("y"))
        return F.filter(days, lambda day: day["x"].isNotNull() & day["y"].isNotNull())

    def update_moments(acc: Column, day: Column) -> Column:
        # Welford's algorithm keeps the variance of a constant series at exactly zero.
        n = acc[0] + 1
        dx = day["x"] - acc[1]
        dy = day["y"] - acc[2]
        products = enumerate([dx * dx, dy * dy, dx * dy], 3)
        second_moments = (
            acc[index] + product * acc[0] / n for index, product in products
        )
        return array(n, acc[1] + dx / n, acc[2] + dy / n, *second_moments)

    def finalize_correlation(acc: Column) -> Column:
        pearson = try_divide(acc[5], sqrt(acc[3] * acc[4]))
        return struct(
            acc[0].cast("bigint").alias("n_days"), pearson.alias("correlation")
        )

    months = array_intersect(map_keys(left), map_keys(right))
    return aggregate(
        flatten(transform(months, get_common_days)),
        lit([0.0] * 6),
        update_moments,
        finalize_correlation,
    )


def _aggregate_by_train_month(delays: DataFrame) -> DataFrame:
    """Collect the `links` used and 31 daily final `delays` (null if absent) per train and month."""
    endpoints = col("from_station"), col("to_station")
    link = struct(least(*endpoints).alias("low"), greatest(*endpoints).alias("high"))
    is_link_row = col("for_link")
    delay_entry = when(col("day").isNotNull(), struct("day", "final_delay"))
    daily_delays = array(*(try_element_at("by_day", lit(day)) for day in range(1, 32)))
    # collect_list sorts its input, so pre-aggregate to reduce the row count. Each stop is emitted
    # twice: once for its run and once for its link.
    return (
        build_departures(delays)
        .withColumns({"month_start": month_start("run_date"), "day": F.day("run_date")})
        .withColumn("for_link", explode(lit([False, True])))
        .groupBy(
            "train_no",
            "month_start",
            when(~is_link_row, col("day")).alias("day"),
            when(is_link_row & (endpoints[0] != endpoints[1]), link).alias("link"),
        )
        .agg(final_delay())
        .groupBy("train_no", "month_start")
        .agg(
            sort_array(collect_list("link")).alias("links"),
            map_from_entries(collect_list(delay_entry)).alias("by_day"),
        )
        .select("train_no", "month_start", "links", daily_delays.alias("delays"))
    )


def find_similar_trains(
    delay_history: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all train pairs whose station sets have a Jaccard similarity of at least `threshold`."""
    train_stations = delay_history.select(
        col("train_no").alias("owner"), col("station").alias("item")
    )
    pairs = find_similar_sets(train_stations.distinct(), threshold)
    return pairs.withColumnsRenamed({"owner_a": "train_a", "owner_b": "train_b"})


def compute_knock_on_delays(delays: DataFrame, max_days: int = 7) -> DataFrame:
    """Relate each train's departure delay to the arrival delay of its inbound train.

    The inbound run is the latest run of another train on the reverse route, 1 to `max_days` days
    earlier. Only the first two trains per route and day can match, which limits join fan-out on
    busy routes.
    """
    stop = struct("station_pos", "station", "delay_min")
    runs = materialize(
        delays.groupBy(RUN_KEY)
        .agg(F.min(stop).alias("start"), F.max(stop).alias("end"))
        .filter("start.station != end.station")
    )
    route_day_key = ["run_date", "origin", "destination"]
    outbound = runs.select(*RUN_KEY, "start.station", "end.station", "start.delay_min")
    route_day_window = Window.partitionBy(route_day_key).orderBy("inbound_train_no")
    inbound = (
        runs.select(*RUN_KEY, "end.station", "start.station", "end.delay_min")
        .toDF("inbound_train_no", *route_day_key, "arrival")
        .repartition(*route_day_key)
        .withColumn("turn", row_number().over(route_day_window))
        .filter("turn <= 2")
        .withColumnRenamed("run_date", "inbound_date")
    )

    def date_bucket(date_col: str) -> Column:
        return floor(unix_date(date_col) / max_days)

    # With buckets of `max_days` days, an inbound run can only match its own bucket or the next.
    candidate_buckets = explode(
        array(date_bucket("inbound_date"), date_bucket("inbound_date") + 1)
    )
    candidates = (
        outbound.toDF("train_no", *route_day_key, "departure")
        .withColumn("period", date_bucket("run_date"))
        .join(
            inbound.withColumn("period", candidate_buckets),
            ["period", "origin", "destination"],
        )
        .withColumn("wait", date_diff("run_date", "inbound_date"))
        .filter(col("wait").between(1, max_days))
        .filter("train_no != inbound_train_no")
    )
    return (
        first_per_key(candidates, RUN_KEY, ["wait", "turn"])
        .dropna(subset=["arrival", "departure"])
        .groupBy("train_no", "inbound_train_no")
        .agg(
            count("*").alias("n_pairs"),
            count_if(is_late("arrival")).alias("n_late_inbound"),
            mean_where(is_late("arrival"), "departure").alias("mean_after_late"),
            mean_where(~is_late("arrival"), "departure").alias("mean_after_on_time"),
            correlation("arrival", "departure").alias("correlation"),
        )
    )
