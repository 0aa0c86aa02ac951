"""Iterative graph algorithms using joins and aggregations over an edge table of `src` and `dst`.

No step collects a node's neighbours: messages to a hub are aggregated map-side, and each join
reshuffles both sides so adaptive query execution (AQE) can split a hub's skewed partition. Every
iteration is saved to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tracklag.operators.joins import salted_join
from tracklag.session import Materializer, checkpoint, materialize, temporary_steps

# Unlike doubles, decimals sum identically in any order, so a contracted edge costs exactly the sum
# of its original edges.
_COST_TYPE = "decimal(37,16)"
_TABLES_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has a neighbour with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a nearby node
    with a low hash until no edges remain. The number of iterations is logarithmic in the number of
    nodes, regardless of graph diameter. The label is one of the component's nodes.
    """
    with temporary_steps(edges.sparkSession) as save:
        links = save(_normalize_edges(edges))
        leader_mappings = []
        while not links.isEmpty():
            leaders = save(_choose_leaders(links, seed=len(leader_mappings)))
            leader_mappings.append(leaders)
            links = save(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(links, "src", leaders), "dst", leaders
                    )
                )
            )

        labels = (
            leader_mappings.pop() if leader_mappings else links.toDF("node", "leader")
        )
        for leaders in reversed(leader_mappings):
            labels = _relabel_nodes(leaders, "leader", labels)
        return materialize(labels.select("node", col("leader").alias("component")))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Hop to the min-hash neighbour twice from each node; the hop with the lower hash is leader."""

    def build_neighbour_entry(node_col: str, neighbour_col: str) -> Column:
        neighbour = struct(
            xxhash64(lit(seed), neighbour_col).alias("hash"),
            col(neighbour_col).alias("node"),
        )
        return struct(col(node_col).alias("node"), neighbour.alias("neighbour"))

    min_neighbours = (
        links.select(
            inline(
                array(
                    build_neighbour_entry("src", "dst"),
                    build_neighbour_entry("dst", "src"),
                )
            )
        )
        .groupBy("node")
        .agg(F.min("neighbour").alias("first"))
    )
    one_hop = min_neighbours.withColumn("via", col("first.node"))
    two_hops = salted_join(
        one_hop, min_neighbours.toDF("via", "second"), ["via"], ["node"], salts=4
    )
    return two_hops.select("node", least("first", "second")["node"].alias("leader"))


def _relabel_nodes(rows: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    mapping = leaders.select(col("node").alias(node_col), col("leader").alias("_next"))
    relabelled = rows.join(mapping, node_col, "left").withColumn(
        node_col, coalesce("_next", node_col)
    )
    return relabelled.select(rows.columns)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute shortest paths from `sources` over distinct edges with non-negative `weight`.

    For each reachable `node`, returns the minimum total `cost`, the minimum hop count of any path
    as `links`, and the `previous` node on a minimum-cost path. Cost ties are broken by hop count,
    so following `previous` cannot cycle over zero-weight edges.

    Bellman-Ford runs on junctions only, and the chains between them are labelled afterwards. Each
    iteration aggregates only the nodes with a candidate label and writes only those that improve.
    """
    with temporary_steps(edges.sparkSession) as save:
        sources = save(sources)
        spans = _contract_chains(edges, sources, save)
        zero = lit(0)
        null_node = lit(None).cast(sources.schema["node"].dataType)
        frontier = sources.select(
            "node", *_build_labels(zero, zero, null_node, zero, is_new=True)
        )

        label_tables, n_iterations = [], 0
        while not (label_tables and frontier.isEmpty()):
            label_tables.append(frontier)
            # Compact the label tables in tiers so each iteration only has to read a few.
            carry = n_iterations = n_iterations + 1
            while carry % _TABLES_PER_MERGE == 0:
                merged = save(
                    _select_best_labels(
                        _union_existing_labels(label_tables[-_TABLES_PER_MERGE:])
                    )
                )
                label_tables[-_TABLES_PER_MERGE:], carry = [
                    merged
                ], carry // _TABLES_PER_MERGE
            frontier = save(
                _relax(
                    frontier,
                    spans.filter("reaches_junction"),
                    _union_existing_labels(label_tables),
                )
            )

        junctions = _select_best_labels(_union_existing_labels(label_tables))
        nodes = junctions.union(
            _select_best_labels(
                _propagate_labels(junctions, spans.filter("NOT reaches_junction"))
            )
        )
        cost = col("cheap.cost").cast("double").alias("cost")
        return materialize(nodes.select("node", cost, "short.links", "cheap.previous"))


def _prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join so that neither side is broadcast through the driver.

    In a loop, broadcast traffic would total the graph size times the number of iterations.
    """
    return rows.hint("merge")


def _build_labels(
    cost: Column, steps: Column, previous: Column, links: Column, is_new: bool
):
    """Build a node's minimum-cost and minimum-hop labels. On ties, existing labels sort first."""
    new_flag = lit(is_new).alias("is_new")
    path_fields = (
        cost.cast(_COST_TYPE).alias("cost"),
        steps.alias("steps"),
        new_flag,
        previous.alias("previous"),
    )
    return struct(*path_fields).alias("cheap"), struct(
        links.alias("links"), new_flag
    ).alias("short")


def _union_existing_labels(tables: list[DataFrame]) -> DataFrame:
    fields = map(col, ["cheap.cost", "cheap.steps", "cheap.previous", "short.links"])
    return reduce(DataFrame.union, tables).select(
        "node", *_build_labels(*fields, is_new=False)
    )


def _propagate_labels(labels: DataFrame, spans: DataFrame) -> DataFrame:
    fields = (
        "cheap.cost + weight",
        "cheap.steps + length",
        "via",
        "short.links + length",
    )
    outgoing = labels.join(_prevent_broadcast(spans), col("node") == col("src"))
    return outgoing.select(
        col("dst").alias("node"), *_build_labels(*map(expr, fields), is_new=True)
    )


def _select_best_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(
        *(F.min(name).alias(name) for name in ("cheap", "short"))
    )


def _relax(frontier: DataFrame, spans: DataFrame, standing: DataFrame) -> DataFrame:
    candidates = _propagate_labels(frontier, spans)
    existing = standing.join(
        _prevent_broadcast(candidates.select("node").distinct()), "node"
    )
    return _select_best_labels(existing.union(candidates)).filter(
        "cheap.is_new OR short.is_new"
    )


def _contract_chains(
    edges: DataFrame, sources: DataFrame, save: Materializer
) -> DataFrame:
    """Extend each edge (`via` to `dst`) backwards along its chain into a span from junction `src`.

    A junction is a source or a node whose degree is not two. A span that has not reached a junction
    tracks its predecessor in `behind` and doubles in length each iteration (pointer jumping).
    """
    edges = save(
        edges.filter("src != dst").select("src", "dst", col("weight").cast(_COST_TYPE))
    )
    undirected_edges = (
        edges.select("src", "dst")
        .union(edges.select("dst", "src"))
        .toDF("node", "other")
    )
    chain_nodes = save(
        undirected_edges.distinct()
        .groupBy("node")
        .agg(
            count("*").alias("n"),
            F.min("other").alias("low"),
            F.max("other").alias("high"),
        )
        .filter("n = 2")
        .join(sources, "node", "left_anti")
    )
    spans = save(
        edges.join(
            _prevent_broadcast(chain_nodes), col("src") == col("node"), "left"
        ).selectExpr(
            "if(dst = low, high, low) behind",
            "src",
            "src via",
            "dst",
            "weight",
            "1 length",
        )
    )
    # Cap the iterations: a cycle could double forever, but no useful span exceeds the edge count.
    for _ in range(edges.count().bit_length()):
        if (unfinished := spans.dropna(subset="behind")).isEmpty():
            break
        join_condition = expr("a.via = b.behind AND a.dst = b.src")
        sum_exprs = f"CAST(a.weight + b.weight AS {_COST_TYPE})", "a.length + b.length"
        joined = unfinished.alias("b").join(
            _prevent_broadcast(spans).alias("a"), join_condition
        )
        doubled = joined.selectExpr("a.behind", "a.src", "b.via", "b.dst", *sum_exprs)
        spans = save(spans.filter("behind IS NULL").union(doubled))
    finished = spans.filter("behind IS NULL")
    with_dst_nodes = finished.join(
        _prevent_broadcast(chain_nodes), col("dst") == col("node"), "left"
    )
    return save(
        with_dst_nodes.select(
            *spans.columns, col("node").isNull().alias("reaches_junction")
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over a fixed number of iterations.

    Edges are weighted by `weight`. Sinks (no outgoing edges) distribute their score evenly to all
    nodes.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    is_sink = col("outgoing").isNull()
    n_nodes, n_sinks = nodes.agg(count("*"), count_if(is_sink)).first()
    if n_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    scores = nodes.withColumn("score", lit(1 / n_nodes))
    for _ in range(iterations):
        sink_mass = (
            scores.filter(is_sink).agg(F.sum("score")).first()[0] if n_sinks else 0.0
        )
        base_score = (1 - damping + damping * sink_mass) / n_nodes
        contributions = scores.join(edges, col("node") == col("src")).select(
            col("dst").alias("node"),
            (col("score") * col("weight") / col("outgoing")).alias("passed"),
        )
        scores = checkpoint(
            nodes.withColumn("passed", lit(0.0))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("outgoing").alias("outgoing"),
                (base_score + damping * F.sum("passed")).alias("score"),
            )
        )
    return scores.select("node", "score")
