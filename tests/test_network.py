"""Tests for graph and similarity jobs against in-memory reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from statistics import fmean

import pytest

from tests.awkward import DAYS, BASE_TIMESTAMP, write_tables
from tests.by_hand import find_components
from tests.comparison import assert_same_rows, to_tuples, get_sql_rows
from tracklag.operators import graph
from tracklag.operators.joins import partners
from tracklag.operators.similarity import find_similar_sets
from tracklag.queries import network
from tracklag.session import create_small_dataframe


def reference_shortest_distances(source, weights: dict[tuple, float]) -> dict:
    adjacency = defaultdict(list)
    for (src, dst), cost in weights.items():
        adjacency[src].append((cost, dst))
    distances, queue = {}, [(0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost
            for weight, dst in adjacency[node]:
                heapq.heappush(queue, (cost + weight, dst))
    return distances


def shortest_paths_from_zero(spark, weights: dict[tuple, float]) -> list[tuple]:
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_small_dataframe(spark, rows, "src int, dst int, weight double")
    return to_tuples(
        graph.shortest_paths(
            edges_df, create_small_dataframe(spark, [(0,)], "node int")
        )
    )


def assert_shortest_paths(
    rows: list[tuple], source, weights: dict[tuple, float]
) -> None:
    costs = reference_shortest_distances(source, weights)
    hops = reference_shortest_distances(source, dict.fromkeys(weights, 1))
    assert_same_rows(
        [row[:3] for row in rows], [(n, float(costs[n]), hops[n]) for n in costs]
    )
    predecessors = {row[0]: row[3] for row in rows}
    assert predecessors.pop(source) is None
    for node, predecessor in predecessors.items():
        assert costs[predecessor] + weights[predecessor, node] == pytest.approx(
            costs[node]
        )
    assert find_components(costs, predecessors.items()) == {frozenset(costs)}


def test_connected_components_converge_quickly_on_long_chains(spark, monkeypatch):
    chain = [(n, n + 1) for n in range(3000) if n != 2000]
    edges = [*chain, *((-1, -n) for n in range(2, 500)), (7, 7), (1, 0)]
    iterations = []
    choose_leaders = graph._choose_leaders
    monkeypatch.setattr(
        graph,
        "_choose_leaders",
        lambda df, seed: iterations.append(seed) or choose_leaders(df, seed),
    )
    components = defaultdict(set)
    edges_df = create_small_dataframe(spark, edges, "src int, dst int")
    for node, label in to_tuples(graph.connected_components(edges_df)):
        components[label].add(node)
    assert set(map(frozenset, components.values())) == find_components(
        set().union(*edges), edges
    )
    assert len(iterations) <= 12


def test_shortest_paths_are_acyclic_with_zero_weight_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(110)]
    weights = {edge: rng.choice([0.0, 0.0, 0.1, 3.0]) for edge in edges}
    paths = shortest_paths_from_zero(spark, weights)
    assert len(paths) > 30
    assert_shortest_paths(paths, 0, weights)


@pytest.fixture
def frontiers(monkeypatch) -> list[int]:
    """Record the number of frontier nodes in each iteration of a shortest-path search."""
    sizes, relax = [], graph._relax
    monkeypatch.setattr(
        graph, "_relax", lambda *args: sizes.append(args[0].count()) or relax(*args)
    )
    return sizes


def test_shortest_paths_converge_quickly_on_long_chains_and_cycles(spark, frontiers):
    rng = random.Random(4)
    chain = [(n, n + 1) for n in range(600)]
    cycle = [(1000 + n, 1000 + (n + 1) % 5) for n in range(5)]
    edges = [
        *chain,
        *((b, a) for a, b in chain if a % 50),
        (400, 100),
        (0, 500),
        *cycle,
    ]
    weights = {edge: rng.choice([0.0, 0.0, 0.1, 0.2, 0.3]) for edge in edges} | {
        (0, 500): 999.0
    }
    assert_shortest_paths(shortest_paths_from_zero(spark, weights), 0, weights)
    assert len(frontiers) <= 5


def test_shortest_paths_on_grid_expand_only_junction_nodes(spark, frontiers):
    rng, side = random.Random(6), 21
    grid = [(x, y) for x in range(side) for y in range(0, side, 4)]
    edges = [(x * side + y, (x + 1) * side + y) for x, y in grid if x + 1 < side]
    edges += [(y * side + x, y * side + x + 1) for x, y in grid if x + 1 < side]
    edges += [(b, a) for a, b in edges if rng.random() < 0.9]
    weights = {edge: rng.choice([0.0, 0.25, 1 / 3, 7.5]) for edge in edges}
    paths = shortest_paths_from_zero(spark, weights)
    assert_shortest_paths(paths, 0, weights)
    assert len(frontiers) > 8 and sum(frontiers) < len(paths) / 3


def test_trains_sharing_many_stations_are_paired_once(spark, tmp_path, monkeypatch):
    rng, join_input_counts = random.Random(7), []
    history = [
        (
            str(train),
            day,
            pos,
            f"S{pos + train % 3 * 10}",
            rng.random() * 50,
            row_pos,
            BASE_TIMESTAMP,
        )
        for train in range(24)
        for row_pos, day in enumerate(DAYS[train : train + 40])
        for pos in range(15)
    ]
    folder = write_tables(tmp_path, delay_history=history)
    monkeypatch.setattr(
        "tracklag.analytics.network.partners",
        lambda df, *args: join_input_counts.append(df.count()) or partners(df, *args),
    )
    actual = network.train_pair_correlation(spark, folder)
    assert_same_rows(actual, get_sql_rows("train_pair_correlation", folder))
    assert actual.count() > 100 and join_input_counts[0] <= 3 * 24


def test_least_delay_paths(spark, folder):
    station_train_pairs = {
        (row[2], row[0]) for row in get_sql_rows("station_names", folder)
    }
    train_counts = Counter(station for station, _ in station_train_pairs)
    weights = {
        row[:2]: max(row[4], 0.0) for row in get_sql_rows("segment_delay_gain", folder)
    }
    paths = to_tuples(network.least_delay_paths(spark, folder))
    assert_shortest_paths(
        paths, max(sorted(train_counts), key=train_counts.get), weights
    )


def test_station_importance_matches_reference_pagerank(spark, folder):
    stations = {row[3] for row in get_sql_rows("current_delays", folder)}
    edge_counts = Counter(row[2:4] for row in get_sql_rows("movements", folder))
    out_degree = Counter(src for src, _ in edge_counts.elements())
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        dangling_mass = sum(
            score for station, score in scores.items() if not out_degree[station]
        )
        contribs = dict.fromkeys(stations, dangling_mass / len(stations))
        for (src, dst), n in edge_counts.items():
            contribs[dst] += scores[src] * n / out_degree[src]
        scores = {
            station: 0.15 / len(stations) + 0.85 * contrib
            for station, contrib in contribs.items()
        }
    assert_same_rows(network.station_importance(spark, folder), scores.items())


def test_disruption_episodes(spark, folder):
    delays = defaultdict(list)
    for _, day, _, station, delay in get_sql_rows("current_delays", folder):
        if delay is not None:
            delays[day, station].append(delay)
    means = {key: fmean(values) for key, values in delays.items() if fmean(values) > 60}
    spatial_edges = [
        ((day, a), (day, b)) for _, day, a, b, _ in get_sql_rows("movements", folder)
    ]
    temporal_edges = [((day, code), (day + timedelta(1), code)) for day, code in means]
    expected = [
        (
            *min(nodes),
            max(nodes)[0],
            len({node[1] for node in nodes}),
            len(nodes),
            max(map(means.get, nodes)),
        )
        for nodes in find_components(means, spatial_edges + temporal_edges)
    ]
    assert_same_rows(network.disruption_episodes(spark, folder), expected)


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    sets = {
        owner: {0, *rng.sample(range(14), rng.randrange(12))} for owner in range(250)
    }
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    expected = [
        (a, b, len(sets[a] & sets[b]), float(similarity))
        for a, b in combinations(sets, 2)
        if (similarity := Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        >= threshold
    ]
    actual = find_similar_sets(
        create_small_dataframe(spark, rows, "owner int, item int"), threshold
    )
    assert_same_rows(actual, expected)
