"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_same_rows, to_tuples
from tracklag.llm import projected_search
from tracklag.llm.projected_search import (
    KdTree,
    approximate_top_k,
    chi_square_quantile,
    measure_recall,
)
from tracklag.llm.threshold_search import exact_top_k, threshold_search
from tracklag.llm.vector_blocks import Block, TopKCandidates
from tracklag.session import create_small_dataframe

INVALID_VECTOR_ROWS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan, 1.0]),
    (-40, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def table(spark, rows: list[tuple]):
    vectors = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return vectors.withColumns(
        dict.fromkeys(["block", "score", "rank", "task"], lit("mine"))
    )


def make_random_vectors(n: int, dim: int) -> list[tuple]:
    """Return (id, vector) rows with varying norms, where every third vector is identical."""
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((n, dim)) * rng.uniform(0.5, 1.5, (n, 1))
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist()))


def brute_force_top_k(rows: list[tuple], k: int, every: int = 10) -> list[tuple]:
    result = []
    for query_id, query in (row for row in rows if row[0] % every == 0):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        result += [(query_id, rank, n, -score) for rank, (score, n) in ranked]
    return result


@pytest.mark.parametrize(("scale", "block_values"), [(256, 10**6), (2, 200)])
def test_exact_search_matches_brute_force_with_ties_across_block_sizes(
    spark, scale, block_values
):
    rows = [
        *make_random_vectors(600, 6),
        (700, [0.0] * 6),
        (710, []),
        (720, [-3.0]),
        (721, [1.0] * 8),
    ]
    vectors = table(spark, [*rows, *rows[:30], (1, [-99.0]), *INVALID_VECTOR_ROWS])
    actual = exact_top_k(
        vectors.filter("vec_id % 10 = 0"), vectors, 5, scale, block_values
    )
    quantized_rows = [
        (n, [math.floor(scale * x) for x in vector]) for n, vector in rows
    ]
    assert_same_rows(actual, brute_force_top_k(quantized_rows, 5))


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    vectors = table(
        spark, [(0, [2.0**30 + 1]), (1, [2.0**30 + 3]), (2, [1e30]), (3, [-1e30])]
    )
    expected = [(1, 2, 2**63 - 1), (2, 1, (2**30 + 1) * (2**30 + 3)), (3, 3, 1 - 2**63)]
    actual = exact_top_k(vectors.filter("vec_id = 0"), vectors, 5, scale=1)
    assert_same_rows(actual.drop("query_id"), expected)


def test_threshold_search_terminates_early(monkeypatch):
    block = Block(
        np.arange(50_000), np.random.default_rng(1).integers(-999, 999, (50_000, 2))
    )
    queries = Block(np.array([-1]), np.array([[5, -3]]))
    top_k = TopKCandidates(queries.ids, 3, np.dtype(np.int64))
    steps = []
    offer = top_k.offer
    monkeypatch.setattr(top_k, "offer", lambda *args: steps.append(1) or offer(*args))
    threshold_search(queries, block, top_k)
    assert top_k.scores[0].tolist() == sorted(block.vectors @ [5, -3])[:-4:-1]
    # The scan depth grows by a factor of 1.5 per step.
    assert 1.5 ** len(steps) < 2000


@pytest.mark.parametrize("block_values", [10**6, 8000])
def test_approximate_search_has_high_recall_and_exact_scores(spark, block_values):
    rows = make_random_vectors(1500, 24)
    vectors = table(
        spark, [*rows, *rows[:30], (-50, [0.0] * 24), (-60, []), *INVALID_VECTOR_ROWS]
    )
    queries = vectors.filter("vec_id % 10 = 0")
    result = approximate_top_k(queries, vectors, 10, block_values=block_values)
    actual = sorted(to_tuples(result))
    expected = brute_force_top_k(rows, 10)

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.dot(rows[query_id][1], rows[vec_id][1]), abs=1e-12
        )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert recall >= 0.95
    assert measure_recall(result, queries, vectors, 10) == pytest.approx(recall)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [0.5]),
        (4, [1.0, 0.0, 7.0]),
    ]
    vectors = table(spark, rows)
    assert_same_rows(
        approximate_top_k(vectors, vectors, 20), brute_force_top_k(rows, 20, every=1)
    )


def test_early_termination_skips_distant_clusters(monkeypatch):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_normal((100, 32)), 50, axis=0) + rng.normal(
        0, 0.1, (5000, 32)
    )
    block = Block(
        np.arange(5000), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    queries = block.subset(slice(0, None, 50))
    verify = projected_search._verify
    verified = []
    monkeypatch.setattr(
        projected_search,
        "_verify",
        lambda *args: verified.append(args[3].sum()) or verify(*args),
    )
    top_k = TopKCandidates(queries.ids, 10, vectors.dtype)
    projected_search.projected_search(
        queries, block, top_k, 8, chi_square_quantile(0.97, 8), 0
    )
    assert (top_k.ids // 50 == queries.ids[:, None] // 50).all()
    assert sum(verified) < 0.1 * 100 * 5000


def test_kd_tree_shell_query_matches_brute_force():
    points, centres = np.split(
        np.random.default_rng(3).standard_normal((2020, 4)), [2000]
    )
    inner = np.full(20, 0.5)
    outer = np.linspace(0, 4, 20)
    actual = np.zeros((20, 2000), bool)
    tree = KdTree(points, np.arange(2000))
    for query_indices, point_indices, in_shell in tree.shell(
        centres, np.arange(20), inner, outer
    ):
        actual[np.ix_(query_indices, point_indices)] = in_shell
    squared_distances = ((centres[:, None] - points) ** 2).sum(axis=2)
    assert np.array_equal(
        actual, (squared_distances > 0.5) & (squared_distances <= outer[:, None])
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.99, 8)]]
    assert actual == pytest.approx([3.8415, 1.3863, 20.0902], abs=1e-4)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_input_or_self_match_returns_no_rows(spark, search):
    single_df = table(spark, [(0, [1.0])])
    empty_df = table(spark, [])
    for queries, corpus in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert search(queries, corpus, 3).collect() == []
