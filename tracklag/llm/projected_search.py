"""Approximate nearest neighbour search with a small random projection index (Sun et al., 2014).

Vectors are projected onto a few Gaussian directions and indexed in a kd-tree. The Gaussian is
2-stable, so the squared projected distance between two vectors is their true squared distance times
a chi-square variable. Each query expands its search radius in the projected space and verifies
candidates on the original vectors. It stops once any vector as close as its k-th result would have
been found with the requested confidence.

Maximum inner product search is reduced to nearest neighbour search by scaling each block into the
unit ball and adding a coordinate that gives every vector unit norm (Neyshabur and Srebro, 2015).
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exists, lit, zeroifnull

from tracklag.llm.vector_blocks import (
    BLOCK_VALUES,
    Block,
    TopKCandidates,
    search_blocks,
    clean_vectors,
)

_LEAF_SIZE = 128
_SHELL_GROWTH = 2.0
_ROUNDING_TOLERANCE = 1e-9


def approximate_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    confidence: float = 0.97,
    dimensions: int = 8,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the approximate top `k` by inner product, as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. Every row is indexed, and each true neighbour
    is found with probability at least `confidence`. Scores are exact: the products of the original
    components, summed in order in double precision. Ties go to the smaller id. A query never
    matches its own id, and gets all candidates if there are fewer than `k`. Zero vectors are
    excluded; see `clean_vectors` for how other invalid and duplicate rows are handled. Results are
    deterministic for a given `seed`.
    """
    stop_ratio = chi_square_quantile(confidence, dimensions)
    search = functools.partial(
        projected_search, dimensions=dimensions, stop_ratio=stop_ratio, seed=seed
    )
    return search_blocks(
        _filter_nonzero_vectors(queries),
        _filter_nonzero_vectors(corpus),
        k,
        search,
        block_values,
    )


def measure_recall(
    found: DataFrame, queries: DataFrame, corpus: DataFrame, k: int
) -> float | None:
    """Compute recall@k of `found` for the given queries against a brute-force search."""
    ground_truth = search_blocks(
        _filter_nonzero_vectors(queries),
        _filter_nonzero_vectors(corpus),
        k,
        _verify_all,
        BLOCK_VALUES,
    )
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(avg(zeroifnull("hit"))).first()[0]


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    return clean_vectors(df.filter(exists(vector, lambda x: x != 0)))


def projected_search(
    queries: Block,
    block: Block,
    leaders: TopKCandidates,
    dimensions: int,
    stop_ratio: float,
    seed: int,
) -> None:
    """Update each query's top-k candidates by searching the projected block in expanding shells.

    All distances are squared. A query stops once the projected distance searched is at least
    `stop_ratio` times the true distance to its k-th result.
    """
    norms = np.linalg.norm(block.vectors, axis=1)
    query_norms = np.linalg.norm(queries.vectors, axis=1)
    max_norm = norms.max()
    augmented = np.column_stack(
        [block.vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]
    )
    # Seed each block separately to limit the impact of one poor random projection.
    rng = np.random.default_rng([seed, int(block.ids[0]) % 2**64])
    projection = rng.standard_normal((augmented.shape[1], dimensions))
    tree = KdTree(augmented @ projection, np.arange(len(augmented)))
    centres = queries.vectors / query_norms[:, None] @ projection[:-1]

    def compute_stop_distance() -> np.ndarray:
        kth_distance = np.maximum(2 - 2 * leaders.to_beat / (query_norms * max_norm), 0)
        return (
            np.minimum(stop_ratio * kth_distance, tree.farthest(centres))
            + _ROUNDING_TOLERANCE
        )

    inner_bound = np.full(len(centres), -np.inf)
    outer_bound = tree.nearest_leaf(centres) + _ROUNDING_TOLERANCE
    while (
        active := np.flatnonzero(
            inner_bound < (stop_distance := compute_stop_distance())
        )
    ).size:
        outer_bound = np.minimum(outer_bound, stop_distance)
        for rows, point_indices, in_shell in tree.shell(
            centres, active, inner_bound, outer_bound
        ):
            _verify(queries, rows, block.subset(point_indices), in_shell, leaders)
        inner_bound[active] = outer_bound[active]
        outer_bound = outer_bound * _SHELL_GROWTH


def _verify(
    queries: Block, rows: np.ndarray, block: Block, wanted, leaders: TopKCandidates
) -> None:
    """Score the query-vector pairs selected by the `wanted` mask and update the top-k candidates.

    Matrix multiplication has no fixed summation order, so its rounding can vary. It is only used to
    prune pairs that clearly cannot reach the top k.
    """
    query_vectors = queries.vectors[rows]
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(block.vectors).max()
    )
    is_candidate = (
        query_vectors @ block.vectors.T >= (leaders.to_beat[rows] - tolerance)[:, None]
    )
    query_indices, vector_indices = np.nonzero(is_candidate & wanted)
    scores = np.zeros(len(query_indices))
    for dim in range(query_vectors.shape[1] if query_indices.size else 0):
        scores += query_vectors[query_indices, dim] * block.vectors[vector_indices, dim]
    leaders.offer(rows[query_indices], block.ids[vector_indices], scores)


def _verify_all(queries: Block, block: Block, leaders: TopKCandidates) -> None:
    for start in range(0, len(block.ids), _LEAF_SIZE):
        batch = block.subset(slice(start, start + _LEAF_SIZE))
        _verify(queries, np.arange(len(queries.ids)), batch, True, leaders)


class KdTree:
    """A kd-tree of indexed points, median-split on the widest dimension down to `_LEAF_SIZE`."""

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        self._low = points.min(axis=0)
        self._high = points.max(axis=0)
        self._children = []
        if len(points) <= _LEAF_SIZE:
            self._points, self._members = points, indices
        else:
            halves = np.array_split(
                np.argsort(points[:, np.argmax(self._high - self._low)]), 2
            )
            self._children = [KdTree(points[half], indices[half]) for half in halves]

    def shell(
        self,
        centres: np.ndarray,
        rows: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the points at a squared distance in `(inner, outer]` from the centres in `rows`.

        For each leaf with matches, yield the rows, the point indices and a mask of matching pairs.
        """
        query_points = centres[rows]
        rows = rows[
            _squared_norms(query_points - query_points.clip(self._low, self._high))
            <= outer[rows]
        ]
        for child in self._children if rows.size else ():
            yield from child.shell(centres, rows, inner, outer)
        if rows.size and not self._children:
            query_points = centres[rows]
            distances = (
                _squared_norms(query_points)[:, None]
                - 2 * query_points @ self._points.T
                + _squared_norms(self._points)
            )
            in_shell = (distances > inner[rows, None]) & (
                distances <= outer[rows, None]
            )
            row_mask = in_shell.any(axis=1)
            point_mask = in_shell.any(axis=0)
            if point_mask.any():
                yield rows[row_mask], self._members[point_mask], in_shell[row_mask][
                    :, point_mask
                ]

    def nearest_leaf(self, centres: np.ndarray) -> np.ndarray:
        """Return each centre's squared distance to the nearest leaf bounding box midpoint."""
        if self._children:
            return np.minimum(
                *(child.nearest_leaf(centres) for child in self._children)
            )
        return _squared_norms(centres - (self._low + self._high) / 2)

    def farthest(self, centres: np.ndarray) -> np.ndarray:
        """Return an upper bound on the squared distance from each centre to any point."""
        return _squared_norms(np.maximum(centres - self._low, self._high - centres))


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    if not 0 < probability < 1 or degrees < 1:
        raise ValueError(
            "needs a probability between 0 and 1 and at least one dimension"
        )

    def cdf(value: float) -> float:
        half = value / 2
        shapes = (degrees / 2 + n for n in range(int(value) + 100))
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > _ROUNDING_TOLERANCE:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high
