"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

A block's vectors are sorted into one list per dimension. A query scans each list in descending
order, or ascending if its own component is negative, and fully scores every vector it encounters.
The values at the current depth give an upper bound on the score of any unseen vector, so the rest
of the block is pruned once that bound falls below the k-th best score.

The scan terminates early when a few dimensions or vectors dominate. For dense, equal-norm vectors
with many independent dimensions, nearly all vectors are scored, as with any exact method.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, transform

from tracklag.llm.vector_blocks import (
    BLOCK_VALUES,
    Block,
    TopKCandidates,
    search_blocks,
    clean_vectors,
)

_QUERY_BATCH_SIZE = 512
_INT64_MAX = np.iinfo(np.int64).max


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    scale: int = 256,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` integer inner products as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantised to floor(scale * x).
    Ties are broken by the smaller id. A query's own id is excluded, and all candidates are returned
    if there are fewer than `k`. Components and scores saturate at 64 bits. See `clean_vectors` for
    the handling of invalid and duplicate rows.
    """

    def quantise(df: DataFrame) -> DataFrame:
        quantised = transform("embedding", lambda x: floor(x * scale))
        return clean_vectors(df).withColumn("embedding", quantised)

    return search_blocks(
        quantise(queries), quantise(corpus), k, threshold_search, block_values
    )


def threshold_search(queries: Block, block: Block, leaders: TopKCandidates) -> None:
    """Update `leaders` with every vector in the block that could be in a query's top k.

    Queries scan the sorted lists in batches with increasing step sizes and terminate independently.
    """
    dtype = _choose_exact_dtype(queries.vectors, block.vectors)
    weights = queries.vectors.astype(dtype)
    vectors = block.vectors.astype(dtype)
    sorted_indices = np.argsort(block.vectors, axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)

    for start in range(0, len(weights), _QUERY_BATCH_SIZE):
        active = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(weights)))
        is_unseen, depth = np.ones(len(vectors), bool), 0
        while active.size and is_unseen.any():
            step = slice(depth, min(len(vectors), depth + depth // 2 + 1))
            batch = weights[active]
            from_top = sorted_indices[::-1][step, (batch >= 0).any(axis=0)]
            from_bottom = sorted_indices[step, (batch < 0).any(axis=0)]
            candidates = np.append(from_top, from_bottom)
            candidates = np.unique(candidates[is_unseen[candidates]])
            is_unseen[candidates], depth = False, step.stop

            scores = _clip_to_int64(batch @ vectors[candidates].T)
            rows, columns = np.nonzero(scores >= leaders.to_beat[active, None])
            leaders.offer(
                active[rows], block.ids[candidates[columns]], scores[rows, columns]
            )

            unseen_bounds = np.where(
                batch < 0, sorted_values[depth - 1], sorted_values[-depth]
            )
            thresholds = _clip_to_int64((batch * unseen_bounds).sum(axis=1))
            # Continue on ties: an unseen vector with the k-th score could have a smaller id.
            active = active[thresholds >= leaders.to_beat[active]]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return float64 if it holds every sum exactly, else `object` for slower, unbounded ints."""
    bound = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(vectors.astype(float)).max()
    )
    return np.float64 if bound < 2**52 else object


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
