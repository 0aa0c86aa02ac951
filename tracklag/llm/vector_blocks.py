"""Blockwise top-k vector search between a query table and a corpus table.

Both sides may be large, so neither is broadcast. They are hash-partitioned by id into blocks of
bounded size, so duplicate vectors cannot cause skew. Each task searches one query block against a
*stripe* of corpus blocks, using its running top-k results to prune the search in later blocks.
The results from all stripes are then ranked per query.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    size,
    struct,
)

from tracklag.llm import arrays
from tracklag.llm.frames import map_batches
from tracklag.session import materialize

BLOCK_VALUES = 1 << 18
_MIN_TASKS = 12
_MAX_STRIPE_LENGTH = 256
_NO_ID = np.iinfo(np.int64).max


class Block(NamedTuple):
    """A matrix with one vector per row, and the corresponding ids."""

    ids: np.ndarray
    vectors: np.ndarray

    def subset(self, rows) -> "Block":
        return Block(self.ids[rows], self.vectors[rows])

    def padded(self, dim: int) -> "Block":
        return Block(
            self.ids, np.pad(self.vectors, [(0, 0), (0, dim - self.vectors.shape[1])])
        )


class TopKCandidates:
    """The running top `k` candidates per query, ordered by score descending, then id ascending."""

    def __init__(self, query_ids: np.ndarray, k: int, score_type: np.dtype):
        self.query_ids = query_ids
        self.no_score = -np.inf if score_type.kind == "f" else np.iinfo(score_type).min
        self.scores = np.full((len(query_ids), k), self.no_score, score_type)
        self.ids = np.full((len(query_ids), k), _NO_ID)

    @property
    def to_beat(self) -> np.ndarray:
        """Each query's k-th best score, or `no_score` if it has fewer than k candidates."""
        return self.scores[:, -1]

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k for the queries at `rows`.

        Callers must not submit the same query-candidate pair twice.
        """
        thresholds = self.to_beat[rows]
        qualifies = (scores > thresholds) | (
            (scores == thresholds) & (ids < self.ids[rows, -1])
        )
        qualifies &= ids != self.query_ids[rows]
        updated_rows = np.unique(rows[qualifies])
        k = self.ids.shape[1]
        rows = np.append(np.repeat(updated_rows, k), rows[qualifies])
        ids = np.append(self.ids[updated_rows], ids[qualifies])
        scores = np.append(self.scores[updated_rows], scores[qualifies])
        order = np.lexsort((~ids, scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows, "right")[:, None]
            - 1
            - np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]

    def to_batch(self) -> pa.RecordBatch:
        filled_slots = np.nonzero(self.scores != self.no_score)
        columns = (
            self.query_ids[filled_slots[0]],
            self.ids[filled_slots],
            self.scores[filled_slots],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])


BlockSearch = Callable[[Block, Block, TopKCandidates], None]


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return one row per `vec_id`, with `embedding` cast to an array of doubles.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. The rest are
    deduplicated by id, keeping the maximum vector.
    """
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def search_blocks(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    search: BlockSearch,
    values_per_block: int,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` `search` results.

    Scores have the same type as the vector components. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    score_type = corpus.schema["embedding"].dataType.elementType.simpleString()
    query_blocks, n_query_blocks = _pack_blocks(
        queries, values_per_block, extra_values=2 * k
    )
    corpus_blocks, n_corpus_blocks = _pack_blocks(
        corpus, values_per_block, extra_values=1
    )
    # Use as few stripes as possible, since each builds and emits its own top k from scratch.
    n_stripes = math.ceil(
        max(_MIN_TASKS / n_query_blocks, n_corpus_blocks / _MAX_STRIPE_LENGTH)
    )
    n_stripes = min(n_stripes, n_corpus_blocks)
    n_tasks = n_query_blocks * n_stripes

    query_tasks = f"sequence(block * {n_stripes}, (block + 1) * {n_stripes} - 1)"
    corpus_tasks = f"sequence(block % {n_stripes}, {n_tasks - 1}, {n_stripes})"
    task_blocks = query_blocks.selectExpr(
        "*", "true AS is_query", f"explode({query_tasks}) AS task"
    ).union(corpus_blocks.selectExpr("*", "false", f"explode({corpus_tasks})"))
    candidates = map_batches(
        task_blocks.repartitionById(n_tasks, "task").sortWithinPartitions(
            desc("is_query"), "block"
        ),
        _search_stripe,
        f"query_id long, vec_id long, score {score_type}",
        k=k,
        search=search,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _pack_blocks(
    vectors: DataFrame, values_per_block: int, extra_values: int
) -> tuple[DataFrame, int]:
    """Group vectors into one row per block, and return the blocks and their count.

    `extra_values` is the per-vector overhead to allow for when sizing blocks.
    """
    vectors = materialize(vectors)
    n_values = vectors.agg(F.sum(size("embedding") + extra_values)).first()[0] or 1
    n_blocks = math.ceil(n_values / values_per_block)
    block_id = pmod(F.hash("vec_id"), lit(n_blocks)).alias("block")
    members = collect_list(struct("vec_id", "embedding")).alias("members")
    return vectors.groupBy(block_id).agg(members), n_blocks


def _search_stripe(
    batches: Iterator[pa.RecordBatch], k: int, search: BlockSearch
) -> Iterator[pa.RecordBatch]:
    rows = itertools.chain.from_iterable(
        zip(b["is_query"], b["members"]) for b in batches
    )
    top_k = None
    for is_query, members in rows:
        block = _unpack_block(members.values)
        if is_query.as_py():
            queries = block
            top_k = TopKCandidates(block.ids, k, block.vectors.dtype)
        elif top_k:
            dim = max(queries.vectors.shape[1], block.vectors.shape[1])
            search(queries.padded(dim), block.padded(dim), top_k)
    if top_k:
        yield top_k.to_batch()


def _unpack_block(members: pa.StructArray) -> Block:
    members = members.sort(by="vec_id")
    values, offsets = arrays.flatten_lists(members.field("embedding"))
    lengths = np.diff(offsets)
    vectors = np.zeros((len(members), lengths.max(initial=1)), values.dtype)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values
    return Block(members.field("vec_id").to_numpy(), vectors)
