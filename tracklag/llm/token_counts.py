"""Exact token counts without materializing the tokens.

Texts are split into fixed-length chunks, and a counting transducer processes all chunks of a batch
in parallel. This gives each chunk a map from its possible entry states to an exit state and a token
count. Composing these maps is associative, so a parallel scan combines a text's chunks in a
logarithmic number of steps. Spark distributes the batches without a shuffle.
"""

import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from tracklag.llm import arrays
from tracklag.llm.frames import make_arrow_udf, sanitize_text
from tracklag.llm.pieces import load_vocabulary
from tracklag.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer

CHUNK_LENGTH = 128
# Workers reset their transducer when it exceeds this size, to bound memory usage.
MAX_TRANSITIONS = 1_000_000
_WARMUP_LENGTH = 16
_STATE_MASK = (1 << 32) - 1


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag for each untruncated `text`.

    Counts match SentencePiece without BOS and EOS tokens; special token strings are treated as
    plain text. Null texts count as empty, each row is counted independently, and existing columns
    with the output names are replaced.
    """
    count = make_arrow_udf(
        _count_texts, "long", 1 << 20, model=Path(model_path).read_bytes()
    )
    with_counts = docs.withColumns(
        {
            "n_bytes": octet_length(sanitize_text()).cast("long"),
            "n_tokens": count(sanitize_text()),
        }
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def _count_texts(texts: pa.Array, model: bytes) -> pa.Array:
    transducer = _load_transducer(model)
    if len(transducer) > MAX_TRANSITIONS:
        transducer.forget()
    return pa.array(scan_counts(transducer, *load_vocabulary(model).characters(texts)))


@functools.lru_cache(maxsize=1)
def _load_transducer(model: bytes) -> CountingTransducer:
    return CountingTransducer(load_vocabulary(model))


def scan_counts(
    transducer: CountingTransducer,
    code_points: np.ndarray,
    offsets: np.ndarray,
    chunk_length: int = CHUNK_LENGTH,
) -> np.ndarray:
    """Return the token count of each text in `code_points`, as delimited by `offsets`."""
    lengths = np.diff(offsets)
    chunk_offsets = arrays.lengths_to_offsets(lengths // chunk_length + 1)
    chunks = np.full((chunk_offsets[-1], chunk_length), END_OF_TEXT, np.int32)
    chunks.ravel()[
        arrays.ranges(chunk_offsets[:-1] * chunk_length, lengths)
    ] = code_points
    map_ids, entry_keys, exit_states, counts = _build_state_maps(transducer, chunks)

    # The scan uses pointer jumping: each (chunk, entry state) node points to its successor.
    map_offsets = np.searchsorted(entry_keys >> 32, np.arange(map_ids.max() + 2))
    sizes = np.diff(map_offsets)[map_ids]
    node_offsets = arrays.lengths_to_offsets(sizes)

    def find_node(chunk: np.ndarray, state) -> np.ndarray:
        row = np.searchsorted(entry_keys, map_ids[chunk] << 32 | state)
        return node_offsets[chunk] + row - map_offsets[map_ids[chunk]]

    rows = arrays.ranges(map_offsets[map_ids], sizes)
    next_chunks = arrays.parent_indices(node_offsets) + 1
    inner_nodes = np.flatnonzero(~np.isin(next_chunks, chunk_offsets))
    sentinel = len(rows)
    successors = np.full(sentinel + 1, sentinel)
    totals = np.append(counts[rows], 0)
    successors[inner_nodes] = find_node(
        next_chunks[inner_nodes], exit_states[rows[inner_nodes]]
    )
    while (successors != sentinel).any():
        totals = totals + totals[successors]
        successors = successors[successors]
    return totals[find_node(chunk_offsets[:-1], START_STATE)]


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a state map for each distinct chunk, covering its possible entry states.

    Returns each chunk's map id, the sorted (map id, entry state) keys, and each key's exit state
    and token count. A short warm-up seeds the entry states. Exit states are then propagated to the
    following chunks until a fixed point is reached, which guarantees that all actual states are
    included. Identical chunks share a map, so this converges quickly even on periodic text.
    """
    contents = pa.array(
        chunks.view(f"S{chunks.strides[0]}").ravel(), pa.binary(chunks.strides[0])
    )
    map_ids = contents.dictionary_encode().indices.to_numpy().astype(np.int64)
    first_indices = np.unique(map_ids, return_index=True)[1]
    edges = np.unique(map_ids[:-1] << 32 | map_ids[1:])
    edge_offsets = np.searchsorted(edges >> 32, np.arange(len(first_indices) + 1))

    seeds, _ = transducer.run(
        np.full(len(chunks) - 1, START_STATE), chunks[:-1, -_WARMUP_LENGTH:]
    )
    maps = np.empty((3, 0), np.int64)
    frontier = np.unique(map_ids << 32 | np.append(START_STATE, seeds))
    while frontier.size:
        map_id = frontier >> 32
        exit_states, counts = transducer.run(
            frontier & _STATE_MASK, chunks[first_indices[map_id]]
        )
        maps = np.hstack([maps, [frontier, exit_states, counts]])
        n_successors = np.diff(edge_offsets)[map_id]
        next_map_ids = (
            edges[arrays.ranges(edge_offsets[map_id], n_successors)] & _STATE_MASK
        )
        frontier = np.setdiff1d(
            next_map_ids << 32 | np.repeat(exit_states, n_successors), maps[0]
        )
    return map_ids, *maps[:, np.argsort(maps[0])]
