"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

Each text is split into characters, and candidate merges of adjacent symbols go into a priority
queue. The top candidate is popped and applied, unless a hash of the document key, the position and
the merged piece drops it. The same text can therefore have many segmentations, but each depends
only on its row and the seed, so results are deterministic across retries and repartitioning. No
shuffle is required.
"""

import functools
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64

from tracklag.functions.evaluation import with_columns_evaluated_once
from tracklag.llm import arrays
from tracklag.llm.frames import make_arrow_udf, sanitize_text
from tracklag.llm.pieces import Vocabulary, load_vocabulary

# Words up to these lengths are bucketed for vectorized merging; longer words each use a heap.
_BUCKET_WIDTHS = (4, 8, 16, 64)
_MERGED_AT_ONCE = 1 << 18
_POSITION_BITS = 6
_NO_RANK = 1 << 24
_REMOVED = -1


def encode_documents(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int | Column = 0
) -> DataFrame:
    """Tokenize each `text` in full into an `ids` column, replacing any existing one.

    Each merge is skipped with probability `dropout`, keyed by `seed`, `doc_id` and the text.
    Duplicate rows get the same ids, unless the seed is a column that distinguishes them, such as
    the `epoch` of a mix. A null or empty text produces an empty array.

    Without dropout the ids match the SentencePiece library, with one exception: U+2581, which the
    library converts to a space, is encoded as bytes to keep the encoding lossless.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    model = Path(model_path).read_bytes()
    encode_udf = make_arrow_udf(
        _encode_texts, "array<int>", 1_000_000, model=model, dropout=dropout
    )
    dropout_key = xxhash64(lit(seed), "doc_id", "text")
    return with_columns_evaluated_once(
        docs.drop("ids"), ids=encode_udf(sanitize_text(), dropout_key)
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode a column of piece ids to text.

    A null array and control ids decode to an empty string, an out-of-vocabulary id decodes as the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = make_arrow_udf(
        _spell_ids, "binary", model=Path(model_path).read_bytes()
    )
    return make_valid_utf8(decode_udf(ids).cast("string"))


def _encode_texts(
    texts: pa.Array, keys: pa.Array, model: bytes, dropout: float
) -> pa.Array:
    return _load_encoder(model).encode(texts, keys.to_numpy().view(np.uint64), dropout)


def _spell_ids(lists: pa.Array, model: bytes) -> pa.Array:
    vocabulary = load_vocabulary(model)
    ids, id_offsets = arrays.flatten_lists(lists)
    ids = np.where(
        (ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown
    ).astype(np.int32)
    data, offsets = arrays.flatten_binary(vocabulary.spellings.take(ids))
    texts = arrays.to_binary_array(data, offsets[id_offsets]).to_pylist()
    return pa.array(
        [text.removeprefix(vocabulary.prefix.encode()) for text in texts], pa.binary()
    )


@functools.lru_cache(maxsize=2)
def _load_encoder(model: bytes) -> "Encoder":
    return Encoder(load_vocabulary(model))


def merge_keep_mask(
    salts: np.ndarray, merged_ids: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of the merges that survive dropout, given their position salts and piece ids."""
    return arrays.mix64(
        salts ^ merged_ids.astype(np.uint64)
    ) >> 11 >= _dropout_threshold(dropout)


def _dropout_threshold(dropout: float) -> int:
    return round(dropout * 2**53)


class Encoder:
    """Batch BPE encoder with merge dropout.

    A *word* is a run of characters in which every adjacent pair occurs in some piece. Merges never
    cross word boundaries, so each word has its own priority queue and the queues can be processed
    in lockstep. During merging, `symbols` holds a piece's id at its first character and `_REMOVED`
    at the others.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, ids = vocabulary, vocabulary.ids
        # Sentinel ids for pairs that cannot merge: one within a word, one for word boundaries.
        self._within = vocabulary.size
        self._apart = vocabulary.size + 1
        self._ranks = np.append(vocabulary.ranks, [_NO_RANK, _NO_RANK]).astype(np.int32)
        self._lengths = np.ones(vocabulary.size, np.int64)
        self._lengths[list(ids.values())] = [len(piece) for piece in ids]

        pairs = {pair: self._within for piece in ids for pair in zip(piece, piece[1:])}
        pairs |= {
            (left, right): ids[left + right] for left, right in vocabulary.merges()
        }
        self._pairs = {
            ids[left] << 31 | ids[right]: merged_id
            for (left, right), merged_id in pairs.items()
        }
        merged_ids = np.array(list(self._pairs.values()), np.int32)
        self._pair_table = arrays.IntHashTable(
            list(self._pairs), merged_ids, self._apart
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text to piece ids, seeding dropout with its unsigned 64-bit key."""
        code_points, offsets = self._vocabulary.characters(texts)
        # Insert an unknown symbol after each text so that merges cannot cross text boundaries.
        code_points = np.insert(code_points, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        symbols = self._vocabulary.character_ids[code_points]
        symbols[offsets[1:] - 1] = self._vocabulary.unknown

        start = 0
        while start < len(symbols):
            end = self._word_end(symbols, start + _MERGED_AT_ONCE)
            rows = arrays.parent_indices(offsets.clip(start, end))
            positions = (np.arange(start, end) - offsets[rows]).view(np.uint64)
            salts = keys[rows] + positions * arrays.GOLDEN_GAMMA
            symbols[start:end], start = (
                self._merge(symbols[start:end], salts, dropout),
                end,
            )

        symbols[offsets[1:] - 1] = _REMOVED
        return self._with_byte_fallback(symbols, code_points, offsets)

    def _word_end(self, symbols: np.ndarray, min_pos: int) -> int:
        """Return the first word boundary at or after `min_pos`, or the end of the input."""
        for pos in range(min_pos, len(symbols), _BUCKET_WIDTHS[-1]):
            window = symbols[pos - 1 : pos + _BUCKET_WIDTHS[-1]].astype(np.int64)
            if (
                boundaries := np.flatnonzero(
                    self._merged(window[:-1], window[1:]) == self._apart
                )
            ).size:
                return pos + boundaries[0]
        return len(symbols)

    def _merge(
        self, char_ids: np.ndarray, salts: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Apply merges to a chunk of complete words and return the resulting symbols."""
        symbols = np.append(char_ids, self._vocabulary.unknown).astype(
            np.int64, copy=False
        )
        candidates = self._merged(symbols[:-1], symbols[1:])
        starts, n_pairs, _ = arrays.find_runs(
            candidates != self._apart, arrays.lengths_to_offsets([])
        )
        buckets = np.searchsorted(_BUCKET_WIDTHS, n_pairs + 1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            in_bucket = buckets == bucket
            queues = self._first_agenda(
                candidates, starts[in_bucket], n_pairs[in_bucket], width
            )
            self._merge_in_step(
                symbols, candidates, queues, starts[in_bucket], salts, dropout
            )
        for word_index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            span = slice(
                starts[word_index], starts[word_index] + n_pairs[word_index] + 1
            )
            self._merge_alone(symbols[span], candidates[span], salts[span], dropout)
        return symbols[:-1]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_table.get(left << 31 | right)

    def _first_agenda(self, candidates, starts, n_pairs, width: int) -> np.ndarray:
        """Build the initial queues as a (slot, word) matrix; a column's minimum is its next merge."""
        slots = np.arange(width, dtype=np.int32)[:, None]
        ranks = self._ranks.take(candidates.take(starts + slots, mode="clip"))
        return np.where(slots < n_pairs, ranks, _NO_RANK) << _POSITION_BITS | slots

    def _merge_in_step(
        self, symbols, candidates, queues, starts, salts, dropout: float
    ) -> None:
        """Merge a bucket of short words in place, popping one entry per queue on each iteration."""
        empty_entry = _NO_RANK << _POSITION_BITS
        prev_pos = np.arange(-1, len(symbols))

        def enqueue_merges(words, left, right):
            candidates[left] = merged_ids = self._merged(symbols[left], symbols[right])
            slots = left - starts[words]
            queues[slots, words] = (
                self._ranks.take(merged_ids) << _POSITION_BITS | slots
            )

        while (
            words := np.flatnonzero((heads := queues.min(axis=0)) < empty_entry)
        ).size:
            slots = (heads[words] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
            queues[slots, words] = empty_entry
            pos = starts[words] + slots
            applied = np.flatnonzero(
                merge_keep_mask(salts[pos], candidates[pos], dropout)
            )
            words, slots, pos = words[applied], slots[applied], pos[applied]

            left_lengths = self._lengths[symbols[pos]]
            queues[slots + left_lengths, words] = empty_entry
            symbols[pos + left_lengths] = _REMOVED
            symbols[pos] = merged_ids = candidates[pos]
            next_pos = pos + self._lengths.take(merged_ids)
            prev_pos[next_pos] = pos
            enqueue_merges(words, pos, next_pos)
            non_initial = np.flatnonzero(slots)
            enqueue_merges(
                words[non_initial], prev_pos[pos[non_initial]], pos[non_initial]
            )

    def _merge_alone(self, symbols, candidates, salts, dropout: float) -> None:
        """Merge one long word in place using a heap, skipping stale entries."""
        initial_ranks = self._ranks.take(candidates).astype(np.int64)
        positions = np.flatnonzero(initial_ranks < _NO_RANK)
        heap = np.sort(initial_ranks[positions] << 32 | positions).tolist()
        # Memoryviews read and write Python ints, which are much faster than NumPy scalars.
        symbols, candidates, salts = map(memoryview, (symbols, candidates, salts))
        ranks = memoryview(self._ranks)
        lengths = memoryview(self._lengths)
        prev_pos = memoryview(np.arange(-1, len(symbols)))
        threshold = _dropout_threshold(dropout)

        def enqueue_merge(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                candidates[left] = self._pairs.get(
                    symbols[left] << 31 | symbols[right], self._apart
                )
                if (rank := ranks[candidates[left]]) < _NO_RANK:
                    heapq.heappush(heap, rank << 32 | left)

        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[merged_id := candidates[pos]] != rank:
                continue
            candidates[pos] = self._apart
            if arrays.mix64_scalar(salts[pos] ^ merged_id) >> 11 >= threshold:
                right, next_pos = pos + lengths[symbols[pos]], pos + lengths[merged_id]
                symbols[pos], symbols[right], candidates[right] = (
                    merged_id,
                    _REMOVED,
                    self._apart,
                )
                prev_pos[next_pos] = pos
                enqueue_merge(prev_pos[pos], pos)
                enqueue_merge(pos, next_pos)

    def _with_byte_fallback(self, symbols, code_points, offsets) -> pa.Array:
        piece_starts = np.flatnonzero(symbols != _REMOVED)
        ids = symbols[piece_starts].astype(np.int32)
        is_unknown = ids == self._vocabulary.unknown
        unknown_chars = code_points[piece_starts[is_unknown]]
        id_counts = np.ones(len(ids), np.int64)
        id_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, id_counts)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._vocabulary.unknown] = self._vocabulary.byte_ids[utf8_bytes]
        return arrays.to_list_array(
            ids,
            arrays.lengths_to_offsets(id_counts)[
                np.searchsorted(piece_starts, offsets)
            ],
        )
