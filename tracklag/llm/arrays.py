"""NumPy utilities for vectorized processing of text batches.

As in Arrow, a batch of variable-length values is stored as a flat array plus `offsets`: value `i`
is the segment from `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Compute `mix64` for a single integer, avoiding NumPy's per-call overhead."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & (2**64 - 1)
    value = (value ^ value >> 27) * 0x94D049BB133111EB & (2**64 - 1)
    return value ^ value >> 31


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with at most `limit` elements in total.

    A segment longer than `limit` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `max_bytes` of `column`, or a single oversized row."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(flatten_binary(batch[column])[1], max_bytes)
        )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and offsets of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Find runs of true values within each segment.

    Returns the run starts, the run lengths and each segment's offset into those two arrays.
    """
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range."""
    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * ranges(0, n_blocks)
    remaining = np.repeat(lengths, n_blocks) - block_offsets
    blocks = uint64_windows(data)[np.repeat(starts, n_blocks) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return segment_sums(
        mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_blocks),
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the 64-bit integers in each segment, wrapping around on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


class IntHashTable:
    """A vectorized linear-probing hash table mapping non-negative 64-bit integers to numbers."""

    _FREE = -1

    def __init__(self, keys, values: np.ndarray, default: float):
        self._missing = values.dtype.type(default)
        self._allocate(len(values))
        self.add(np.asarray(keys, np.int64), values)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key, returning the table's default value for missing keys."""
        slots = self._home(keys)
        slot_keys = self._keys.take(slots)
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while collisions.size:
            slots[collisions] = next_slots = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys.take(next_slots)
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != self._FREE)
            ]
        return self._values.take(slots)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 3 * (self._size + len(keys)) > len(self._keys):
            occupied = self._keys != self._FREE
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate(len(keys))
        self._size += len(keys)
        slots = self._home(keys)
        while keys.size:
            free = self._keys[slots] == self._FREE
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def _allocate(self, n_keys: int) -> None:
        self._bits, self._size = max(16, (4 * n_keys).bit_length()), 0
        self._keys = np.full(1 << self._bits, self._FREE, np.int64)
        self._values = np.full(1 << self._bits, self._missing)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )
