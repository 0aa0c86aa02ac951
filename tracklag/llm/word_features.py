"""Hashed word and prefix features for the text classifier."""

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from tracklag.llm import arrays

# Prefix lengths in bytes. Prefixes approximate stemming, so inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)

_IS_LETTER = np.array([n >= 0x80 or bytes([n]).isalnum() for n in range(256)])
# UTF-8 lead byte -> sequence length for U+0080 to U+00BF, U+2000 to U+2FFF and the emoji planes.
_PUNCTUATION = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 63-bit hash of each feature occurrence in the lowercased texts."""
    data, offsets = arrays.flatten_binary(pc.utf8_lower(texts))
    is_letter = _IS_LETTER.take(data)
    for lead_byte, length in _PUNCTUATION.items():
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, lengths, word_offsets = arrays.find_runs(is_letter, offsets)

    word_rows = arrays.parent_indices(word_offsets)
    prefixes = arrays.uint64_windows(data)[starts]
    row_indices = [word_rows]
    hashes = [arrays.hash_words(data, starts, lengths)]
    for n_bytes in STEM_BYTES:
        word_indices = np.flatnonzero(lengths >= n_bytes)
        row_indices.append(word_rows[word_indices])
        hashes.append(arrays.mix64(prefixes[word_indices] << (64 - 8 * n_bytes)))
    return np.concatenate(row_indices), (np.concatenate(hashes) >> 1).view(np.int64)


def count_distinct_pairs(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row index, 32-bit value) pairs and their counts, sorted by row."""
    pairs, counts = np.unique(row_indices << 32 | values, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts
