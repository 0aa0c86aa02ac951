"""Hashed word shingle sets, bottom-k sketches and exact intersection sizes."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from tracklag.llm import arrays
from tracklag.llm.frames import make_arrow_udf


def sketch(text: Column, shingle_words: int, sketch_size: int | None) -> Column:
    """Return the `size`, 128-bit `digest` and bottom-k `sketch` of a text's shingle set."""
    schema = "size long, digest binary, sketch array<long>"
    return make_arrow_udf(
        _sketches, schema, width=shingle_words, sketch_size=sketch_size
    )(text)


def count_common_shingles(left: Column, right: Column, shingle_words: int) -> Column:
    """Return the intersection size of two texts' full shingle sets."""
    return make_arrow_udf(_intersection_sizes, "long", width=shingle_words)(left, right)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    `width` words produces a single shingle of all its words, and one without words produces none.
    """
    data, offsets = arrays.flatten_binary(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, lengths, word_offsets = arrays.find_runs(is_word_byte, offsets)

    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    n_words = np.diff(word_offsets)
    bounds = arrays.lengths_to_offsets(n_words + width)
    word_hashes = np.zeros(bounds[-1] + width, np.uint64)
    word_hashes[arrays.ranges(bounds[:-1], n_words)] = arrays.hash_words(
        data, starts, lengths
    )
    hashes = np.zeros(bounds[-1], np.uint64)
    for position in range(width):
        hashes = arrays.mix64(hashes + word_hashes[position : position - width])

    hashes = hashes.view(np.int64)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _distinct(hashes[i : i + n])
        for i, n in zip(bounds.tolist(), n_shingles.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _sketches(texts: pa.Array, width: int, sketch_size: int | None) -> pa.Array:
    sets = shingle_sets(texts, width)
    fields = {
        "size": pa.array([len(hashes) for hashes in sets], pa.int64()),
        "digest": pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
        ),
        "sketch": pa.array(
            [hashes[:sketch_size] for hashes in sets], pa.list_(pa.int64())
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _intersection_sizes(left: pa.Array, right: pa.Array, width: int) -> pa.Array:
    pairs = zip(shingle_sets(left, width), shingle_sets(right, width))
    return pa.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs], pa.int64()
    )
