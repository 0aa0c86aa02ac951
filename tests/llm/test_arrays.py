"""Test the vectorized array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tracklag.llm import arrays

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(st.lists(st.text("ab\x00é ", max_size=30)))
def test_words_respect_text_boundaries_and_hashes_match_iff_equal(texts):
    data, offsets = arrays.flatten_binary(pa.array(["sliced off", *texts])[1:])
    starts, lengths, word_offsets = arrays.find_runs(data != ord(" "), offsets)
    expected = [re.findall("[^ ]+", text) for text in texts]
    assert np.diff(word_offsets).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = arrays.hash_words(data, starts, lengths).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@deterministic_settings
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_bounded_slices_cover_all_values_within_size_limit(lengths, limit):
    batches = [
        lengths[batch_slice]
        for batch_slice in arrays.bounded_slices(
            arrays.lengths_to_offsets(lengths), limit
        )
    ]
    assert sum(batches, []) == lengths
    assert all(len(batch) == 1 or sum(batch) <= limit for batch in batches)


def test_hash_table_resizes_and_returns_default_for_missing_keys():
    keys = np.random.default_rng(0).permutation(10**6)[:200_000] << 20
    table = arrays.IntHashTable([], np.empty(0, np.int64), -7)
    for batch in np.array_split(keys[:150_000], 9):
        table.add(batch, batch + 1)
    assert len(table) == 150_000
    assert np.array_equal(table.get(keys), np.append(keys[:150_000] + 1, [-7] * 50_000))
