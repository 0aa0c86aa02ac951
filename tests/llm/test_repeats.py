"""Test repeated-passage detection and the run-length index against brute-force substring counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.brute_force import brute_force_repeats
from tests.llm.corpora import documents, make_edge_case_rows, make_text
from tracklag.llm.arrays import flatten_binary
from tracklag.llm.repeats import mark_repeats, remove_repeats, segment_bounds
from tracklag.llm.run_index import RunLengthIndex

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
byte_strings = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


@deterministic_settings
@given(
    st.lists(
        st.tuples(byte_strings, st.sampled_from([1, 1, 3])), min_size=1, max_size=5
    )
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(string_counts):
    suffixes = [
        (string[pos:], copies)
        for string, copies in string_counts
        for pos in range(len(string))
    ]
    substring_counts = Counter(
        s[: n + 1] for s, copies in suffixes for n in [*range(len(s))] * copies
    )
    expected = [
        sum(substring_counts[s[: n + 1]] > 1 for n in range(len(s)))
        for s, _ in suffixes
    ]
    strings, copies = zip(*string_counts)
    index = RunLengthIndex(*flatten_binary(pa.array(strings)), np.array(copies))
    assert index.matching_statistics().tolist() == expected


def test_near_duplicates_add_few_runs():
    def count_runs(n_texts: int) -> int:
        texts = pa.array([f"{make_text(99, 1)} {n}" for n in range(n_texts)])
        return len(
            RunLengthIndex(*flatten_binary(texts), np.ones(n_texts, int)).run_starts
        )

    assert count_runs(100) < 2 * count_runs(1)


@deterministic_settings
@given(
    st.lists(byte_strings, min_size=1, max_size=6), st.integers(1, 6), st.integers(0, 6)
)
def test_segments_cover_each_window_once_and_repeats_share_an_anchor(
    strings, anchor_size, extra_bytes
):
    data, offsets = flatten_binary(pa.array(strings))
    window_size = anchor_size + extra_bytes
    positions = []
    anchor_by_content = {}
    starts, lengths, anchors = segment_bounds(data, offsets, window_size, anchor_size)
    for start, length, anchor in zip(starts, lengths, anchors):
        for pos in range(start, start + length - window_size + 1):
            positions.append(pos)
            if (
                content := data[pos : pos + window_size].tobytes()
            ) in anchor_by_content:
                assert (
                    anchor_by_content[content] == anchor
                    and (anchors == anchor).sum() > 1
                )
            anchor_by_content[content] = anchor
    assert positions == [
        pos
        for lo, hi in zip(offsets, offsets[1:])
        for pos in range(lo, hi - window_size + 1)
    ]


def test_repeated_spans_match_brute_force(spark):
    at_threshold = make_text(99, 1).replace("é", "e")[:200]
    below_threshold = "xyz." * 49 + "xyz"
    passage = make_text(60, 2)
    texts = [
        *(
            f"{make_text(n, 10 + n)}{n}{at_threshold}{n}{below_threshold}{n} {make_text(30, 20 + n)}"
            for n in range(3)
        ),
        f"{passage} and {make_text(40, 3)} then {passage}",
        "w" * 200,
        "v" * 201,
        make_text(80, 4),
        make_text(80, 4)[:150],
        make_text(80, 4)[150:300],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    marked_df = mark_repeats(documents(spark, rows, "Spans")).select(
        "doc_id", "spans", "kept_bytes"
    )
    assert_same_rows(marked_df, brute_force_repeats(rows, 200))


def test_skewed_anchors_are_split_without_losing_matches(spark):
    rng = random.Random(5)
    noise = ("".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(600))
    shared_lines = (
        "a line that all of these share",
        "and a longer one that is itself a whole repeat",
    )
    rows = [
        (doc_id, next(noise) + shared_lines[doc_id % 2] + next(noise))
        for doc_id in range(300)
    ]
    marked_df = mark_repeats(documents(spark, rows), min_bytes=40, shard_bytes=500)
    assert_same_rows(
        marked_df.select("doc_id", "spans", "kept_bytes"), brute_force_repeats(rows, 40)
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # The two accented letters share a UTF-8 lead byte, so the repeated span ends mid-character.
    passage = make_text(50, 1)
    rows = [
        (1, f"A{passage}é!"),
        (2, f"B{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "é"),
    ]

    def make_docs_with_n_chars(rows: list[tuple]):
        return documents(spark, rows, "spans").selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )

    trimmed_df = remove_repeats(make_docs_with_n_chars(rows))
    assert trimmed_df.dtypes == make_docs_with_n_chars(rows).dtypes
    assert_same_rows(
        trimmed_df, make_docs_with_n_chars([(1, "A!"), (2, "B?"), *rows[3:]])
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
