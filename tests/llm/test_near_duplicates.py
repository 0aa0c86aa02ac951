"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import brute_force_duplicate_groups
from tests.llm.corpora import documents, make_edge_case_rows, make_text, make_words
from tracklag.llm import near_duplicates
from tracklag.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    replacements = dict(
        zip(random.Random(seed).sample(range(len(words)), n_edits), make_words(9, seed))
    )
    return " ".join(replacements.get(pos, word) for pos, word in enumerate(words))


def make_varied_corpus() -> list[tuple]:
    rng = random.Random(0)
    boilerplate = make_words(120, 1)
    chain_words = make_words(400, 2)
    texts = [
        *(
            apply_random_edits(make_words(150, 3), rng.randrange(1, 6), 100 + n)
            for n in range(90)
        ),
        *(
            " ".join(boilerplate + make_words(rng.randrange(12, 60), 200 + n))
            for n in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(
            apply_random_edits(make_words(10 + 7 * n, 300 + n), k, 400 + n)
            for n in range(20)
            for k in (0, 1, 2)
        ),
        *[
            "One  Two",
            "one\ttwo\n",
            "one two three",
            "two one",
            "É",
            "é",
            "a " * 6,
            "a " * 5,
        ],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, texts[0])]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, short_list=3),
        SimilarityConfig(3, 60, sketch_size=128),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_varied_corpus()
    expected = brute_force_duplicate_groups(
        rows, similarity.shingle_words, similarity.min_percent
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows, "kept"), similarity), expected
    )


def test_threshold_is_exact_and_inclusive(spark):
    long_doc = make_words(1004, 1)
    short_doc = make_words(14, 2)
    word_lists = [
        long_doc,
        long_doc[:804],
        long_doc[201:],
        short_doc,
        short_doc[:12],
        short_doc[3:],
    ]
    groups_df = near_duplicate_groups(
        documents(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_large_groups_and_boilerplate_need_few_comparisons(spark, monkeypatch):
    similar_texts = [
        apply_random_edits(make_words(200, 1), 1, seed) for seed in range(10, 1510)
    ]
    boilerplate_texts = [
        f"{make_text(100, 2)} {make_text(40, seed)}" for seed in range(2000, 3500)
    ]
    rows = list(
        enumerate([*similar_texts, *boilerplate_texts, *[make_text(50, 3)] * 1500])
    )
    pair_counts = []
    original_verify = near_duplicates._verified
    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    assert near_duplicate_groups(documents(spark, rows)).filter("kept").count() == 1502
    assert sum(pair_counts) < len(rows)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = make_text(100, 1)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (8, None),
        (9, None),
        (None, make_text(9, 2)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, documents(spark, [rows[0], *rows[3:]]))


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_sketch_too_small_for_false_negative_rate():
    with pytest.raises(ValueError):
        SimilarityConfig(sketch_size=4)
