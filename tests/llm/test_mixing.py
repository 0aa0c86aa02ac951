"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import documents, make_edge_case_rows
from tracklag.llm.mixing import assign_cyclic_weights, mix_sources, plan_repeats
from tracklag.session import create_small_dataframe

N_DOCUMENTS = {
    "Web": 900,
    "": 90,
    "books": 4,
    "code": 200,
    "law": 70,
    "é": 300,
    None: 20,
}


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = [source for source, n_docs in N_DOCUMENTS.items() for _ in range(n_docs)]
    rows = [
        (doc_id, "a b\x0b" * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "void"),
        *(
            (doc_id, text, "code")
            for doc_id, text in make_edge_case_rows()
            if doc_id != 1009
        ),
    ]


def reference_water_fill(
    sizes: dict, weights: dict, budget: Fraction, cap: Fraction
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        shares = {
            s: remaining * weights[s] / (sum(map(weights.get, uncapped)) or 1)
            for s in uncapped
        }
        capped = {s: cap * sizes[s] for s in uncapped if shares[s] > cap * sizes[s]}
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def test_weights_cycle_by_code_point_with_null_last(spark):
    expected_order = ["", "Web", "books", "code", "law", "void", "é", None]
    weights_df = assign_cyclic_weights(documents(spark, make_corpus()), [1, 2, 3])
    assert_same_rows(weights_df, zip(expected_order, [1.0, 2.0, 3.0] * 3))


@pytest.mark.parametrize(("budget", "cap"), [(1, 3), (0.25, 1.5), (5, 2)])
def test_sources_reach_their_capped_targets(spark, budget, cap):
    docs_df = documents(spark, make_corpus(), "target", "weight")
    weights_df = assign_cyclic_weights(docs_df, [3, 1, 2])
    planned_rows = plan_repeats(docs_df, weights_df, budget, cap).collect()
    assert len(planned_rows) == len(make_corpus())

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in planned_rows:
        assert row.size == len((row.text or "").encode().split())
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.repeats
    exact_weights = {
        source: Fraction(weight) for source, weight in to_tuples(weights_df)
    }
    targets = reference_water_fill(
        source_sizes, exact_weights, Fraction(budget), Fraction(cap)
    )
    for row in planned_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(float(targets[row.source]))
        assert abs(sampled_sizes[row.source] - row.target) <= (
            70 if row.source == "code" else 20
        )
        assert abs(row.repeats - row.target / (row.source_size or 1)) < 1


def test_mix_repeats_whole_rows_deterministically(spark):
    docs_df = documents(spark, make_corpus(), "repeats")
    weight_rows = [
        ("Web", 1.0),
        (None, 1.0),
        ("law", None),
        ("code", math.nan),
        ("é", math.inf),
    ]
    weights_df = create_small_dataframe(
        spark, weight_rows, "source string, weight double"
    )
    mixed_df = mix_sources(docs_df, weights_df, budget=0.3)
    assert mixed_df.dtypes == docs_df.dtypes and set(to_tuples(mixed_df)) < set(
        to_tuples(docs_df)
    )
    assert {row.source for row in mixed_df.collect()} == {"Web", None}
    assert mixed_df.filter("source IS NULL").count() == 3 * N_DOCUMENTS[None]
    assert_same_rows(
        mix_sources(docs_df.repartition(5), weights_df, budget=0.3), mixed_df
    )
    assert set(to_tuples(mix_sources(docs_df, weights_df, budget=0.3, seed=1))) != set(
        to_tuples(mixed_df)
    )


def test_with_epoch_numbers_repeated_rows(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "c")], "Epoch")
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=2, with_epoch=True
    )
    assert mixed_df.columns == [*docs_df.columns[:-1], "epoch"]
    assert_same_rows(
        mixed_df.select("doc_id", "epoch"), [(1, 0), (1, 1), (2, 0), (2, 1)]
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, [1])).isEmpty()
