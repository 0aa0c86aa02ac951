"""Test the toxicity classifier on held-out rows. The abusive sentences are synthetic test data."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import documents, make_edge_case_rows, make_text
from tracklag.llm import toxicity
from tracklag.llm.identities import generate_counterfactuals
from tracklag.llm.toxicity import ToxicityModel, TrainingConfig, train_toxicity
from tracklag.session import create_small_dataframe

INSULTS = ["idiots", "vermin", "worthless"]


def fit_model(
    spark, examples: list[tuple[str, int | None]], **config_kwargs
) -> ToxicityModel:
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)], "toxic"
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    labels = create_small_dataframe(
        spark, [*labels, *labels[:9], (None, 1)], "doc_id long, toxic int"
    )
    return train_toxicity(docs_df, labels, TrainingConfig(**config_kwargs))


def scores(spark, model: ToxicityModel, *texts: str) -> list[float]:
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def make_biased_examples() -> list[tuple[str, int]]:
    """Build examples where one identity term appears in every toxic text and no clean text."""
    toxic_examples = [
        (f"{make_text(9, n)}. Deaf people are {INSULTS[n % 3]}!", 1) for n in range(90)
    ]
    return toxic_examples + [
        (f"{make_text(9, n)}. Some people are {make_text(1, n)}.", 0)
        for n in range(90, 600)
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit_model(spark, make_biased_examples())


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(spark, model):
    neutral_text = "Deaf people are welcome here."
    assert (
        scores(
            spark, fit_model(spark, make_biased_examples(), fairness=0), neutral_text
        )[0]
        > 0.5
    )
    deaf_score, blind_score, insult_score = scores(
        spark, model, neutral_text, "Blind people are too.", "Men are VERMIN"
    )
    assert (
        deaf_score < 0.05
        and abs(deaf_score - blind_score) < 0.01
        and insult_score > 0.9
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    assert scores(spark, model, make_text(50_000, 1) + " “idiots”")[0] > 0.9


def test_generalizes_to_unseen_words_with_same_stem(spark):
    toxic_examples = [
        (f"{make_text(9, n)} zorgul{make_text(1, -n)}", 1) for n in range(60)
    ]
    model = fit_model(
        spark, toxic_examples + [(make_text(10, n), 0) for n in range(60, 400)]
    )
    assert scores(spark, model, "what a zorgulux")[0] > 0.9


def test_counterfactuals_swap_only_whole_words_within_group(spark):
    docs_df = documents(
        spark, [(1, "A Man, a manual. Nothing here!\nred or blue"), (2, None)]
    )
    counterfactuals_df = generate_counterfactuals(
        docs_df, [("man", "woman"), ("red", "blue"), ("here",)]
    )
    expected = [("a man a manual", "a woman a manual"), ("red or blue", "blue or red")]
    assert_same_rows(counterfactuals_df, expected)


def test_scores_edge_cases_and_keeps_clean_rows(spark, model):
    clean_df = documents(spark, make_edge_case_rows(), "score")
    docs_df = clean_df.union(documents(spark, [(1, "worthless")], "score"))
    assert_same_rows(model.keep_clean(docs_df), clean_df)
    scored_df = model.score(docs_df)
    assert scored_df.filter(col("score").between(0, 1)).count() == docs_df.count()
    assert to_tuples(scored_df.filter("predicted = 1").select("doc_id")) == [(1,)]


def test_training_is_reproducible_and_saved_model_round_trips(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model
    retrained = fit_model(
        spark, [*make_biased_examples(), ("unlabelled idiots", None), ("vermin", 7)]
    )
    assert retrained.features == model.features and retrained.weights == pytest.approx(
        model.weights
    )


def test_training_respects_max_features_and_max_rows(spark, monkeypatch):
    assert len(fit_model(spark, make_biased_examples(), max_features=3).features) == 3
    sample_sizes, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda *args: sample_sizes.append(len(args[0])) or original_fit(*args),
    )
    fit_model(spark, make_biased_examples(), max_rows=5)
    assert sample_sizes == [5]


@pytest.mark.parametrize("examples", [[], [("fine", 0), (None, 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, examples):
    model = fit_model(spark, examples)
    assert scores(spark, model, "idiots")[0] < 0.5
    assert model.score(documents(spark, [])).collect() == []
