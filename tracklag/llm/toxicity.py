"""A toxicity classifier with a counterfactual fairness penalty.

Abusive text often mentions the group it targets, so a naive classifier learns that the identity
term itself is toxic. To counter this, identity terms in the labelled sentences are swapped, and the
squared change in logits is added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on words and word prefixes. Weights are non-negative, so padding
an insult with harmless text cannot lower its score. Spark counts and selects the features and
aggregates the penalty; only the selected features of a bounded sample are collected for fitting.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when, xxhash64

from tracklag.llm import arrays
from tracklag.llm.frames import make_arrow_udf, map_batches, sanitize_text
from tracklag.llm.identities import IDENTITY_TERMS, generate_counterfactuals
from tracklag.llm.word_features import count_distinct_pairs, extract_text_features
from tracklag.session import create_small_dataframe, temporary_steps

# A candidate feature must exceed this lift (its rate in toxic texts over its rate in clean texts)
# and reach this G statistic (p = 0.05). L1 regularisation then prunes most candidates.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 3.84
_TRAINING_STEPS = 600
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    `max_rows` caps the number of labelled training documents, which are sampled by a hash of `seed`
    and their id. `max_features` caps the model size. `fairness` scales the counterfactual penalty,
    and `l1` and `l2` scale the regularisation terms, all relative to the summed log loss.
    """

    max_rows: int = 30_000
    max_features: int = 4096
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    l1: float = 0.3
    l2: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: hashed `features`, their `weights`, and the `bias` term."""

    features: list[int]
    weights: list[float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` in [0, 1] and a `predicted` label, which is 1 if score >= 0.5.

        The score depends only on the full `text`, so duplicate rows get the same score. Null text
        is treated as empty. Existing `score` and `predicted` columns are overwritten.
        """
        scored = docs.withColumn("score", self._probability())
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.filter(self._probability() < threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single-row Parquet table."""
        schema = "features array<long>, weights array<double>, bias double"
        create_small_dataframe(
            spark, [(self.features, self.weights, self.bias)], schema
        ).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        return cls(**spark.read.parquet(folder).first().asDict())

    def _probability(self) -> Column:
        return make_arrow_udf(_score_texts, "double", model=self)(sanitize_text())


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other labels and null ids are ignored. An id with both labels is treated as toxic. Documents are
    deduplicated by id, keeping the maximum text. If there are no toxic examples, the model predicts
    every text as clean.
    """
    with temporary_steps(docs.sparkSession) as save_step:
        sampled_labels = save_step(
            labels.filter(col("toxic").cast("int").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int")).alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(xxhash64(lit(training.seed), "doc_id"), "doc_id")
            .limit(training.max_rows)
        )
        # The limit above is what makes this broadcast safe.
        labelled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        sample = save_step(
            labelled.groupBy("doc_id", "toxic").agg(
                F.max(sanitize_text()).alias("text")
            )
        )

        features = _select_features(sample, training.max_features)
        vector_schema = "columns array<int>, values array<float>"
        vector = make_arrow_udf(_vectors, vector_schema, features=features)("text")
        examples = (
            sample.withColumn("x", vector).select("doc_id", "toxic", "x.*").toArrow()
        )
        penalty = _build_penalty_matrix(sample, features, training)
    *weights, bias = _fit(examples.sort_by("doc_id"), penalty, len(features), training)
    return ToxicityModel(features, weights, bias)


def _select_features(sample: DataFrame, max_features: int) -> list[int]:
    """Select the features most strongly associated with toxic texts, ranked by G statistic."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(when(n > 0, n * log(n / (a + b))).otherwise(0) for n in (a, b))

    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(n_toxic - toxic, n_clean - clean)
        - log_likelihood(lit(n_toxic), lit(n_clean))
    )
    top_features = (
        map_batches(sample, _count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic * n_clean > _MIN_LIFT * clean * n_toxic)
            & (g_statistic >= _MIN_G_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
    )
    return [row.feature for row in top_features.collect()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, "text", _SLICE_BYTES):
        rows, hashes = extract_text_features(batch["text"])
        features = pa.array(hashes).dictionary_encode()
        rows, feature_indices, _ = count_distinct_pairs(
            rows, features.indices.to_numpy()
        )
        bins = 2 * feature_indices + batch["toxic"].to_numpy()[rows]
        counts = np.bincount(bins, minlength=2 * len(features.dictionary))
        yield pa.record_batch(
            {
                "feature": features.dictionary,
                "toxic": counts[1::2],
                "clean": counts[::2],
            }
        )


def _build_penalty_matrix(
    sample: DataFrame, features: list[int], training: TrainingConfig
) -> pa.Table:
    """Build the sparse matrix P such that w'Pw is the sum of squared logit differences.

    Only identity-term features differ within a pair, so their count bounds the matrix size.
    """
    pairs = generate_counterfactuals(sample, training.identity_terms, training.seed)
    products = map_batches(
        pairs, _change_products, "i int, j int, cell double", features=features
    )
    return products.groupBy("i", "j").agg(F.sum("cell").alias("cell")).toArrow()


def _change_products(
    batches: Iterator[pa.RecordBatch], features: list[int]
) -> Iterator:
    for batch in (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        deltas = np.zeros((len(batch), len(features)))
        for name, sign in ("sentence", 1), ("swapped", -1):
            rows, columns, values = _build_design_matrix(batch[name], features)
            deltas[rows, columns] += sign * values
        changed_cols = np.flatnonzero(deltas.any(axis=0)).astype(np.int32)
        products = deltas[:, changed_cols].T @ deltas[:, changed_cols]
        i, j = np.nonzero(products)
        yield pa.record_batch(
            {"i": changed_cols[i], "j": changed_cols[j], "cell": products[i, j]}
        )


def _build_design_matrix(
    texts: pa.Array, features: list[int]
) -> tuple[np.ndarray, ...]:
    """Return the sublinear term frequency matrix in COO format: rows, columns and values."""
    rows, hashes = extract_text_features(texts)
    columns = arrays.IntHashTable(features, np.arange(len(features)), -1).get(hashes)
    matched = np.flatnonzero(columns >= 0)
    rows, columns, counts = count_distinct_pairs(rows[matched], columns[matched])
    return rows, columns, (1 + np.log(counts)).astype(np.float32)


def _vectors(texts: pa.Array, features: list[int]) -> pa.Array:
    rows, columns, values = _build_design_matrix(texts, features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    list_arrays = [
        arrays.to_list_array(columns, offsets),
        arrays.to_list_array(values, offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    rows, columns, values = _build_design_matrix(texts, model.features)
    weighted_sums = np.bincount(
        rows, values * np.array(model.weights)[columns], len(texts)
    )
    return pa.array(_logistic(model.bias + weighted_sums))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit(
    examples: pa.Table, penalty: pa.Table, n_features: int, training: TrainingConfig
) -> list[float]:
    """Fit by accelerated proximal gradient descent (FISTA). Return the weights, then the bias.

    An extra clean example with no features keeps the bias defined when the training set is empty.
    """
    labels = np.append(examples["toxic"].to_numpy(), 0)
    n_params = n_features + 1
    columns, offsets = arrays.flatten_lists(examples["columns"].combine_chunks())
    values, _ = arrays.flatten_lists(examples["values"].combine_chunks())
    rows = np.append(arrays.parent_indices(offsets), np.arange(len(labels)))
    columns = np.append(columns, np.full(len(labels), n_features))
    values = np.append(values, np.ones(len(labels)))
    i, j, penalty_values = (penalty[name].to_numpy() for name in ("i", "j", "cell"))
    penalty_values = training.fairness * penalty_values

    # The absolute row sums of the Hessian's upper bound give a safe step size for each weight.
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows], n_params) / 4
    )
    curvature += np.bincount(i, np.abs(penalty_values), n_params) + training.l2
    params = lookahead = np.zeros(n_params)
    for step in range(_TRAINING_STEPS):
        residuals = _logistic(np.bincount(rows, values * lookahead[columns])) - labels
        gradient = np.bincount(columns, values * residuals[rows], n_params)
        gradient += np.bincount(i, penalty_values * lookahead[j], n_params)
        gradient[:-1] += training.l1 + training.l2 * lookahead[:-1]
        next_params = lookahead - gradient / curvature
        next_params[:-1] = next_params[:-1].clip(min=0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params.tolist()
