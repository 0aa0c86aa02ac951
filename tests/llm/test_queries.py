"""The ready-made corpus queries on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, assert_same_rows, plan_of
from tests.llm.brute_force import brute_force_repeats
from tracklag.llm import queries
from tracklag.llm.frames import get_tokenizer_path
from tracklag.llm.projected_search import measure_recall
from tracklag.queries.statements import load_statement


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    table = pq.read_table(Path(sample, "documents.parquet")).sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_its_sql(spark, larger, name):
    sql = load_statement(name, queries.SQL_FOLDER)
    assert_matches_sql(getattr(queries, name)(spark, larger), sql, larger)


def test_toxicity_on_held_out_labels(spark, larger):
    folder = str(Path(larger).with_name("sf0.1"))
    labels = queries.read_table(spark, folder, "labels")
    scored = queries.toxicity_scores(spark, folder).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    outcomes = [(row.toxic, row.predicted) for row in scored if row.held_out]
    hits = outcomes.count((1, 1))
    assert hits / (hits + outcomes.count((1, 0))) > 0.85
    assert hits / (hits + outcomes.count((0, 1))) > 0.95


def test_held_out_labels_are_never_learnt(spark, larger, tmp_path):
    labels = queries.read_table(spark, larger, "labels")
    flipped = labels["toxic"].bitwiseXOR(queries.is_held_out().cast("int"))
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(larger, "documents.parquet"))
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, larger
    )


def test_token_file_contents(spark, sample, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, sample), expected)


def test_dropout_encodings(spark, sample, rows, library):
    encodings = queries.dropout_encodings(spark, sample)
    found = encodings.orderBy("doc_id").collect()
    assert [(row.doc_id, library.decode(row.ids)) for row in found] == rows
    assert all(row.is_lossless and row.n_tokens == len(row.ids) for row in found)
    assert plan_of(encodings).count("_encode_texts(") == 1


def test_token_counts(spark, sample, rows, library):
    counts = queries.token_counts(spark, sample)
    expected = [(doc_id, len(library.encode(text))) for doc_id, text in rows]
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected)
    assert plan_of(counts).count("_count_texts(") == 1 and "Exchange" not in plan_of(
        counts
    )


def test_source_mix(spark, larger):
    sources = queries.source_mix(spark, larger).toPandas().groupby("source")
    targets = sources["target"].first()
    assert targets.sum() == pytest.approx(sources["size"].sum().sum())
    assert ((sources["taken"].sum() - targets).abs() <= sources["size"].max() / 2).all()


def test_approximate_neighbours(spark, larger):
    vectors = queries.read_table(spark, larger, "embeddings")
    found = queries.approximate_neighbours(spark, larger)
    assert measure_recall(found, vectors.where("vec_id % 20 = 0"), vectors, 20) >= 0.95


def test_repeated_passages(spark, sample, rows):
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for n, spans, kept in brute_force_repeats(rows, 200)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)
