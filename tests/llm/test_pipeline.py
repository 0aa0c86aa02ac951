"""Test the pipeline on known toxic and duplicate documents. The toxic text is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_text
from tracklag.session import materialize, create_small_dataframe

CLEAN_DOCS = {doc_id: make_text(40, doc_id) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{make_text(20, doc_id)} you worthless vermin {make_text(20, -doc_id)}"
    for doc_id in range(200, 240)
}
PASSAGE = make_text(60, 300)
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0].upper().replace("É", "é"),
    301: CLEAN_DOCS[1] + " more",
    302: f"{make_text(70, 302)}1{PASSAGE}1",
    303: f"{make_text(70, 303)}2{PASSAGE}2",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "abc"[doc_id % 3])
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS).items()
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in make_edge_case_rows() if doc_id != 1009
    ]
    docs_df = documents(spark, rows, "score", "spans", "repeats", "ids")
    docs_df.selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(230)]
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus, library):
    stage_dfs = [spark.read.parquet(f"{corpus}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, trimmed, mixed = (
        Counter((row.doc_id, row.text) for row in df.collect()) for df in stage_dfs[:-1]
    )

    assert set(raw - non_toxic) == set(TOXIC_DOCS.items())
    assert {doc_id for doc_id, _ in non_toxic - deduplicated} == {300, 301, 1005}
    assert {doc_id for doc_id, _ in deduplicated - trimmed} == {302, 303, 1010}
    assert set(trimmed - deduplicated) == {
        (302, make_text(70, 302) + "11"),
        (303, make_text(70, 303) + "22"),
    }
    assert stage_dfs[3].filter("NOT n_chars <=> length(text)").isEmpty()
    assert set(mixed) < set(trimmed) and 1 < max(mixed.values()) <= 3
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids)) for row in stage_dfs[-1].collect()],
        [(doc_id, text or "") for doc_id, text in mixed.elements()],
    )
    assert_same_rows(corpus_pipeline.run(spark, corpus), stage_dfs[-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    assert stage(spark, documents(spark, []), corpus).collect() == []
