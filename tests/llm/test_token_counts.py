"""Test the token-counting transducer and chunked scan against SentencePiece."""

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows
from tracklag.llm.pieces import SPACE_MARK, load_vocabulary
from tracklag.llm.token_counts import count_tokens, scan_counts
from tracklag.llm.transducer import CountingTransducer


@pytest.fixture(scope="module")
def transducer(library) -> CountingTransducer:
    return CountingTransducer(load_vocabulary(library.serialized_model_proto()))


def assert_counts(transducer, library, texts: list[str], chunk_length: int) -> None:
    characters = load_vocabulary(library.serialized_model_proto()).characters(
        pa.array(texts)
    )
    counts = scan_counts(transducer, *characters, chunk_length)
    assert counts.tolist() == [len(ids) for ids in library.encode(texts)]


@pytest.mark.parametrize("chunk_length", [3, 17, 128])
def test_counts_are_independent_of_chunk_boundaries(
    transducer, library, tangled_texts, chunk_length
):
    assert_counts(transducer, library, tangled_texts, chunk_length)


def test_periodic_text_needs_few_passes(transducer, library, monkeypatch):
    passes, original_run = [], transducer.run
    monkeypatch.setattr(
        transducer, "run", lambda *args: passes.append(1) or original_run(*args)
    )
    texts = [
        prefix + pattern * 20_001
        for pattern in ("a", " ", "-", "ha", "=*")
        for prefix in ("", "x\n")
    ]
    assert_counts(transducer, library, texts, 127)
    assert len(passes) < 40


def test_clearing_transition_cache_preserves_counts(transducer, library, tangled_texts):
    for _ in range(2):
        assert_counts(transducer, library, tangled_texts[:50], 16)
        assert len(transducer) > 0
        transducer.forget()
        assert len(transducer) == 0


def test_counts_every_row_without_truncation(spark, piece_model, library):
    rows = [
        *make_edge_case_rows(),
        (1, f"a{SPACE_MARK}the"),
        (2, "the " * 4095),
        (3, "the " * 4096),
    ]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(library.encode(text or "")),
            n_tokens > 4096,
        )
        for doc_id, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows, "n_tokens"), piece_model)
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert [row[2] for row in expected[-2:]] == [4096, 4097]


def test_empty_table(spark, piece_model):
    assert count_tokens(documents(spark, []), piece_model).collect() == []
