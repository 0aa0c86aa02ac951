"""Test BPE dropout against SentencePiece, a reference encoder and round-trip decoding."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import plan_of
from tests.llm.corpora import documents, make_edge_case_rows
from tracklag.llm.arrays import GOLDEN_GAMMA
from tracklag.llm.merge_dropout import (
    Encoder,
    decode,
    encode_documents,
    merge_keep_mask,
)
from tracklag.llm.mixing import assign_cyclic_weights, mix_sources
from tracklag.llm.pieces import SPACE_MARK, load_vocabulary
from tracklag.session import create_small_dataframe

SENTENCE = "The international conference was unfortunately postponed until September."


@pytest.fixture(scope="module")
def vocabulary(library):
    return load_vocabulary(library.serialized_model_proto())


def encode(vocabulary, texts: list[str], dropout: float) -> list[list[int]]:
    keys = np.arange(len(texts), dtype=np.uint64)
    return Encoder(vocabulary).encode(pa.array(texts), keys, dropout).to_pylist()


def reference_encode(vocabulary, text: str, key: int, dropout: float) -> list[int]:
    """Encode text by repeatedly applying the highest-priority merge not skipped by dropout."""
    pieces = list(enumerate(" " + text if text else ""))
    salts = key + np.arange(len(pieces), dtype=np.uint64) * GOLDEN_GAMMA
    while True:
        pairs = enumerate(zip(pieces, pieces[1:]))
        merges = [
            (vocabulary.ids.get(left + right), i, pos)
            for i, ((pos, left), (_, right)) in pairs
        ]
        ranked = sorted(
            (vocabulary.ranks[piece_id], i, pos, piece_id)
            for piece_id, i, pos in merges
            if piece_id
        )
        eligible = (
            i
            for _, i, pos, piece_id in ranked
            if merge_keep_mask(salts[pos : pos + 1], np.array([piece_id]), dropout)
        )
        if (i := next(eligible, None)) is None:
            return [vocabulary.ids[piece] for _, piece in pieces]
        pieces[i : i + 2] = [(pieces[i][0], pieces[i][1] + pieces[i + 1][1])]


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, tangled_texts):
    texts = [*tangled_texts, *(text or "" for _, text in make_edge_case_rows())]
    assert encode(vocabulary, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_short_and_long_words_match_reference_encoder(
    vocabulary, tangled_texts, dropout
):
    texts = [
        *tangled_texts[:150],
        "there" * 40,
        " " * 100,
        "a" * 99,
        f"a {'=' * 150} b{'-' * 70}",
    ]
    expected = [
        reference_encode(vocabulary, text, key, dropout)
        for key, text in enumerate(texts)
    ]
    assert encode(vocabulary, texts, dropout) == expected


def test_ids_are_independent_of_chunk_boundaries(
    vocabulary, tangled_texts, monkeypatch
):
    texts = ["".join(tangled_texts[:99]), "", "there" * 99]
    expected = encode(vocabulary, texts, 0.2)
    monkeypatch.setattr("tracklag.llm.merge_dropout._MERGED_AT_ONCE", 50)
    assert encode(vocabulary, texts, 0.2) == expected


def test_merges_are_skipped_at_dropout_rate(vocabulary):
    lengths = [len(ids) for ids in encode(vocabulary, ["a"] * 20_000, 0.1)]
    assert lengths.count(2) / len(lengths) == pytest.approx(0.1, abs=0.01)


def test_encode_decode_round_trip(spark, piece_model, library):
    rows = [
        *make_edge_case_rows(),
        (1, f"{SPACE_MARK}a {SPACE_MARK} "),
        (2, "  leading"),
        (3, "\n"),
    ]
    encoded_df = encode_documents(
        documents(spark, rows, "ids"), piece_model, dropout=0.3
    )
    actual = encoded_df.select("text", "ids", decode(col("ids"), piece_model)).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert decoded == library.decode(ids) == (text or "")


def test_segmentation_depends_only_on_row_and_seed(spark, piece_model):
    docs_df = documents(spark, [(doc_id, SENTENCE) for doc_id in range(40)])

    def collect_token_ids(df, seed: int) -> dict:
        encoded_df = encode_documents(df, piece_model, seed=seed)
        return {row.doc_id: tuple(row.ids) for row in encoded_df.collect()}

    baseline = collect_token_ids(docs_df, 1)
    assert (
        baseline
        == collect_token_ids(docs_df.repartition(7), 1)
        != collect_token_ids(docs_df, 2)
    )
    assert len(set(baseline.values())) > 25


def test_segmentation_differs_across_mix_epochs(spark, piece_model, library):
    docs_df = documents(spark, [(1, SENTENCE * 9)])
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=3, with_epoch=True
    )
    encoded_df = encode_documents(mixed_df, piece_model, seed=col("epoch"))
    distinct_encodings = {tuple(row.ids) for row in encoded_df.collect()}
    assert [library.decode(list(ids)) for ids in distinct_encodings] == [
        SENTENCE * 9
    ] * 3


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model, library):
    word_id = library.piece_to_id(f"{SPACE_MARK}the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, 2],),
        ([word_id, -1, None, 10**6],),
        ([lead_byte_id],),
    ]
    decoded_df = create_small_dataframe(spark, rows, "ids array<int>").select(
        decode(col("ids"), piece_model)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "",
        "",
        "the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_encodes_empty_table_without_shuffle(spark, piece_model):
    encoded_df = encode_documents(
        create_small_dataframe(spark, [], "doc_id long, text string"), piece_model
    )
    assert encoded_df.isEmpty() and "Exchange" not in plan_of(encoded_df)
