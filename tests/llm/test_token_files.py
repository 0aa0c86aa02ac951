"""Test token file round trips and compare token IDs with the tokenizers library."""

import random
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_text
from tracklag.llm import word_encoder
from tracklag.llm.frames import get_tokenizer_path
from tracklag.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from tracklag.llm.queries import BYTE_TOKENIZER
from tracklag.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from tracklag.session import create_small_dataframe


def make_token_file(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    for batch in np.array_split(ids, 3):
        writer.append(pa.array([7]), batch, np.array([0, len(batch)]))
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_ranges_round_trip(plane_bits, id_bytes):
    ids = np.random.default_rng(0).integers(0, 256**id_bytes, 1003, np.uint32)
    reader = PlaneReader(
        pa.BufferReader(make_token_file(ids, PlaneLayout(50, plane_bits, id_bytes)))
    )
    for start, stop in (0, 1003), (0, 0), (49, 51), (50, 100), (100, 100), (1002, 1003):
        assert np.array_equal(reader.read(start, stop), ids[start:stop])


def test_neighbouring_ranges_reuse_cached_block():
    file = pa.BufferReader(
        make_token_file(np.arange(1000, dtype=np.uint32), PlaneLayout(100))
    )
    reader = PlaneReader(file)
    reader.read(310, 320)
    file.close()
    assert reader.read(398, 400).tolist() == [398, 399]


def test_planes_compress_better_than_interleaved_bytes():
    ids = (np.random.default_rng(0).zipf(1.2, 200_000) % 50_000).astype(np.uint32)
    interleaved = zstandard.compress(ids.astype("<u2").tobytes(), level=1)
    assert len(make_token_file(ids, PlaneLayout(id_bytes=2))) < len(interleaved)


def test_corruption_is_detected_and_isolated_to_one_block():
    ids = np.arange(1000, dtype=np.uint32)
    content = bytearray(make_token_file(ids, PlaneLayout(100)))
    content[30] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert np.array_equal(reader.read(100, 1000), ids[100:])
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_REMEMBERED", 1500)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    rng = random.Random(2)
    encoder = word_encoder.WordEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"   \n\t\x85\xa0 　aZ7é漢😀.'",
        "the",
        "'s",
        "'ll",
        "<|endoftext|>",
        "×",
    ]
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize(("plane_bits", "end_id"), [(8, 0), (1, 70_000)])
def test_files_contain_all_documents_in_order(spark, tmp_path, plane_bits, end_id):
    session = spark.newSession()
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*((n, make_text(n, n)) for n in range(60)), *make_edge_case_rows()]
    output_dir = tmp_path / "a [folder]"
    write_token_files(
        documents(session, rows),
        str(output_dir),
        tokenizer_path,
        end_id,
        1000,
        plane_bits,
    )
    files = sorted(output_dir.glob("ids/*"))
    assert len(files) > 1
    # Simulate an orphan file from a failed task attempt, which is not listed in the manifest.
    shutil.copy(files[0], files[0].with_stem("left-behind"))

    actual = read_token_files(session, str(output_dir)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        [
            (doc_id, [*tokenizer.encode(text or "").ids, end_id])
            for doc_id, text in rows
        ],
    )
    sort_keys = [(row.doc_id is None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)
    token_counts = [len(row.ids) // 4 for row in actual]
    assert [row.start for row in actual] == np.cumsum([0, *token_counts[:-1]]).tolist()


def test_ranges_are_read_across_blocks_and_files(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, make_text(n, n)) for n in range(40)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_files(
        documents(session, rows), str(tmp_path), tokenizer_path, end_id=0, block_ids=64
    )
    assert len(list(tmp_path.glob("ids/*"))) > 1
    ids = np.array(
        [i for _, text in rows for i in (*tokenizer.encode(text).ids, 0)], "<u4"
    )

    valid_ranges = [
        (pos, pos + length)
        for pos in range(0, len(ids), 97)
        for length in (1, 128, 700)
    ]
    expected = [
        (start, stop, ids[start:stop].tobytes()) for start, stop in valid_ranges
    ]
    expected += [
        (-(2**63), 2**63 - 1, ids.tobytes()),
        (len(ids), 10**12, b""),
        (-9, 0, b""),
    ]
    expected += [(5, 5, b""), (9, 2, b""), (None, 7, b""), (7, None, b"")]
    ranges_df = create_small_dataframe(
        session, expected * 2, "start long, stop long, ids binary"
    )
    monkeypatch.setattr("tracklag.llm.token_files._READ_AT_ONCE", 300)
    assert_same_rows(read_token_ranges(ranges_df, str(tmp_path)), expected)


def test_empty_table(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER), 0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    ranges_df = create_small_dataframe(spark, [(0, 9)], "start long, stop long")
    assert_same_rows(read_token_ranges(ranges_df, str(tmp_path)), [(0, 9, b"")])
