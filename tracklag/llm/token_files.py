"""Store a corpus as one token id sequence in files of compressed planes (see `plane_format`).

Texts are range-partitioned by `doc_id` in a single shuffle. Each task tokenizes its partition and
streams the output to files. Every task attempt uses unique file names, and only files listed in
the `manifest` Parquet table are read, so task failures and retries are safe.
"""

import itertools
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, xxhash64

from tracklag.llm import arrays
from tracklag.llm.frames import (
    create_file,
    map_batches,
    open_file,
    repartition_for_parallelism,
    sanitize_text,
)
from tracklag.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from tracklag.llm.word_encoder import WordEncoder, load_encoder
from tracklag.operators.joins import salted_join
from tracklag.operators.ordering import running_total
from tracklag.session import materialize
from tracklag.sources.paths import arrow_uri, escape_glob

_ENCODE_BATCH_BYTES = 4 << 20
_READ_AT_ONCE = 1 << 20
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, start long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = PlaneLayout.block_ids,
    plane_bits: int = PlaneLayout.plane_bits,
    file_ids: int = 1 << 26,
) -> None:
    """Tokenize each `text` in full, append `end_id` and write the ids in ascending `doc_id` order.

    `folder` must be new. Files roll over once they reach `file_ids` tokens, and documents never
    span files. A null or empty text produces only the end id. Null `doc_id` values sort last, ties
    are broken by a hash of the text, and duplicate rows are all written. Other columns are ignored.
    """
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    file_stats = map_batches(
        texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        _write_files,
        "file string, n_documents long, n_tokens long",
        folder_uri=arrow_uri(docs.sparkSession, f"{folder}/ids"),
        definition=Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id=end_id,
        layout=PlaneLayout(block_ids, plane_bits),
        file_ids=file_ids,
    )
    manifest = running_total(
        materialize(file_stats), [], ["file"], col("n_tokens"), "end"
    )
    manifest = manifest.selectExpr(
        "file", "n_documents", "n_tokens", "end - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset and token `ids`.

    The ids, including the end id, are packed into one binary value as little-endian uint32.
    """
    return map_batches(
        repartition_for_parallelism(_read_manifest(spark, folder), "file"),
        _read_files,
        "doc_id long, start long, ids binary",
        folder_uri=arrow_uri(spark, f"{folder}/ids"),
    )


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the token `ids` for each distinct [`start`, `stop`) range of the global sequence.

    Only the required blocks are fetched, and a range may span documents and files. Ranges are
    clipped to the sequence bounds; a reversed range or one with a null bound returns no ids. The
    ids are packed as in `read_token_files`. Other columns are ignored.
    """
    spark = ranges.sparkSession
    range_cols = ["start", "stop"]
    ranges = ranges.select(*(col(name).cast("long") for name in range_cols)).distinct()
    files = _read_manifest(spark, folder).selectExpr(
        "file", "start first", "start + n_tokens end"
    )
    n_tokens = files.agg(F.max("end")).first()[0] or 0

    # Join ranges to files on fixed-size bins of the sequence, which also splits up large reads.
    def explode_bins(df: DataFrame, low: str, high: str) -> DataFrame:
        bins = f"sequence({low} DIV {_READ_AT_ONCE}, ({high} - 1) DIV {_READ_AT_ONCE})"
        return df.filter(f"{low} < {high}").selectExpr(
            "*", f"explode({bins}) AS stretch"
        )

    binned = explode_bins(
        ranges.dropna(), "greatest(start, 0)", f"least(stop, {n_tokens})"
    )
    parts = salted_join(
        binned, explode_bins(files, "first", "end"), ["stretch"], range_cols
    ).selectExpr(
        "*",
        f"greatest(start, first, stretch * {_READ_AT_ONCE}) - first AS low",
        f"least(stop, end, (stretch + 1) * {_READ_AT_ONCE}) - first AS high",
    )
    block = floor(col("low") / PlaneLayout.block_ids)
    token_parts = map_batches(
        repartition_for_parallelism(
            parts.filter("low < high"), "file", block
        ).sortWithinPartitions("file", "low"),
        _read_parts,
        "start long, stop long, position long, ids binary",
        folder_uri=arrow_uri(spark, f"{folder}/ids"),
    )
    empty_parts = ranges.selectExpr("*", "-1L AS position", "X'' AS ids")
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY position)")
    return (
        token_parts.union(empty_parts)
        .groupBy(*range_cols)
        .agg(concatenated_ids.alias("ids"))
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{escape_glob(folder)}/manifest"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    definition: str,
    end_id: int,
    layout: PlaneLayout,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(definition)
    if max(encoder.n_ids - 1, end_id) < 1 << 16:
        layout = PlaneLayout(layout.block_ids, layout.plane_bits, id_bytes=2)
    encoded_batches = _encode_batches(batches, encoder, end_id)
    for file_index, batch in enumerate(encoded_batches):
        # File names sort in token sequence order.
        name = f"{TaskContext.get().partitionId():08}-{file_index:06}-{uuid.uuid4().hex}.planes"
        with create_file(folder_uri, name) as stream:
            writer = PlaneWriter(stream, layout)
            writer.append(*batch)
            while writer.n_tokens < file_ids and (batch := next(encoded_batches, None)):
                writer.append(*batch)
            writer.finish()
        row = {
            "file": name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int
) -> Iterator:
    for batch in arrays.bounded_batches(batches, "text", _ENCODE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(folder_uri, entry["file"]) as file:
            reader = PlaneReader(file)
            offsets = arrays.lengths_to_offsets(reader.documents["n_tokens"])
            for part in arrays.bounded_slices(offsets, _READ_AT_ONCE):
                documents, bounds = (
                    reader.documents[part],
                    offsets[part.start : part.stop + 1],
                )
                ids = reader.read(bounds[0], bounds[-1]).astype("<u4", copy=False)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": entry["start"] + bounds[:-1],
                        "ids": arrays.to_binary_array(ids, 4 * (bounds - bounds[0])),
                    }
                )


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, parts in itertools.groupby(
            batch.to_pylist(), key=lambda part: part["file"]
        ):
            parts = list(parts)
            offsets = arrays.lengths_to_offsets(
                [part["high"] - part["low"] for part in parts]
            )
            with open_file(folder_uri, name) as file:
                reader = PlaneReader(file)
                for chunk in arrays.bounded_slices(offsets, _READ_AT_ONCE):
                    yield pa.RecordBatch.from_pylist(
                        [_read_part(reader, p) for p in parts[chunk]]
                    )


def _read_part(reader: PlaneReader, part: dict) -> dict:
    return {
        "start": part["start"],
        "stop": part["stop"],
        "position": part["first"] + part["low"],
        "ids": reader.read(part["low"], part["high"])
        .astype("<u4", copy=False)
        .tobytes(),
    }
