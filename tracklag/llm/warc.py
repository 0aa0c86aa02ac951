"""Write web pages to WARC archives and read them back through an index.

An archive folder contains `warc/*.warc.gz` and the Parquet table `index`, which stores the file,
offset, length, URL and digest of every record. `write_archives` creates both, and `index_archives`
indexes existing crawler output. To read, filter the index with any DataFrame operation and pass
the result to `read_records`, which fetches only those records.

Each task attempt writes to unique file names, and only indexed records are visible to readers, so
failed or retried tasks are safe.
"""

import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tracklag.llm import arrays
from tracklag.llm.frames import (
    create_file,
    map_batches,
    open_file,
    repartition_for_parallelism,
    sanitize_text,
)
from tracklag.llm.warc_records import (
    Capture,
    Record,
    pack_record,
    payload_digest,
    read_ranges,
    scan_records,
    unpack_record,
)
from tracklag.operators.joins import salted_join
from tracklag.session import materialize
from tracklag.sources.files import list_files
from tracklag.sources.paths import arrow_uri, escape_glob

DAMAGED = "damaged"

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"payload_bytes": pa.int64()} | _LOCATION_FIELDS
)
_RECORD_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"refers_to": pa.int64(), "payload": pa.binary()}
)
_READ_BYTES = 4 << 20
_ENTRIES_PER_BATCH = 10_000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 10**9,
    gzip_level: int = 1,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row, plus the index, to a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records. Rows tied for that id are all
    responses, and null ids sort lowest. Null html is an empty payload. Other columns are ignored.
    """
    payload = sanitize_text("html").cast("binary").alias("payload")
    url = make_valid_utf8("url").alias("url")
    captures = pages.select(col("page_id").cast("long"), url, payload)
    # Deduplicate on SHA-256, since SHA-1 has known collisions.
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records = salted_join(
        captures, originals, ["content"], ["page_id", "url"], "left"
    ).select(
        "page_id", "url", "payload", when(is_revisit, col("original")).alias("original")
    )
    index = map_batches(
        records,
        _write_records,
        from_arrow_schema(_INDEX_SCHEMA),
        folder_uri=arrow_uri(pages.sparkSession, f"{folder}/warc"),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
        gzip_level=gzip_level,
    )
    index.write.parquet(f"{folder}/index")


def index_archives(spark: SparkSession, folder: str) -> None:
    """Write an index of all `*.warc.gz` files found recursively under the folder's `warc/`.

    Each task streams one file at a time. All record types are indexed with their computed payload
    digest, except revisits, which use the digest in their header. Byte ranges that are not a gzip
    member containing exactly one record get the `record_type` "damaged" and do not affect the
    surrounding records.
    """
    files = list_files(spark, f"{folder}/warc", ["*.warc.gz"], recursive=True)
    index = map_batches(
        repartition_for_parallelism(files.select("file_path")),
        _index_files,
        from_arrow_schema(_INDEX_SCHEMA),
        folder_uri=arrow_uri(spark, f"{folder}/warc"),
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one row per record.

    The columns are `page_id`, `url`, `record_type`, `payload_digest`, `payload_bytes`, `file`,
    `offset` and `length`. The URL matches the header, so spaces and control characters are escaped.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{escape_glob(folder)}/index"
    )


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 1 << 16
) -> DataFrame:
    """Read the records referenced by the given index rows.

    Returns the archived `page_id`, `url` (with spaces and control characters escaped),
    `record_type`, `payload_digest`, `refers_to` and `payload`. A revisit takes its `payload` and
    `refers_to` id from the original response, even if that is not in `index_rows`; both are null if
    the response is missing from the folder. Digests are recomputed, and a mismatch with the index
    raises an error. Damaged byte ranges are skipped.

    Only index rows are shuffled. Records at most `max_gap` bytes apart are fetched in one read.
    """
    spark = index_rows.sparkSession
    join_keys = ["payload_digest"]
    is_revisit = col("record_type") == "revisit"
    revisit_digests = index_rows.where(is_revisit).select(*join_keys).distinct()
    sources = (
        read_index(spark, folder)
        .where(col("record_type").isin("response", "resource"))
        .groupBy(*join_keys)
        .agg(F.min(struct(*_LOCATION_FIELDS, "payload_bytes")).alias("source"))
        .join(revisit_digests, join_keys)
    )
    requests = index_rows.where(col("record_type") != DAMAGED)
    requests = requests.select(
        *join_keys, *_LOCATION_FIELDS, "payload_bytes", "record_type"
    )
    source = when(is_revisit, col("source"))
    payload_size = coalesce(source["payload_bytes"], "payload_bytes", lit(0))
    requests = salted_join(
        requests, sources, join_keys, list(_LOCATION_FIELDS), "left"
    ).select(
        *join_keys,
        *_LOCATION_FIELDS,
        payload_size.alias("payload_bytes"),
        source.alias("source"),
    )
    offset_bucket = floor(col("offset") / _READ_BYTES)
    return map_batches(
        repartition_for_parallelism(
            requests, "file", offset_bucket
        ).sortWithinPartitions("file", "offset"),
        _read_records,
        from_arrow_schema(_RECORD_SCHEMA),
        folder_uri=arrow_uri(spark, f"{folder}/warc"),
        max_gap=max_gap,
    )


def _write_records(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    date: str,
    file_bytes: int,
    gzip_level: int,
) -> Iterator[pa.RecordBatch]:
    def append_record(page: dict, file_name: str, stream: pa.NativeFile) -> dict:
        capture = Capture(page["page_id"], page["url"], payload_digest(page["payload"]))
        refers_to = page["original"] and capture._replace(**page["original"])
        member = pack_record(capture, page["payload"], date, refers_to, gzip_level)
        return page | {
            "url": capture.url and capture.target_uri,
            "record_type": "revisit" if refers_to else "response",
            "payload_digest": capture.digest,
            "payload_bytes": len(page["payload"]),
            "file": file_name,
            "offset": stream.tell(),
            "length": stream.write(member),
        }

    batches = arrays.bounded_batches(batches, "payload", min(file_bytes, _READ_BYTES))
    for batch in batches:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with create_file(folder_uri, file_name) as stream:
            while batch:
                entries = [
                    append_record(page, file_name, stream) for page in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                batch = stream.tell() < file_bytes and next(batches, None)


def _index_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for file_name in (
        path for batch in batches for path in batch["file_path"].to_pylist()
    ):
        with io.BufferedReader(open_file(folder_uri, file_name), _READ_BYTES) as stream:
            entries = (
                {"file": file_name, "offset": offset, "length": length}
                | _build_index_entry(record)
                for offset, length, record in scan_records(stream)
            )
            for entry_batch in itertools.batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_SCHEMA)


def _build_index_entry(record: Record | None) -> dict:
    """Build a record's index entry. The payload size is unknown for revisit records."""
    if record is None:
        return {"record_type": DAMAGED}
    is_revisit = record.record_type == "revisit"
    return {
        "page_id": record.page_id,
        "url": record.url,
        "record_type": record.record_type,
        "payload_digest": (
            record.stated_digest if is_revisit else payload_digest(record.payload)
        ),
        "payload_bytes": None if is_revisit else len(record.payload),
    }


def _read_records(
    batches: Iterator[pa.RecordBatch], folder_uri: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payload_offsets = arrays.lengths_to_offsets(batch["payload_bytes"].to_numpy())
        for row_slice in arrays.bounded_slices(payload_offsets, _READ_BYTES):
            rows = batch[row_slice].to_pylist()
            location_pairs = [
                (_get_location(row), _get_location(row["source"] or row))
                for row in rows
            ]
            records = _fetch_records(
                {loc for pair in location_pairs for loc in pair}, folder_uri, max_gap
            )
            pages = [
                _build_page_row(row, *map(records.get, pair))
                for row, pair in zip(rows, location_pairs)
            ]
            yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)


def _get_location(row: dict) -> tuple[str, int, int]:
    return row["file"], row["offset"], row["length"]


def _fetch_records(
    locations: set[tuple], folder_uri: str, max_gap: int
) -> dict[tuple, Record]:
    records = {}
    for file_name, file_locations in itertools.groupby(
        sorted(locations), key=lambda loc: loc[0]
    ):
        file_locations = list(file_locations)
        with open_file(folder_uri, file_name) as file:
            members = read_ranges(
                file, (loc[1:] for loc in file_locations), max_gap, _READ_BYTES
            )
            records.update(zip(file_locations, map(unpack_record, members)))
    return records


def _build_page_row(row: dict, record: Record, source: Record) -> dict:
    entry = _build_index_entry(record)
    source_entry = entry if source is record else _build_index_entry(source)
    if (
        not row["payload_digest"]
        == entry["payload_digest"]
        == source_entry["payload_digest"]
    ):
        raise ValueError(
            f"the record at {row['offset']} of {row['file']} contradicts the index"
        )
    return entry | {
        "refers_to": None if source is record else source.page_id,
        "payload": None if source.record_type == "revisit" else source.payload,
    }
