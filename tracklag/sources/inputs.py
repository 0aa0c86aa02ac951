"""Batch and streaming readers for the input tables.

An input table is the union of an immutable base file or folder, `<folder>/<name>.parquet`, and
the rows appended by imports and recorded loads under `<folder>/added/<name>`.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tracklag.schemas import INPUT_SCHEMAS
from tracklag.session import create_small_dataframe, build_split_reader
from tracklag.sources.paths import escape_glob, exists
from tracklag.sources.tables import Table, fingerprint

BATCH_BYTES_SETTING = "spark.tracklag.batchBytes"
_DEFAULT_BATCH_BYTES = 4 << 30
# Buffering this many narrow rows for a shuffle takes 100 to 400 MB, depending on encoded size.
ROWS_PER_SCAN = 2_000_000


def additions_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return an input's table of appended rows. Documents with IDs also store their file name."""
    return Table(
        spark, f"{folder}/added/{name}", f"{INPUT_SCHEMAS[name]}, imported_from string"
    )


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the input table exists in `folder`."""
    return (
        exists(spark, f"{folder}/{name}.parquet")
        or additions_table(spark, folder, name).exists()
    )


def _get_input_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    paths = [write.path for write in additions_table(spark, folder, name).live_writes()]
    base_path = f"{folder}/{name}.parquet"
    if not paths or exists(spark, base_path):
        paths.append(base_path)
    return [escape_glob(path) for path in paths]


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        *_get_input_paths(spark, folder, name)
    )


def read_input_for_shuffle(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with up to about `ROWS_PER_SCAN` rows per task, as row groups allow.

    Spark splits files by size, so highly compressed data produces oversized partitions. A shuffle
    map task with many output partitions buffers all its rows and spills them if they do not fit.
    """
    df = read_input(spark, folder, name)
    n_tasks = math.ceil(df.count() / ROWS_PER_SCAN)
    if n_tasks <= 1:
        return df
    reader = build_split_reader(spark, n_tasks).schema(df.schema)
    # Keep the original session: a union inherits it from the empty left side, which is not scanned.
    return df.limit(0).union(reader.parquet(*_get_input_paths(spark, folder, name)))


def read_input_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist."""
    if has_input(spark, folder, name):
        return read_input(spark, folder, name)
    return create_small_dataframe(spark, [], INPUT_SCHEMAS[name])


def compute_input_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Hash an input table's file metadata to detect changes without opening any files."""
    paths = _get_input_paths(spark, folder, name)
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        fingerprint(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def stream_parquet(
    spark: SparkSession, landing: str, schema: str, in_batches: bool = True
) -> DataFrame:
    """Stream Parquet files recursively from a landing folder.

    With `in_batches`, a backlog is split into micro-batches sized by `BATCH_BYTES_SETTING`.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if in_batches:
        batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(landing)


def stream_input(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Stream input table `name` from a landing folder."""
    return stream_parquet(spark, landing, INPUT_SCHEMAS[name])
