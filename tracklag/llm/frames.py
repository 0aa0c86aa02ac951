"""What the corpus operators share on the Spark side: row keys, batch functions and task files."""

import functools
import io
import os
import posixpath
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tracklag.llm.arrays import bounded_slices, lengths_to_offsets
from tracklag.session import new_scratch_path
from tracklag.sources.paths import write_new_file

ROW_KEY = ["key_high", "key_low"]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """A column of texts, with null as the empty text and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> list[Column]:
    """Two integers by which a narrow result finds its document again.

    Unlike `doc_id`, the key is never null and tells apart different texts under one id. Copies
    under different ids have different keys, so a text with many copies is no hot key.
    """
    digest = xxhash64("text")
    high = coalesce(col("doc_id").cast("long"), xxhash64(lit(1), "text"))
    return [high.alias(ROW_KEY[0]), digest.alias(ROW_KEY[1])]


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """The row key, and the whole document as the struct `row`, whose names clash with nothing."""
    return docs.select(*row_key(), struct("*").alias("row"))


def unpack_rows(packed: DataFrame, **added: Column) -> DataFrame:
    """The columns in the struct `row`, then the `added` ones, which replace any of their names."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added
    ]
    columns = {name: col("row")[name] for name in names} | added
    return packed.select(*(column.alias(name) for name, column in columns.items()))


def repartition_for_parallelism(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Deal out small rows that each stand for much work, which Spark would pack into few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary file in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_arrow_udf(
    kernel: Callable[..., pa.Array], returns: str, slice_size: int = 1 << 19, **settings
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays and `settings` into a function of columns.

    The kernel sees a batch in slices with about `slice_size` bytes or elements in the first column,
    so its memory depends on the longest value and not on the size of the batch.
    """

    def in_slices(*columns: pa.Array) -> pa.Array:
        measure = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(measure(columns[0]).fill_null(0).to_numpy())
        parts = bounded_slices(offsets, slice_size)
        return pa.concat_arrays(
            [kernel(*(c[part] for c in columns), **settings) for part in parts]
        )

    _prepare_workers(SparkSession.active())
    in_slices.__name__ = kernel.__name__
    return arrow_udf(in_slices, returns)


def map_batches(
    rows: DataFrame, kernel: Callable, returns: str, **settings
) -> DataFrame:
    """Map each partition's Arrow batches by a function of the batches and `settings`."""
    _prepare_workers(rows.sparkSession)
    bound = functools.partial(kernel, **settings)
    bound.__name__ = kernel.__name__
    return rows.mapInArrow(bound, returns)


def _prepare_workers(spark: SparkSession) -> None:
    # By default a batch is up to 10,000 texts, of which the JVM and the worker both hold copies.
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    _ship_package(spark.sparkContext)


@functools.cache
def _ship_package(context: SparkContext) -> None:
    """Let the Python workers import this library even where it is not installed."""
    package = __name__.partition(".")[0]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'code')}/{package}-{uuid.uuid4().hex}.zip"
    context.addPyFile(write_new_file(spark, path, content.getvalue()))


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing, within a task."""
    file_system, folder = arrow_fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    path = posixpath.join(folder, name)
    with file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for reading at any offset, within a task."""
    file_system, folder = arrow_fs.FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(posixpath.join(folder, name))
