"""File system utilities backed by the Spark session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using the default file system if `path` has no scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI that tasks can open with Arrow file systems."""
    return re.sub(r"^s3[an]:", "s3:", qualified_uri(spark, path))


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its URI. Fail if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return qualified_uri(spark, path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _create_unique_folder(spark: SparkSession, parent: str):
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return folder, file_system, hadoop_path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it when the context exits."""
    folder, file_system, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted on application exit."""
    folder, file_system, hadoop_path = _create_unique_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into driver memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def replace_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Replace a file atomically, so readers see either the old or the new content."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    write_new_file(spark, temp_path, content)
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, temp_path
    ), _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(source, target, options)


def glob_relative_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to `parent`."""
    file_system, glob = _resolve_hadoop_path(spark, f"{escape_glob(parent)}/{pattern}")
    matches = [
        match.getPath().toString() for match in file_system.globStatus(glob) or []
    ]
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches
    )
