"""Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old data before the new data is committed, and a failed
append can leave partial output. Each write therefore goes to a new numbered folder and is committed
by Spark's `_SUCCESS` marker. Nothing is renamed or deleted, which suits object stores and gives
each DataFrame a snapshot of the table as of its read. Concurrent writers are not supported.
"""

import itertools
import posixpath
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tracklag.operators.ordering import last_per_key
from tracklag.session import create_small_dataframe
from tracklag.sources.paths import escape_glob, glob_relative_paths

# Preserve whitespace and escape quotes by doubling them, as other CSV tools expect.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def fingerprint(row_hash: Column) -> Column:
    """Aggregate row hashes into a short, order-independent checksum string."""
    return concat_ws("x", count(row_hash), F.sum(row_hash.cast("decimal(28,0)")))


class CommittedWrite(NamedTuple):
    """A committed write, stored in a folder named `<number>-<mode>-<label>-<attempt>`.

    The mode is `append`, `replace` or `fold<level>`. A fold is a compaction: it supersedes all
    earlier writes starting from the write number in its label.
    """

    number: int
    mode: str
    label: str
    path: str


class Table:
    """A table that supports atomic overwrites and appends.

    A `label` is an idempotency key for a unit of work, such as a micro-batch, so that retries do
    not write duplicates. More than `fold_after` consecutive appends are compacted into one write,
    and likewise at each compaction level. This keeps both read and write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        fold_after: int = 15,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.fold_after = fold_after
        self._known: list[CommittedWrite] = []

    def writes(self) -> list[CommittedWrite]:
        """Return all committed writes, oldest first. Later calls refresh a cache incrementally."""
        while True:
            pattern = f"{self._known[-1].number + 1:08d}-*" if self._known else "*"
            markers = glob_relative_paths(
                self.spark, self.folder, f"{pattern}/_SUCCESS"
            )
            if not markers:
                return list(self._known)
            for name in map(posixpath.dirname, markers):
                number, mode, label = name.rpartition("-")[0].split("-", 2)
                self._known.append(
                    CommittedWrite(int(number), mode, label, f"{self.folder}/{name}")
                )

    def live_writes(self) -> list[CommittedWrite]:
        """Return the writes in the current snapshot. All other folders may be archived."""
        live = []
        for write in self.writes():
            if write.mode != "append":
                first_superseded = 0 if write.mode == "replace" else int(write.label)
                live = [
                    earlier for earlier in live if earlier.number < first_superseded
                ]
            live.append(write)
        return live

    def exists(self) -> bool:
        return bool(self.writes())

    def next_number(self) -> int:
        return max((write.number for write in self.writes()[-1:]), default=0) + 1

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table with a declared schema reads as empty."""
        return self.scan(self.live_writes())

    def scan(self, writes: list[CommittedWrite]) -> DataFrame:
        """Read the rows of the given writes."""
        if not writes and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(escape_glob(write.path) for write in writes))

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` unless an append with `label` already exists, then compact if needed."""
        if not label or all(
            (w.mode, w.label) != ("append", label) for w in self.writes()
        ):
            self._write(df, "append", label)
        mode = "append"
        for level in itertools.count(1):
            candidates = [write for write in self.live_writes() if write.mode == mode]
            if len(candidates) <= self.fold_after:
                return
            mode, first_number = f"fold{level}", candidates[0].number
            self._write(self._folded(candidates), mode, str(first_number))

    def replace(self, df: DataFrame, label: str = "") -> bool:
        """Overwrite the table unless its latest write has `label`. Return True if written."""
        is_new = not label or all(write.label != label for write in self.writes()[-1:])
        if is_new:
            self._write(df, "replace", label)
        return is_new

    def replace_if_changed(self, df: DataFrame) -> None:
        """Overwrite the table unless its fingerprint matches that of `df`."""

        def compute_fingerprint(input_df: DataFrame) -> DataFrame:
            return input_df.agg(fingerprint(xxhash64(to_json(struct("*")))))

        if (
            not self.exists()
            or len(
                set(
                    compute_fingerprint(df)
                    .union(compute_fingerprint(self.read()))
                    .collect()
                )
            )
            > 1
        ):
            self.replace(df)

    def _folded(self, writes: list[CommittedWrite]) -> DataFrame:
        return self.scan(writes)

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        number = self.next_number()
        self._save(
            df, f"{self.folder}/{number:08d}-{mode}-{label}-{uuid.uuid4().hex[:8]}"
        )

    def _save(self, df: DataFrame, path: str) -> None:
        _writer_with_success_marker(df).parquet(path)


class MonthlyTable(Table):
    """An overwrite-only table, partitioned by the month of `date` and sorted by `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        date: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, folder, schema)
        self.date, self.keys = date, list(keys)

    def scan(self, writes: list[CommittedWrite]) -> DataFrame:
        return super().scan(writes).drop("month")

    def _save(self, df: DataFrame, path: str) -> None:
        rebalanced = df.withColumn("month", trunc(self.date, "month")).hint(
            "rebalance", "month"
        )
        sorted_df = rebalanced.sortWithinPartitions("month", *self.keys)
        _writer_with_success_marker(sorted_df).partitionBy("month").parquet(path)


class CsvExport(Table):
    """A table stored as CSV files, each with a header, for consumers other than Spark.

    Also accepts `preformatted_lines`, for exports that are too wide for a Spark schema.
    """

    def files(self) -> list[str]:
        """Return the current data files, relative to the table's folder."""
        names = (
            escape_glob(posixpath.basename(write.path)) for write in self.live_writes()
        )
        return [
            f
            for name in names
            for f in glob_relative_paths(self.spark, self.folder, f"{name}/part-*")
        ]

    def scan(self, writes: list[CommittedWrite]) -> DataFrame:
        return read_csv(self.spark, [write.path for write in writes])

    def _save(self, df: DataFrame, path: str) -> None:
        header = df.schema[0].metadata.get("header")
        if header is None:
            _writer_with_success_marker(df).options(**_CSV_OPTIONS).csv(path)
            return
        # The low 33 bits of this ID are the row index within a partition. The first partition
        # writes a file even when empty, so give it just the header.
        is_first_row = monotonically_increasing_id() % 2**33 == 0
        lines = df.select(
            concat(when(is_first_row, f"{header}\n").otherwise(""), "line")
        )
        text = create_small_dataframe(self.spark, [(header,)], "line string").union(
            lines
        )
        _writer_with_success_marker(text).option("maxRecordsPerFile", 0).text(path)


def preformatted_lines(header: str, line: Column) -> Column:
    """Mark `line` as preformatted CSV, for use as the only column of a `CsvExport`."""
    return line.alias("line", metadata={"header": header})


def read_csv(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Read exported CSV files or folders, with all columns as strings."""
    reader = spark.read.options(**_CSV_OPTIONS | {"multiLine": "true"} | options)
    return reader.csv([escape_glob(path) for path in paths])


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upsert cost scales with the changed rows.

    Changes are appended, and reads select the latest row per key by `version`, then by write
    order. Compaction keeps only those rows. Files are sorted by `keys`, so a filter on the first
    key skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        fold_after: int = 15,
    ):
        super().__init__(
            spark, folder, f"{schema}, _deleted boolean, _write bigint", fold_after
        )
        self.keys = list(keys)
        self.version = list(version)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `matching`."""
        writes = self.live_writes()
        df = self.scan(writes)
        columns = df.drop("_deleted", "_write").columns
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(writes) > 1:
            df = self._latest(df)
        return df.filter(~col("_deleted")).select(columns)

    def upsert(
        self, df: DataFrame, label: str = "", delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, which must have unique keys. Rows matching `delete_if` become tombstones."""
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        write_number = lit(self.next_number()).cast("bigint")
        changes = df.withColumns({"_deleted": is_deleted, "_write": write_number})
        self.append(changes.sortWithinPartitions(self.keys), label)

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [*self.version, "_write"])

    def _folded(self, writes: list[CommittedWrite]) -> DataFrame:
        return self._latest(self.scan(writes)).sortWithinPartitions(self.keys)


def _writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
