"""Spark session configuration and materialization helpers that tolerate executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklag.sources.paths import application_folder, escape_glob, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

TUNING_DEFAULTS = {
    # Delay rows compress to about two bytes each, so default split sizes create oversized tasks.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Compression also makes Spark underestimate table sizes. Broadcast only tiny tables up front
    # and let AQE decide the rest from runtime shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # A batch of the default 4096 rows can be gigabytes when each row is a whole page.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Hub stations are on most routes and skew joins; splitting them is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Documents are filtered by joining to lists of names. When a list is too large to broadcast,
    # a fixed-size Bloom filter still drops non-matching documents before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
}
# Sorting this many narrow rows takes about 150 MB of memory.
ROWS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. Omit `master` when using spark-submit."""
    builder = (
        SparkSession.builder.appName("tracklag")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())


def local_session(cores: int, driver_memory: str = "4g") -> SparkSession:
    """Get or create a local-mode SparkSession tuned for small datasets."""
    jvm_options = (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.buffer.pageSize": "4m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session(f"local[{cores}]", settings)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply `TUNING_DEFAULTS` to unset config keys. These settings do not affect query results."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for rows that are small but expensive to process.

    Uses the larger of the core count and the configured shuffle partitions. With dynamic
    allocation, few cores are available at first and more are added only while tasks are pending.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def get_sort_task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the task count needed to sort `n_rows` narrow rows without spilling.

    Large tables use at least `spark.sql.shuffle.partitions` to avoid a reshuffle in later joins.
    """
    min_tasks = math.ceil(n_rows / rows_per_task)
    if min_tasks <= get_task_count(spark):
        return get_task_count(spark)
    return max(min_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tracklag-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tracklag/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back for reuse.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    The files are deleted when the application ends.
    """
    spark = df.sparkSession
    return _write_and_reread(
        df, application_folder(spark, f"{get_shared_folder(spark)}/tracklag")
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of `materialize` whose files are deleted when the context exits.

    Results needed afterwards must be written or passed to `materialize` inside the context.
    """
    with temporary_folder(spark, f"{get_shared_folder(spark)}/tracklag") as folder:
        yield lambda df: _write_and_reread(df, folder)


def _write_and_reread(df: DataFrame, parent_folder: str) -> DataFrame:
    spark = df.sparkSession
    folder = f"{parent_folder}/{uuid.uuid4().hex}"
    # Upstream shuffle files are no longer needed once the write completes.
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def preserve_file_partitions(
    materialized_df: DataFrame,
) -> AbstractContextManager[None]:
    """Return a context in which a materialized table is read with about one partition per file.

    Otherwise Spark packs highly compressed files into partitions too large to sort in memory.
    """
    spark = materialized_df.sparkSession
    n_tasks = max(
        len(materialized_df.inputFiles()), spark.sparkContext.defaultParallelism
    )
    return default_settings(spark, {"spark.sql.files.minPartitionNum": str(n_tasks)})


def build_split_reader(spark: SparkSession, n_tasks: int) -> DataFrameReader:
    """Build a reader targeting about `n_tasks` partitions, or the session default if higher.

    File splits are computed at execution time from the config of the session that opened them.
    The reader and its DataFrames therefore use a cloned session, leaving other reads unaffected.
    """
    min_partitions_key = "spark.sql.files.minPartitionNum"
    open_cost_key = "spark.sql.files.openCostInBytes"
    default_partitions = int(
        spark.conf.get(min_partitions_key, None)
        or spark.sparkContext.defaultParallelism
    )
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(min_partitions_key, str(max(n_tasks, default_partitions)))
    cloned_session.conf().set(
        open_cost_key, spark.conf.get(open_cost_key, TUNING_DEFAULTS[open_cost_key])
    )
    reader = spark.read
    reader._jreader = cloned_session.read()
    return reader


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results. A failure cancels no others."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with a reliable checkpoint, for iterative algorithms."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
