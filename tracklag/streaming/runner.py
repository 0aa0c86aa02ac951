"""Helpers for running streaming queries with the `availableNow` trigger.

Each job processes the available data, checkpoints to its workspace and stops, so it can run on any
schedule. Watermarks are not used because data that arrives months late must still be processed.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from tracklag.session import default_settings, temporary_steps
from tracklag.workspace import Workspace

# State is unbounded, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_micro_batches(
    stream: DataFrame,
    work: Workspace,
    job: str,
    process_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call `process_batch` with each new micro-batch of a stateless stream and its write label.

    After a failure, Spark replays the last batch with the same label, and tables skip labels
    they have already committed. Together these provide exactly-once semantics.
    """
    _run_query(stream, work, job, process_batch, "append")


def run_stateful_micro_batches(
    stream: DataFrame,
    work: Workspace,
    job: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str,
) -> None:
    """Like `run_micro_batches`, but for a stream that aggregates, deduplicates or joins.

    Spark commits a batch's state only when all its rows are consumed. Each batch is therefore
    materialized first, so `process_batch` can safely read it repeatedly or not at all.
    """

    def materialize_and_process(batch_df: DataFrame, label: str) -> None:
        with temporary_steps(work.spark) as materialize:
            process_batch(materialize(batch_df), label)

    with default_settings(work.spark, STATE_STORE_CONF):
        _run_query(stream, work, job, materialize_and_process, output_mode)


def _run_query(
    stream: DataFrame,
    work: Workspace,
    job: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str,
) -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{job}_{batch_id}")
        )
        .option("checkpointLocation", work.path(f"progress/{job}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on `keys` (default: all columns), keeping only those columns in state.

    Streaming deduplication has no map-side aggregation, so all duplicates of a row would be
    shuffled to one task. To limit skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        keys or None
    )
