"""Test the operators under data skew, where one key accounts for at least a third of the rows."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparison import plan_of
from tests.llm.corpora import make_text
from tracklag.llm import mixing, queries, repeats, warc


@pytest.fixture
def cluster(spark):
    """Return a session with auto-broadcast and AQE coalescing disabled to mimic large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for setting in (
        "autoBroadcastJoinThreshold",
        "adaptive.autoBroadcastJoinThreshold",
    ):
        session.conf.set(f"spark.sql.{setting}", "-1")
    return session


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def largest_group_share(df: DataFrame, group_key) -> float:
    sizes = [row["count"] for row in df.groupBy(group_key).count().collect()]
    return max(sizes) / sum(sizes)


def test_skewed_source_is_spread_across_partitions(cluster):
    docs_df = cluster.range(6000).selectExpr(
        "id doc_id", "'a b' text", "string(id % 9 > 0) source"
    )
    mixed_df = mixing.mix_sources(
        docs_df, mixing.assign_cyclic_weights(docs_df, [1, 9])
    )
    assert largest_group_share(mixed_df, spark_partition_id()) < 0.25


def test_skewed_payload_is_spread_across_archive_files(cluster, tmp_path):
    pages_df = cluster.range(3000).selectExpr(
        "id page_id", "'u' url", "'Not found' html"
    )
    warc.write_archives(pages_df, str(tmp_path))
    index_df = warc.read_index(cluster, str(tmp_path))
    # With 16 salts and 12 partitions, some salts hash to the same partition.
    assert largest_group_share(index_df, "file") < 5 / 16
    assert (
        warc.read_records(index_df, str(tmp_path)).filter("refers_to = 2999").count()
        == 2999
    )


def test_duplicates_are_indexed_only_once(cluster, monkeypatch):
    text = make_text(300, 1)
    indexed_bytes = []
    original_search = repeats._search_shards

    def record_bytes_and_search(segments_df: DataFrame, *args) -> DataFrame:
        indexed_bytes.append(segments_df.agg(F.sum("length")).first()[0])
        return original_search(segments_df, *args)

    monkeypatch.setattr(repeats, "_search_shards", record_bytes_and_search)
    docs_df = cluster.range(3000).select(
        col("id").alias("doc_id"), lit(text).alias("text")
    )
    assert repeats.remove_repeats(docs_df).isEmpty()
    assert sum(indexed_bytes) < 5 * len(text)


@pytest.mark.parametrize("name", ["near_duplicates", "exact_neighbours"])
def test_pairs_are_found_without_cross_joins_or_broadcasts(
    cluster, sample, written_plans, name
):
    plans = plan_of(getattr(queries, name)(cluster, sample)) + "".join(written_plans)
    assert "Cartesian" not in plans and "Broadcast" not in plans
