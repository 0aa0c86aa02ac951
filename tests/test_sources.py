"""Tests for stored tables, whole-file I/O and a dataset's materialized views."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.awkward import write_tables
from tests.comparison import assert_same_rows
from tracklag.dataset import Dataset
from tracklag.session import (
    materialize,
    get_shared_folder,
    create_small_dataframe,
    temporary_steps,
)
from tracklag.sources.tables import CsvExport, KeyedTable, Table

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_dataframe(
        spark, list(values.items()), KEY_VALUE_SCHEMA
    )


def test_table_supports_replace_and_append(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "odd [name]"), KEY_VALUE_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.append(pairs(a=1))
    snapshot = table.read()
    table.replace(pairs(b=2))
    table.append(pairs(c=3))
    assert_same_rows(table.read(), [("b", 2), ("c", 3)])
    assert_same_rows(snapshot, [("a", 1)])


def test_labelled_writes_are_idempotent(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for _ in range(2):
        table.replace(pairs(a=1), "first")
    for _ in range(2):
        table.append(pairs(b=2), "batch-1")
    assert [write.label for write in table.writes()] == ["first", "batch-1"]


def test_new_version_is_written_only_when_rows_change(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for df in (pairs(a=1, b=2), pairs(b=2, a=1), pairs(), pairs(), pairs(a=1, b=2)):
        table.replace_if_changed(df)
    assert len(table.writes()) == 3
    assert table.read().count() == 2


def test_failed_write_leaves_the_table_readable(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(pairs(a=1))
    value = when(col("id") < 9, 1).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(10).select(lit("b").alias("key"), value.alias("value"))
        )
    assert_same_rows(table.read(), [("a", 1)])


@pytest.mark.parametrize("fold_after", [2, 20])
def test_keyed_table_updates_deletes_and_compacts(spark, tmp_path, pairs, fold_after):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_after=fold_after
    )
    table.upsert(pairs(a=9, b=2, c=3), "one")
    table.upsert(pairs(a=1, b=0, c=None), "two", delete_if=col("value") == 0)
    table.upsert(pairs(d=4), "three")
    table.upsert(pairs(a=9, b=2, c=3), "one")
    assert_same_rows(table.read(), [("a", 1), ("c", None), ("d", 4)])
    assert_same_rows(table.read(matching=pairs(a=0, b=0).select("key")), [("a", 1)])
    assert len(table.live_writes()) == (1 if fold_after == 2 else 3)


def test_appends_are_compacted_in_tiers_and_visible_to_other_readers(
    spark, tmp_path, pairs
):
    table, reader = (
        Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, fold_after=2) for _ in range(2)
    )
    for n in range(13):
        table.append(pairs(a=n), f"batch-{n}")
        assert reader.writes() == table.writes()
    table.append(pairs(a=0), "batch-0")
    assert [write.mode for write in table.live_writes()] == ["fold2", "fold1", "append"]
    assert_same_rows(reader.read(), [("a", n) for n in range(13)])


def test_version_column_takes_precedence_over_write_order(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], version=["value"]
    )
    table.upsert(pairs(a=5, b=1))
    table.upsert(pairs(a=4, b=2))
    assert_same_rows(table.read(), [("a", 5), ("b", 2)])


def test_csv_export_round_trips_field_values(spark, tmp_path):
    rows = [("007", ' say "hi", then\nstop ')]
    export = CsvExport(spark, str(tmp_path))
    export.replace(create_small_dataframe(spark, rows, "Train string, Note string"))
    assert_same_rows(export.read(), rows)


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert Path(get_shared_folder(spark)).name in file


def test_temporary_steps_are_cleaned_up_and_leave_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with temporary_steps(spark) as save:
        step = save(spark.range(3))
        materialized, (file, *_) = materialize(step), step.inputFiles()
    assert not Path(file.removeprefix("file://")).exists()
    assert materialized.count() == 3 and spark.conf.getAll == original_conf


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialized_views_are_used_until_history_changes(spark, tmp_path):
    def make_history(*delays):
        stop = ("1", date(2024, 1, 1), 0, "A")
        return [
            (*stop, delay, pos, datetime(2024, 2, 1))
            for pos, delay in enumerate(delays)
        ]

    data = Dataset(spark, write_tables(tmp_path, delay_history=make_history(1.0, 2.0)))
    original_dtypes = data.delays().dtypes, data.weather("humidity").dtypes
    data.refresh()
    assert (data.delays().dtypes, data.weather("humidity").dtypes) == original_dtypes
    assert all("/current/" in file for file in data.runs().inputFiles())
    assert all("/month=2024-01-01/" in file for file in data.delays().inputFiles())
    assert data.runs().first().final_delay == 2.0

    write_tables(tmp_path, delay_history=make_history(1.0, 2.0, 3.0))
    assert data.runs().first().final_delay == 3.0
