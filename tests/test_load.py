"""Tests for the load's output files and resume behaviour."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from tests.awkward import BASE_TIMESTAMP, make_page_html, write_tables
from tests.by_hand import ReferenceQueries
from tests.comparison import assert_same_rows, to_tuples, get_sql_rows
from tracklag.queries import history, load
from tracklag.sources.tables import Table


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_rejects_include_every_failed_download_and_invalid_file(spark, sample):
    rejects = load.load_rejects(spark, sample)
    failed = [
        row
        for row in get_sql_rows("fetch_stage", sample)
        if row[2] in ("redirect", "failed")
    ]
    assert_same_rows(
        rejects.filter("stage = 'fetch'").select("train_no", "reason", "source"),
        [
            (train_no, status, str(response_id))
            for train_no, _, status, response_id, _ in failed
        ],
    )
    reference = ReferenceQueries(sample)
    list(reference.full_run())
    invalid = [row[:2] for row in reference.parse_stage() if row[2] == "invalid"]
    assert failed or invalid
    assert_same_rows(
        rejects.filter("stage = 'parse'").select("train_no", "kind"), invalid
    )


def test_train_no_too_long_for_directory_name_is_quarantined(spark, tmp_path, work):
    long_train_no = "9" * 300
    folder = write_tables(
        tmp_path / "input",
        history_pages=[
            (f"A_{train_no}.html", make_page_html(), BASE_TIMESTAMP)
            for train_no in ("1", long_train_no)
        ],
        delay_history=[
            (train, BASE_TIMESTAMP.date(), 0, "A", 1.0, 0, BASE_TIMESTAMP)
            for train in ("1", long_train_no)
        ],
    )
    load.pages_to_raw_csv(spark, folder, work.folder)
    history.export_wide_csv(spark, folder, work.folder)
    assert len(list(Path(work.folder).glob("**/1/*.csv"))) == 3
    assert_same_rows(
        work.rejects().select("train_no", "reason"), [(long_train_no, "bad_name")] * 3
    )


def test_raw_csv_files_match_source_pages(spark, awkward, work):
    load.pages_to_raw_csv(spark, awkward, work.folder)
    assert Path(work.path("raw_csv/1234/time_series.csv")).read_text() == (
        "Train,Date,AAA,BBB\n1234,2024-05-31,0,20\n1234,2024-06-01,35,\n1234,2024-12-31,-5,40\n"
    )
    reference = ReferenceQueries(awkward)
    reference.pages_to_raw_csv()
    summary_path = "raw_csv/70008/primary.csv"
    assert Path(work.path(summary_path)).read_text() == reference.files[summary_path]
    assert not Path(work.path("raw_csv/20002")).exists()


def test_wide_export_writes_each_trains_lines_in_order(spark, awkward, work):
    lines = sorted(to_tuples(history.export_wide_csv(spark, awkward, work.folder)))
    files = list(Path(work.path("exports/series/1")).glob("*/time_series.csv"))
    assert len(files) == len({line[0] for line in lines})
    for file in files:
        written_lines = file.read_text().splitlines()
        train_no = next(csv.reader(written_lines[1:]))[0]
        assert written_lines == [line for train, _, line in lines if train == train_no]


def test_append_missing_weather_is_idempotent(spark, awkward, work):
    first_result = history.append_missing_weather(spark, awkward, work.folder)
    mtimes_before = get_file_mtimes(work.folder)
    second_result = history.append_missing_weather(spark, awkward, work.folder)
    assert get_file_mtimes(work.folder) == mtimes_before
    assert second_result.filter("appended").isEmpty()
    assert_same_rows(second_result.drop("appended"), first_result.drop("appended"))
