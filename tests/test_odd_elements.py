"""A malformed element must not cause its siblings to be dropped. Malformed inputs are synthetic."""

import json
from datetime import date
from pathlib import Path

from tests.awkward import (
    BASE_TIMESTAMP,
    make_page_html,
    make_weather_response,
    write_tables,
)
from tests.comparison import assert_same_rows
from tracklag.queries import catalog, enrichment, load, pages


def test_non_numeric_weather_reading_becomes_null(spark, tmp_path, work):
    days = ["2025-01-01", "2025-01-02"]
    rain_sums = [[1, "n/a"], [1, 2, "x"], [[1], "2.5"], [None, 2], [1], "none"]
    responses = [
        (n, "1", BASE_TIMESTAMP, 200, make_weather_response(days, rain_sum=r))
        for n, r in enumerate(rain_sums)
    ]
    folder = write_tables(tmp_path, weather_responses=responses)

    result = enrichment.flatten_weather(spark, folder)
    expected = {0: [1.0, None], 1: [1.0, 2.0], 2: [None, 2.5], 3: [None, 2.0]}
    assert_same_rows(
        result.select("response_id", "day_pos", "rain_sum", "humidity"),
        [
            (n, pos, rain, 1.5)
            for n, readings in expected.items()
            for pos, rain in enumerate(readings)
        ],
    )
    rejects = enrichment.weather_rejects(spark, folder, work.folder)
    assert_same_rows(
        rejects.select("response_id", "reason"), [(4, "ragged"), (5, "ragged")]
    )
    assert_same_rows(
        work.rejects().filter("reason = 'bad_value'").select("source", "kind"),
        [("0", "rain_sum"), ("2", "rain_sum")],
    )


def test_malformed_catalog_entries_do_not_drop_valid_trains(spark, tmp_path, work):
    first, second, third = (
        {"train_no": number, "name": "Mail"} for number in ("01", 2, "03")
    )
    categories = {
        "long": [first, "todo", second],
        "note": "hi",
        "short": [[first], third],
    }
    body = json.dumps({"total_trains": 3, "categories": categories})
    folder = write_tables(tmp_path, catalog_files=[(7, body)])

    result = catalog.flatten_catalog(spark, folder, work.folder)
    assert_same_rows(
        result.select("entry_pos", "category", "train_no"),
        zip(range(5), ["long"] * 3 + ["short"] * 2, ["01", None, "2", None, "03"]),
    )
    assert_same_rows(
        catalog.catalog_audit(spark, folder), [(7, True, 3, 5, 2, 0, False)]
    )
    assert_same_rows(
        work.rejects().select("kind", "row_pos", "reason"),
        [
            ("note", None, "bad_category"),
            ("long", 1, "bad_entry"),
            ("short", 3, "bad_entry"),
        ],
    )


def test_station_file_yields_one_row_per_feature(spark, tmp_path, work):
    valid = {"properties": {"code": "A", "lat": 26.5, "long": 91}}
    invalid_lat = {"properties": {"lat": "north", "code": "B", "long": 92}}
    body = json.dumps(
        {"features": [valid, 7, invalid_lat, {"properties": []}, [valid]]}
    )
    folder = write_tables(tmp_path, station_files=[(1, body), (2, body[:-1])])

    nulls = None, None, None
    assert_same_rows(
        enrichment.scan_stations(spark, folder).select(
            "feature_pos", "code", "lat", "lon"
        ),
        [
            (0, "A", 26.5, 91.0),
            (1, *nulls),
            (2, "B", None, 92.0),
            (3, *nulls),
            (4, *nulls),
        ],
    )
    enrichment.weather_requests(spark, folder, work.folder)
    assert_same_rows(
        work.rejects().select("source", "row_pos", "reason"),
        [("1", 1, "bad_feature"), ("1", 4, "bad_feature"), ("2", None, "no_features")],
    )


def test_literal_with_trailing_members_is_rejected(spark, tmp_path):
    html = make_page_html(summary="[['Stations','Avg'],['X',1]]],'x':[[1]")
    folder = write_tables(tmp_path, history_pages=[("A_1.html", html, BASE_TIMESTAMP)])
    assert pages.summary_table(spark, folder).isEmpty()
    assert pages.page_rejects(spark, folder).first().reason == "bad_json"


def test_only_date_constructors_parse_as_dates_and_markers_do_not_leak(
    spark, tmp_path, work
):
    series = """[[{},{'label':'A'},{'label':'B'}],['@date,2025,0,1',1],['new Date(2025,0,1)',2],
        ['\\u00012025,0,1\\u0001',3],[new Date(2025,0,2),new Date(2025,0,3),new Date(2025,1,30)]]"""
    folder = write_tables(
        tmp_path,
        history_pages=[("A_1.html", make_page_html(series=series), BASE_TIMESTAMP)],
    )
    result = pages.page_delays(spark, folder).select("row_pos", "run_date", "delay_min")
    assert_same_rows(result, [(3, date(2025, 1, 2), None)] * 2)

    load.pages_to_raw_csv(spark, folder, work.folder)
    csv_text = Path(work.path("raw_csv/1/time_series.csv")).read_text()
    assert csv_text == 'Train,Date,A,B\n1,2025-01-02,2025-01-03,"new Date(2025,1,30)"\n'
