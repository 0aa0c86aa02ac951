"""Check every query with an exact result against its SQL statement or reference implementation."""

import re
from pathlib import Path

import pytest

from tests.by_hand import ReferenceQueries
from tests.comparison import assert_matches_sql, assert_same_rows
from tracklag.cli import available_queries
from tracklag.queries.statements import SQL_FOLDER, load_statement

QUERIES = available_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]
QUERIES_WITH_REFERENCE = [name for name in QUERIES if hasattr(ReferenceQueries, name)]
QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"- \*\*\[?(\w+).*\n  Columns: `(.*)`", QUERY_DOCS)
)


def run(spark, folder, name):
    result = QUERIES[name](spark, folder)
    assert ", ".join(result.columns) == DOCUMENTED_COLUMNS[name]
    return result


def test_every_query_is_documented():
    assert DOCUMENTED_COLUMNS.keys() == QUERIES.keys()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(spark, folder, name):
    assert_matches_sql(run(spark, folder, name), load_statement(name), folder)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_implementation(spark, folder, name):
    assert_same_rows(
        run(spark, folder, name), getattr(ReferenceQueries(folder), name)()
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("full_run", 0),
        ("publish_stage", 3),
        ("publish_summaries", 0),
        ("upsert_page_delays", 0),
        ("export_wide_csv", 0),
        ("history_coverage", 0),
        ("weather_lag_correlations", 64),
        ("delay_outliers", 0),
        ("network_components", 0),
        ("least_delay_paths", 0),
        ("station_importance", 0),
        ("rain_effect_interval", 0),
        ("weather_delay_regression", 6),
        ("late_run_classifier", 0),
        ("arrival_delay_prediction", 0),
        ("station_delay_forecast", 0),
        ("weather_regimes", 0),
        ("delay_cause_attribution", 0),
    ],
)
def test_eager_queries_handle_empty_input(spark, empty, name, n_rows):
    assert run(spark, empty, name).count() == n_rows
