"""The load splits CSV text into fields only when needed. Malformed inputs are synthetic."""

import random
from datetime import date
from tests.by_hand import read_csv
from tests.comparison import assert_same_rows, plan_of
from tracklag.operators import csv_tree
from tracklag.schemas import FILES_SCHEMA
from tracklag.session import create_small_dataframe

SERIES_PATH = "parsed_csv/1/time_series.csv"


def test_files_are_validated_without_splitting_their_rows(spark):
    rng = random.Random(3)
    tokens = ["a", "é", ",", ",", '"', '""', "\n", "\r\n"]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(16))) for _ in range(2000)]
    bodies += ["," * 20_000 + "\n" + "," * width for width in (20_000, 20_001)]
    files = [(f"{n}/primary.csv", body) for n, body in enumerate(bodies)]
    statuses = csv_tree.parse_csv_tables(
        create_small_dataframe(spark, files, FILES_SCHEMA)
    ).select("file_path", "status")
    assert_same_rows(statuses, [(path, read_csv(body)[0]) for path, body in files])
    assert "transform(array_remove" not in plan_of(statuses)


def test_dates_are_parsed_from_quoted_and_short_rows(spark):
    body = 'A,Date,Train\n1\n"x,y","2024-01-03",7\r\n,2024-02-30,8\n\n2,2024-01-01\n'
    files = [(SERIES_PATH, body), ("parsed_csv/2/time_series.csv", "Train\n2024-01-01")]
    tables = csv_tree.parse_csv_tables(
        create_small_dataframe(spark, files, FILES_SCHEMA)
    )
    jan_1, jan_3 = date(2024, 1, 1), date(2024, 1, 3)
    assert_same_rows(
        csv_tree.get_series_date_ranges(tables), [("7", jan_3, jan_1, jan_1, jan_3)]
    )
    rejects = csv_tree.get_publishing_rejects(tables).select("train_no", "row_pos")
    assert_same_rows(rejects, [("1", 0), ("1", 2), ("2", 0)])
