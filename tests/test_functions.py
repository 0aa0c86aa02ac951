"""Example- and property-based tests for column expressions. All malformed input is synthetic."""

from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col

from tests import by_hand
from tracklag.functions import cells, csv_text, geo, names, scripts
from tracklag.functions.json_text import parse_json_document
from tracklag.session import create_small_dataframe

large_batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def text_batches(*tokens):
    """Return a strategy that generates batches of strings to amortize Spark's per-job overhead."""

    def generate_batch(rng):
        return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(500)]

    return st.randoms(use_true_random=True).map(generate_batch)


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            cells.decimal_number,
            {
                "5": 5.0,
                "-.5": -0.5,
                "+1e2": 100.0,
                "1e100": 1e100,
                "1E-0005": 1e-5,
                None: None,
            }
            | dict.fromkeys(
                ["", " 5", "5\n", "5d", "NaN", "Infinity", "0x1p3", "1e999", "٥"]
            ),
        ),
        (
            cells.whole_number,
            {
                "5.0": 5,
                "-7": -7,
                "9007199254740993": 2**53 + 1,
                "5.5": None,
                "1e30": None,
            }
            | {
                "50e-001": 5,
                "0e999": 0,
                "-0.0": 0,
                "1e-999999999": None,
                "1e999999999": None,
            },
        ),
        (
            cells.iso_date,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-2-9", "2024-02-09T", "0000-01-01", ""]
            ),
        ),
        (
            names.page_train_no,
            {"A_B_007.html": "007", "solo.html": "solo", "a_.html": ""},
        ),
        (
            lambda text: parse_json_document(text, "struct<a: int, b: int>")["a"],
            {'{"a": 1}': 1, '{"b": "x", "a": 2} ': 2}
            | dict.fromkeys(
                ['{"a": 1', '{"a": 1} x', '{"a": 1}, {}', "{'a': 1}", '[{"a": 1}]']
            )
            | dict.fromkeys(
                ['{"a": 1}, "x": {}', '{"a": 1}}}', '{"a": 1}}, "members": {"": {}']
            ),
        ),
    ],
)
def test_text_is_parsed_strictly(spark, expression, cases):
    assert evaluate_expression(spark, expression, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("position", "renamed"),
    [(-1, ["a", "x"]), (-2, ["x", "b"]), (1, ["a", "x"]), (2, None), (-3, None)],
)
def test_rename_by_position(spark, position, renamed):
    rename = partial(cells.rename_at, position=position, name="x")
    assert evaluate_expression(spark, rename, [["a", "b"]], "array<string>") == [
        renamed
    ]


def test_snap_to_grid_rounds_ties_toward_positive_infinity(spark):
    snapped = evaluate_expression(
        spark, geo.snap_to_grid, [26.125, 26.124, -0.125, -0.126], "double"
    )
    assert snapped == [26.25, 26.0, 0.0, -0.25]


@large_batch_settings
@given(text_batches("a", " ", ",", '"', '""', "é"))
def test_split_line_matches_csv_module(spark, lines):
    lines = [line for line in lines if line]
    expected = [by_hand.read_csv(line)[1] for line in lines]
    assert evaluate_expression(spark, csv_text.split_line, lines) == expected


@large_batch_settings
@given(text_batches("a", " ", ",", '"', "|", "\r"))
def test_csv_join_and_split_round_trip(spark, texts):
    rows = [text.split("|") for text in texts]
    actual = evaluate_expression(
        spark,
        lambda row: csv_text.split_line(csv_text.join_line(row)),
        rows,
        "array<string>",
    )
    assert actual == rows


@large_batch_settings
@given(
    text_batches(
        "<script>",
        "<SCRIPT a=",
        "<script",
        "</script>",
        "</Script >",
        "<!--",
        "-->",
        *"\"'>x <",
    )
)
def test_script_extraction_matches_reference_scanner(spark, pages):
    assert evaluate_expression(spark, scripts.script_bodies, pages) == [
        by_hand.scripts(p) for p in pages
    ]


@large_batch_settings
@given(
    text_batches(
        "1", ",", "],[", "'a',", '"b",', "'", '"', "new Date(2024,0,1),", "null,", "]"
    )
)
def test_literal_validity_matches_json_module(spark, fragments):
    literals = [f"[[{fragment}1]]" for fragment in fragments]
    valid = evaluate_expression(
        spark, lambda text: scripts.parse_literal_rows(text, True).isNotNull(), literals
    )
    assert valid == [by_hand.decode(literal, True) is not None for literal in literals]


def test_large_scripts_and_literals_do_not_overflow_the_stack(spark):
    literal = (
        "[" + "['x',null,new Date(2024,0,1)]," * 50_000 + "['" + "\\n" * 200_000 + "']]"
    )
    html = f"<!--{'-' * 500_000}--><script>{'a<b;' * 500_000}rows={literal};</script>"

    def count_rows(page):
        text = scripts.extract_array_literal(
            scripts.script_bodies(page)[0], "rows", multiline=False
        )
        return array_size(scripts.parse_literal_rows(text, date_calls=True))

    assert evaluate_expression(spark, count_rows, [html]) == [50_001]
