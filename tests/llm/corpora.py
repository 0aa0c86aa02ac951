"""Small test corpora. All text in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklag.session import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key_high name draw rest set document node size count col a.b".split()
)


def make_words(n_words: int, seed: int) -> list[str]:
    """Generate random words. Sequences of more than two are effectively unique to the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(make_words(n_words, seed))


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text[, source]) rows, plus conflicting columns."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(3)
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def make_edge_case_rows() -> list[tuple]:
    """Return nulls, blanks, duplicate rows and IDs, unusual characters and very long texts."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\r\n "),
        (None, make_text(60, 1003)),
        (None, make_text(60, 1004)),
        (None, None),
        *[(1005, make_text(70, 1005))] * 2,
        (1006, make_text(50, 1006)),
        (1006, make_text(50, 1007)),
        (-(2**63), "x"),
        (
            1008,
            "😀 naïve\x00 漢字かな    <s> <unk> <0x41> a  <|endoftext|> it's 1234\U0010ffff",
        ),
        (1009, make_text(30_000, 1009)),
        (1010, "ab" * 3000 + " " * 777 + "=" * 1001),
    ]
