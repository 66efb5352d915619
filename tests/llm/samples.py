"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.sources.tables import create_small_dataframe

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc variant key size bytes runs edges cut place stop words entry host template group copy both file "
    "directory passages own found original root first shard block hashes no _extra_key _slice a.b"
).split()


def prose(seed: object, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéü", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï CÖDE \x00 😀 a b c\x1cd \x85 e",
    "x" * 30_000,
    prose("long", 70_000),
    "again " * 2_000,
    "line one\r\nline one\r\n\n\nline one\n",
]


def create_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_same_multiset(actual, expected) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    assert (
        not actual - expected and not expected - actual
    ), f"{actual - expected!r:.500} for {expected - actual!r:.500}"
