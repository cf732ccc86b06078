"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mirrorlog.session import create_small_df

# Column names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = [
    "document",
    "found",
    "record",
    "key",
    "range",
    "block",
    "count",
    "start",
    "fingerprint",
    "copy",
    "a.b",
    "x y",
]


def prose(seed: int, words: int) -> str:
    """Generate one line of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "és",
        "ü",
        "tion",
        "ble",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def make_labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_columns_preserved(result: DataFrame) -> None:
    assert result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]


# Nulls, blank and very long texts, a duplicate row, a duplicate id and the int64 boundary ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, prose(903, 30)),
    (904, prose(904, 30)),
    (904, prose(904, 30)),
    (904, prose(905, 30)),
    (-(2**63), "one"),
    (2**63 - 1, "İstanbul ẞ 麺 茶 😀 \x00 \x1c é \x85"),
    (906, "\n".join(prose(seed, 40) for seed in range(10_000, 15_000))),
    (907, "x" * 100_000),
]
