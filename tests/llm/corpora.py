"""Synthetic text generators and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

CLASHING_COLUMNS = (
    "text_hash",
    "data",
    "start",
    "spans",
    "cut",
    "rank",
    "digest",
    "fingerprint",
    "component_id",
    "toxic",
    "score",
    "n_words",
    "address",
    "depth",
)

SYLLABLES = ("ka", "lo", "mi", "né", "su", "tra", "ön", "vek", "zu", "ish")


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def build_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null and empty texts, a null ID, a duplicate, and two texts with one ID."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n"),
        (None, generate_text(901, 60)),
        (first_id + 3, generate_text(901, 60)),
        (first_id + 3, generate_text(901, 60)),
        (first_id + 4, generate_text(902, 60)),
        (first_id + 4, generate_text(903, 60)),
        (-(1 << 62), "\0 nul, 😀 and 中文"),
    ]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)
