"""Fixtures for tests that measure how much data a step shuffles."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def mid_scale(spark) -> SparkSession:
    """Return a session whose broadcast threshold fits a few ids but not thousands of rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    return session


@pytest.fixture
def shuffles_of(capsys):
    """Return a function that lists a plan's shuffle exchanges containing the given column."""

    def find_shuffles(df: DataFrame, column: str) -> list[str]:
        df.explain("formatted")
        plan_nodes = capsys.readouterr().out.split("\n\n")
        return [
            n
            for n in plan_nodes
            if re.match(r"\(\d+\) Exchange", n) and f"{column}#" in n
        ]

    return find_shuffles
