"""Query plan tests for stored tables: column pruning and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from ledgerlens.plans.dashboard import queries as dashboard
from ledgerlens.plans.risk.scoring import score_transactions


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame staged or stored as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def find_shuffles(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)]


def find_table_scans(table: str, plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\]", node)
    ]


def test_overview_cards_do_not_trigger_scoring(spark, awkward_export, written):
    dashboard.overview_cards(spark, awkward_export)
    assert written == []
