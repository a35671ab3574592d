"""Fixtures for building small synthetic corpora."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import CLASHING_COLUMNS


@pytest.fixture
def make_documents(spark, make_frame) -> Callable[..., DataFrame]:
    """Build documents from (ID, text) pairs, adding columns that collide with operator columns."""

    def build_documents(rows: Sequence[tuple], session=spark) -> DataFrame:
        extra_schema = ", ".join(f"{name} string" for name in CLASHING_COLUMNS)
        extended_rows = [(*row, *CLASHING_COLUMNS) for row in rows]
        return make_frame(
            session, extended_rows, f"doc_id long, text string, {extra_schema}"
        )

    return build_documents
