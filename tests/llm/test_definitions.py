"""Tests that compare SQL-expressible queries with their reference SQL in DuckDB."""

import duckdb
import pytest

from ledgerlens.llm import definitions, queries
from tests.llm.corpora import assert_rows_equal


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_decontamination, definitions.BENCHMARK_HITS),
        (queries.warc_round_trip, definitions.PAGE_RECORDS),
    ],
    ids=["benchmark_hits", "page_records"],
)
def test_query_matches_reference_sql_on_sample(spark, small_export, query, statement):
    result_df = query(spark, small_export)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{small_export}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
