"""End-to-end tests for every query: parity with reference SQL, plan shape and empty input."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ledgerlens.catalogue import QUERIES
from ledgerlens.sql_definitions import build_query, has_definition
from tests import builders
from tests.comparison import assert_matches_sql
from tests.side_by_side import checked_together

SQL_DEFINED_QUERIES = [name for name in QUERIES if has_definition(name)]

# Expected row counts for queries that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_constraints": 41,
    "profile_raw_columns": 34,
    "amount_quantiles": 5,
    "score_threshold_sweep": 21,
    "kpi_portfolio_overview": 1,
    "kpi_npl_ratio": 1,
    "kpi_fraud_rate": 1,
    "kpi_rule_hits": 6,
    "overview_cards": 1,
    "stream_quality_counters": 8,
}


def assert_scalable_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_export):
    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, small_export), small_export, build_query(name)
        )

    with checked_together(request, check_query) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_awkward_data(request, spark_at_scale, awkward_export):
    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark_at_scale, awkward_export)
        assert_scalable_plan(result_df)
        if has_definition(name):
            assert assert_matches_sql(result_df, awkward_export, build_query(name)) > 0
        else:
            assert result_df.collect()

    def with_plan_check(write):
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            assert_scalable_plan(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    # Check writes too: most work is materialized in staged or stored tables, outside the final plan.
    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "csv", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, method, with_plan_check(vars(DataFrameWriter)[method])
            )
        with checked_together(request, check_query) as futures:
            yield futures


@pytest.fixture(scope="module")
def on_no_data(request, spark, tmp_path_factory):
    empty_export = builders.write_export(tmp_path_factory.mktemp("empty"), branches=[])

    def check_query(name: str) -> None:
        assert len(
            QUERIES[name](spark, empty_export).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    with checked_together(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_matches_reference_sql_on_sample_export(on_sample_data, name):
    on_sample_data[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_handles_edge_cases_with_forced_salting_and_slicing(on_awkward_data, name):
    on_awkward_data[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_no_data, name):
    on_no_data[name].result()
