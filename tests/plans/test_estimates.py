"""Tests that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from ledgerlens.plans.dashboard.queries import approx_active_accounts
from ledgerlens.plans.risk.queries import (
    approx_amount_quantiles,
    approx_score_transactions,
)
from ledgerlens.sql_definitions import prepend_ctes
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(export: str, query: str) -> list[tuple]:
    with connect_duckdb(export) as connection:
        return connection.sql(prepend_ctes(query)).fetchall()


def assert_rank_is_close(estimate, sorted_amounts: list, quantile: float) -> None:
    assert sorted_amounts[0] <= estimate <= sorted_amounts[-1]
    assert (
        bisect_left(sorted_amounts, estimate)
        <= (quantile + 0.001) * len(sorted_amounts) + 1
    )
    assert (
        bisect_right(sorted_amounts, estimate)
        >= (quantile - 0.001) * len(sorted_amounts) - 1
    )


def test_monthly_quantiles(spark, export):
    query = """
        SELECT strftime(transaction_date, '%Y-%m') AS month, list(amount ORDER BY amount)
        FROM clean_transactions WHERE month IS NOT NULL AND amount IS NOT NULL GROUP BY month"""
    amounts_by_month = dict(run_reference_query(export, query))
    rows = approx_amount_quantiles(spark, export).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(amounts_by_month, (50, 90, 99))
    )
    for month, percentile, count, estimate in rows:
        assert count == len(amounts_by_month[month])
        assert_rank_is_close(estimate, amounts_by_month[month], percentile / 100)


def test_scores_are_exact_given_estimated_threshold(spark, export):
    query = """
        SELECT transaction_id, 25 * rule_r1_amount_outlier::INT + 15 * rule_r3_self_transfer::INT
            + 20 * rule_r4_burst::INT + 20 * rule_r5_drains_balance::INT
            + 25 * rule_r6_inactive_account::INT
        FROM score_transactions"""
    rows = approx_score_transactions(spark, export).collect()
    assert_same_rows(
        [(r.transaction_id, r.other_points) for r in rows],
        run_reference_query(export, query),
    )
    (threshold,) = {row.amount_limit for row in rows}
    assert_rank_is_close(
        threshold, sorted(r.amount for r in rows if r.amount is not None), 0.9
    )
    for row in rows:
        is_night_high_amount = (
            row.is_night and row.amount is not None and row.amount > threshold
        )
        assert row.fraud_risk_score == min(
            100, row.other_points + 15 * is_night_high_amount
        )
        assert row.is_suspected_fraud == (row.fraud_risk_score >= 50)


def test_active_accounts(spark, export):
    query = """
        SELECT branch_id, strftime(transaction_date, '%Y-%m') AS month, count(*),
               count(DISTINCT account_origin_id)
        FROM clean_transactions
        WHERE account_origin_id + branch_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY CUBE (branch_id, month)"""
    exact_counts = {row[:2]: row[2:] for row in run_reference_query(export, query)}
    rows = approx_active_accounts(spark, export).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        transaction_count, account_count = exact_counts[row[:2]]
        assert row.transaction_count == transaction_count
        assert abs(row.account_estimate - account_count) <= max(2, 0.05 * account_count)
