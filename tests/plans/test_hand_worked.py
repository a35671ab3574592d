"""Report tests on a dataset small enough to compute every expected value by hand.

Account 1 (Ada, balance 1000) pays 10 to account 2 at 12:00, 12:05, ... 12:30 on Wednesday 1 March.
The burst rule fires from the sixth payment onward, adding 20 points to each. Account 2 (Bo, closed,
balance 100) makes a self-transfer of 95 on Sunday 2 April at 23:00. This is also the only amount
above the 90th percentile, so it scores 15 + 15 + 20 + 25 points. A final payment of 5 in April has
an unknown branch and a null origin account.
"""

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from ledgerlens.catalogue import QUERIES
from tests import builders
from tests.builders import timestamp_after

APRIL_NIGHT = datetime(2023, 4, 2, 23)


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2023, 3, 1, 12, minute)


# Query name -> (row filter, selected columns, expected rows).
EXPECTED = {
    "transaction_gaps": (
        "transaction_id in (1, 2, 8, 9)",
        "transaction_id prev_time gap_minutes",
        [
            (1, None, None),
            (2, timestamp_at_minute(0), 5),
            (8, None, None),
            (9, None, None),
        ],
    ),
    "burst_episodes": (
        "true",
        "*",
        [(1, timestamp_at_minute(25), timestamp_at_minute(30), 2, 20, 1)],
    ),
    "likely_double_payments": (
        "true",
        "transaction_id earlier_id minutes_apart",
        [(txn_id, txn_id - 1, 5) for txn_id in range(2, 8)],
    ),
    "monthly_rule_impact": (
        "hit_count > 0 and regle > 'R4'",
        "*",
        [
            ("2023-03", "R4_burst", 2, 2 / 7, 0, 0),
            ("2023-04", "R5_drains_balance", 1, 0.5, 1, 0),
            ("2023-04", "R6_inactive_account", 1, 0.5, 1, 0),
        ],
    ),
    "score_threshold_sweep": (
        "threshold in (0, 20, 25, 75, 80)",
        "*",
        [
            (0, 9, 1, 170, 2),
            (20, 3, 1 / 3, 115, 2),
            (25, 1, 1 / 9, 95, 1),
            (75, 1, 1 / 9, 95, 1),
        ]
        + [(80, 0, 0, 0, 0)],
    ),
    "suspect_case_list": (
        "true",
        "*",
        [(8, 2, 1, 2, 2, "Bo Quill", APRIL_NIGHT, 95, 75, "R2+R3+R5+R6")],
    ),
    "customer_risk_exposure": (
        "true",
        "*",
        [(1, 2, 950, 400, 100, 7, 0, 0, 20), (2, 1, 100, 0, 0, 1, 1, 95, 75)]
        + [(3, 0, 0, 0, 0, 0, 0, 0, None)],
    ),
    "reconcile_monthly_totals": (
        "true",
        "*",
        [("2023-03", 7, 70, 0, 7, 70, 0, 0, 0, True)]
        + [("2023-04", 2, 100, 1, 2, 190, 2, 1, 1, False)],
    ),
    "slicer_totals": (
        "not by_branch and not by_type",
        "by_month annee_mois transaction_count total_amount suspect_amount",
        [(False, None, 9, 260, 190)]
        + [(True, "2023-03", 7, 70, None), (True, "2023-04", 2, 190, 190)],
    ),
    "activity_heatmap": ("true", "*", [(2, 12, 7, 70), (6, 23, 2, 190)]),
    "kpi_portfolio_overview": ("true", "*", [(2, 3, 1050, 350)]),
    "kpi_balance_by_type_status": (
        "true",
        "*",
        [
            ("Everyday", "Active", 2, 950, 475),
            ("Everyday", "Closed by bank", 1, 100, 100),
        ],
    ),
    "kpi_loan_portfolio": (
        "true",
        "*",
        [("Performing", 1, 300, 5, 50), ("Overdue", 1, 100, Decimal("12.35"), 50)],
    ),
    "kpi_monthly_transactions": (
        "true",
        "*",
        [("2023-03", 7, 70, 10), ("2023-04", 2, 100, 50)],
    ),
    "kpi_transactions_by_type": (
        "true",
        "*",
        [("Wire", 8, 165, Decimal("20.63")), ("Card Purchase", 1, 5, 5)],
    ),
    "kpi_top_customers": (
        "true",
        "*",
        [(1, "Ada Quill", 2, 950), (2, "Bo Quill", 1, 100)],
    ),
    "kpi_branch_performance": (
        "true",
        "*",
        [("Head Office", 7, 70, 10), ("Pier", 1, 95, 95), ("Old Pier", 1, 95, 95)],
    ),
    "kpi_fraud_rate": ("true", "*", [(9, 1, Decimal("11.111"), 95)]),
    "kpi_rule_hits": (
        "occurrences != 1",
        "*",
        [("R4_burst", 2), ("R1_amount_outlier", 0)],
    ),
    "kpi_top_risky_transactions": (
        "fraud_risk_score > 0",
        "transaction_id fraud_risk_score",
        [(8, 75), (6, 20), (7, 20)],
    ),
    "kpi_branch_risk": (
        "true",
        "*",
        [("Head Office", Decimal("5.71"), 0), ("Pier", 75, 1), ("Old Pier", 75, 1)],
    ),
    "kpi_customer_segments": (
        "true",
        "*",
        [("Person", 1, 950, 475), ("Company", 1, 100, 100)],
    ),
    "kpi_new_accounts": ("true", "*", [("2022-12", 2), ("2023-04", 1)]),
    "account_monthly_flows": (
        "true",
        "*",
        [
            (1, "2023-03", 0, 0, 7, 70, -70, -70, 1),
            (2, "2023-03", 7, 70, 0, 0, 70, 70, 1),
            (2, "2023-04", 2, 100, 1, 95, 5, 75, 0),
        ],
    ),
    "account_cohort_retention": (
        "true",
        "*",
        [
            ("2022-12", "2023-03", 3, 2, 1, 0.5),
            ("2022-12", "2023-04", 4, 2, 0, 0),
            ("2023-04", "2023-04", 0, 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    april_fields = {"transaction_date": str(APRIL_NIGHT)}
    return builders.write_export(
        tmp_path_factory.mktemp("by-hand"),
        branches=[
            {},
            {"branch_name": "Pier"},
            {"branch_id": 2, "branch_name": "Old Pier"},
        ],
        customers=[
            {},
            {"first_name": "Bo", "customer_type_id": 2},
            {"first_name": "NA"},
        ],
        accounts=[
            {"balance": "1000", "opening_date": "2022-12-31"},
            {"balance": "100", "opening_date": "4/9/2023", "customer_id": 2}
            | {"account_status_id": 3},
            {"balance": "-50", "opening_date": "2022-12-01"},
            {"account_id": 1, "balance": "7"},
        ],
        loans=[
            {"principal_amount": "300", "interest_rate": "0.05"},
            {
                "principal_amount": "100",
                "interest_rate": "0.12345",
                "loan_status_id": 2,
            },
        ],
        transactions=[
            *({"transaction_date": timestamp_after(minutes=5 * i)} for i in range(7)),
            {**april_fields, "amount": "95", "account_origin_id": 2, "branch_id": 2},
            {**april_fields, "amount": "5", "account_origin_id": None, "branch_id": 9}
            | {"transaction_type_id": 2},
        ],
    )


def test_profile_counts_null_markers_as_missing(spark, export):
    profile_df = QUERIES["profile_raw_columns"](spark, export)
    assert profile_df.filter("column_name = 'first_name'").collect() == [
        ("customers", "first_name", 3, 1, 2, 1, 3)
    ]
