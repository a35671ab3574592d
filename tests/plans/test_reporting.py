"""Tests for KPIs, views and quality counts on small inputs, with hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.reporting import calendar, kpis, views


def test_status_share_denominator_includes_unknown_statuses(make_bank):
    bank = make_bank(accounts=[{}, {}, {}, {"account_status_id": 99}])
    assert kpis.account_status_share(bank).collect() == [
        ("Active", 3, Decimal("75.00"))
    ]


def test_npl_ratio_counts_overdue_and_default_but_not_delinquent(make_bank):
    principals = {2: "100", 3: "100", 4: "200", 99: "5000"}
    loans = [
        {"loan_status_id": status, "principal_amount": amount}
        for status, amount in principals.items()
    ]
    assert kpis.npl_ratio(make_bank(loans=loans)).collect() == [(Decimal("50.00"),)]


def test_duplicate_address_ids_do_not_fan_out_customers_or_balances(make_bank):
    bank = make_bank(
        customers=[{"address_id": 1}, {}],
        addresses=[
            {"address_id": 1, "country": "borvia", "city": "ash"},
            {"address_id": 1, "country": "ardia", "city": "zell"},
        ],
        accounts=[
            {"balance": "10"},
            {"balance": "5"},
            {"balance": "7", "customer_id": 99},
        ],
    )
    assert sorted(views.customer_360(bank).collect()) == [
        (1, "Ada Quill", None, "Person", "Zell", "Ardia", 2, 15),
        (2, "Ada Quill", None, "Person", None, None, 0, 0),
    ]
    assert kpis.portfolio_overview(bank).collect() == [(1, 2, 15, Decimal("7.50"))]


def test_date_dimension_has_no_gaps(make_bank):
    timestamps = ["2024-02-27 23:00", None, "2024-03-01 01:00"]
    bank = make_bank(transactions=[{"transaction_date": ts} for ts in timestamps])
    date_rows = sorted(calendar.dim_date(bank.table("transactions")).collect())
    assert [row.day for row in date_rows] == [27, 28, 29, 1]
    leap_day = (
        date(2024, 2, 29),
        2024,
        2,
        "February",
        29,
        3,
        "Thursday",
        1,
        False,
        "2024-02",
    )
    assert date_rows[2] == leap_day


@pytest.fixture(scope="module")
def sample_bank(spark, small_export):
    return load_raw_export(spark, small_export)


@pytest.mark.parametrize(
    "report, sorted_by, descending",
    [
        (kpis.balance_by_type_status, "balance_totale", True),
        (kpis.account_status_share, "nb_comptes", True),
        (kpis.loan_portfolio, "encours_total", True),
        (kpis.monthly_transactions, "mois", False),
        (kpis.transactions_by_type, "montant_total", True),
        (kpis.top_customers, "balance_totale", True),
        (kpis.branch_performance, "montant_total", True),
        (kpis.rule_hits, "occurrences", True),
        (kpis.top_risky_transactions, "fraud_risk_score", True),
        (kpis.branch_risk, "score_risque_moyen", True),
        (kpis.customer_segments, "balance_totale", True),
        (kpis.new_accounts, "mois_ouverture", False),
        (views.monthly_summary, "annee_mois", False),
    ],
)
def test_reports_are_sorted_with_nulls_last(sample_bank, report, sorted_by, descending):
    values = [row[sorted_by] for row in report(sample_bank).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert (
        len(sorted_non_null) > 1 and values[: len(sorted_non_null)] == sorted_non_null
    )
