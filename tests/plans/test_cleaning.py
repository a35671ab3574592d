"""Cleaning and data quality tests on small, deliberately invalid inputs with hand-computed results."""

from datetime import datetime
from decimal import Decimal

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.cleaning import field_logs
from ledgerlens.plans.quality import (
    chronology,
    constraints,
    deliveries,
    quarantine,
    spelling,
)
from ledgerlens.settings import CUTOFF_CONFIG_KEY
from tests.builders import column, write_export


def test_addresses_are_deduplicated_after_normalization(make_bank):
    streets = ["12 oak LANE", " 12  Oak Lane", "12 Oak Lnae"]
    bank = make_bank(
        addresses=[{"address_id": 1, "street": street} for street in streets]
    )
    assert sorted(bank.clean_table("addresses").collect()) == [
        (1, "12 Oak Lane", "Inconnu", "Inconnu"),
        (1, "12 Oak Lnae", "Inconnu", "Inconnu"),
    ]


def test_dedup_keeps_first_row_even_if_invalid(make_bank):
    invalid_row = {
        "account_id": 1,
        "source_seq": 3,
        "balance": "(45.00)",
        "opening_date": "2031-01-01",
    }
    valid_row = {
        "account_id": 1,
        "source_seq": 9,
        "balance": "45",
        "opening_date": "2020-01-01",
    }
    accounts = make_bank(accounts=[valid_row, invalid_row]).clean_table("accounts")
    assert accounts.collect() == [(1, 1, 1, 1, None, None, True)]


def test_clean_transactions_have_all_flags_and_calendar_columns(make_bank):
    raw = {
        "account_destination_id": 1,
        "amount": "-1,000",
        "transaction_date": "13.07.2024 23:30",
    }
    bank = make_bank(
        transactions=[{**raw, "description": " to\tMYSELF "}], accounts=[{}]
    )
    (row,) = bank.clean_table("transactions").collect()
    assert row[4:8] == (
        Decimal("-1000.00"),
        datetime(2024, 7, 13, 23, 30),
        1,
        "to MYSELF",
    )
    assert row[8:] == (True, True, False, False, 2024, 7, 23, 5, True, True)


def test_cutoff_date_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(CUTOFF_CONFIG_KEY, "2020-01-01")
    bank = load_raw_export(session, write_export(tmp_path, transactions=[{}]))
    assert column(bank.table("transactions"), "is_future_date") == [True]


def test_only_dates_with_two_distinct_interpretations_are_ambiguous(make_bank):
    raw_dates = [
        "03/04/2021",
        "03/03/2021",
        "04/25/2021",
        "25/04/2021",
        "2021-03-04",
        "soon",
    ]
    log_df = field_logs.parsed_dates(
        make_bank(transactions=[{"transaction_date": d} for d in raw_dates])
    )
    expected_formats = ["month_first"] * 3 + ["day_first", "year_first", None]
    assert column(log_df, "reading", "source_seq") == expected_formats
    assert column(log_df, "is_ambiguous", "source_seq") == [True] + [False] * 5


def test_duplicate_key_conflicts_compare_raw_values(make_bank):
    duplicates = [{}, {}, {"amount": "10.00"}, {"branch_id": None}]
    rows = (
        [{"transaction_id": 1, **row} for row in duplicates]
        + [{"transaction_id": 2}] * 2
        + [{}]
    )
    assert sorted(
        deliveries.duplicate_key_conflicts(make_bank(transactions=rows)).collect()
    ) == [
        ("transactions", 1, 4, 3, 1, "amount,branch_id"),
        ("transactions", 2, 2, 1, 5, ""),
    ]


def test_null_ids_are_orphans_but_not_foreign_key_violations(make_bank):
    loans = [{"account_id": key, "principal_amount": "5"} for key in (1, 7, 7, None)]
    bank = make_bank(loans=loans, accounts=[{}])
    orphans = constraints.orphan_references(bank.table).filter("table_name = 'loans'")
    assert {row[2:] for row in orphans.collect()} == {(7, 2, 10), (None, 1, 5)}
    audit_df = constraints.check_constraints(bank.table).filter(
        "table_name = 'fact_loan'"
    )
    (violation,) = audit_df.filter("violations > 0").collect()
    assert violation[1:] == ("foreign_key", "account_id", 2)


def test_missing_values_do_not_cause_rejection(make_bank):
    valid_row = {"amount": "NA", "transaction_date": "2031-01-01", "branch_id": None}
    padded_row = {"description": "x" * 200 + "   "}
    invalid_row = {
        "transaction_id": 1,
        "amount": " ",
        "branch_id": 9,
        "description": "x" * 201,
    }
    bank = make_bank(
        transactions=[valid_row, padded_row, invalid_row], accounts=[{}, {}]
    )
    assert quarantine.find_rejected_transactions(bank).collect() == [
        (3, "repeated_id,bad_amount,unknown_branch,long_description")
    ]


def test_typo_must_be_one_edit_away_and_five_times_rarer(make_bank):
    cities = ["Lorne"] * 5 + ["Lörne", "Lrone", "Lorn", "Lorn"]
    addresses = make_bank(addresses=[{"city": city} for city in cities]).table(
        "addresses"
    )
    suggestions = spelling.city_typo_suggestions(addresses)
    assert suggestions.collect() == [("Inconnu", "Lörne", 1, "Lorne", 5)]


def test_date_order_conflicts_ignore_time_of_day(make_bank):
    bank = make_bank(
        accounts=[{"opening_date": "2023-03-01 15:00"}],
        transactions=[
            {"transaction_date": day} for day in ("2023-03-01", "2023-02-28", None)
        ],
    )
    conflicts = chronology.date_order_conflicts(bank).collect()
    assert [row[:3] for row in conflicts] == [
        ("transactions", 2, "paid_before_opening")
    ]
