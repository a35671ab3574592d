"""Tests for grouping and filter propagation to measures, with hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.operators.staging import stage
from ledgerlens.plans.dashboard import measures, queries, visuals
from ledgerlens.plans.dashboard.model import Between, DashboardModel, DuplicateKeyError
from ledgerlens.sql_definitions import build_query
from tests import builders
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> DashboardModel:
    """Two account holders and a customer without accounts. The last transaction is suspected fraud."""
    export = builders.write_export(
        tmp_path_factory.mktemp("dashboard"),
        branches=[{}, {"branch_name": "Pier"}],
        customers=[{}, {"customer_type_id": 2}, {"customer_type_id": 2}],
        accounts=[
            {"balance": "1000"},
            {"balance": "10", "customer_id": 2, "account_status_id": 3},
        ],
        loans=[
            {"principal_amount": "100", "loan_status_id": 2},
            {"principal_amount": "100", "loan_status_id": 3},
            {"principal_amount": "200", "account_id": 2},
        ],
        transactions=[
            {"amount": "100", "transaction_date": "2023-01-31"},
            {"amount": "50", "transaction_date": "2023-03-02", "branch_id": 2},
            {"amount": "30", "transaction_date": None, "account_origin_id": 2},
        ],
    )
    unstaged_model = DashboardModel.of(load_raw_export(spark, export))
    return DashboardModel(lambda name: stage(unstaged_model.table(name), "view"))


def assert_sorted_rows_equal(result_df, expected) -> None:
    assert sorted(result_df.collect(), key=lambda row: str(row[:2])) == expected


def test_overview_cards(model):
    assert_sorted_rows_equal(visuals.overview_cards(model), [(1010, 3, 2, 3)])


def test_branch_filter_applies_only_to_transactions(model):
    names = ["transaction_count", "total_balance", "npl_ratio", "customer_count"]
    assert_sorted_rows_equal(
        model.evaluate(names, filters={"agence": ["Pier"]}), [(1, 1010, 0.25, 3)]
    )


def test_customer_filter_propagates_to_all_measures(model):
    names = [
        "customer_count",
        "total_balance",
        "loan_principal",
        "fraud_rate",
        "npl_ratio",
    ]
    assert_sorted_rows_equal(
        model.evaluate(names, filters={"type_client": "Company"}),
        [(2, 10, 200, 1, None)],
    )


def test_account_filter_does_not_propagate_to_customers(model):
    names = ["customer_count", "account_count", "total_amount"]
    assert_sorted_rows_equal(
        model.evaluate(names, filters={"statut_compte": ["Active"]}), [(3, 1, 150)]
    )


def test_fixed_status_measure_overrides_status_groupings_and_filters(model):
    names = ["overdue_principal", "npl_ratio"]
    by_status_df = model.evaluate(names, by=["statut_pret"])
    assert_sorted_rows_equal(
        by_status_df,
        [("In default", 100, 1), ("Overdue", 100, 1), ("Performing", 100, 0.5)],
    )
    assert_sorted_rows_equal(
        model.evaluate(names, filters={"statut_pret": ["Performing"]}), [(100, 0.5)]
    )
    assert_sorted_rows_equal(
        model.evaluate(["suspect_count"], by=["is_suspected_fraud"]), [(0, 1), (1, 1)]
    )


def test_measure_repeats_across_unrelated_dimension(model):
    assert_sorted_rows_equal(
        model.evaluate(["total_balance"], by=["agence"]),
        [("Head Office", 1010), ("Pier", 1010)],
    )


def test_combining_loans_and_transactions_does_not_fan_out(model):
    result_df = model.evaluate(
        ["total_amount", "loan_principal"], by=["agence", "statut_pret"]
    )
    amounts = {"Head Office": 130, "Pier": 50}
    principals = {"In default": 100, "Overdue": 100, "Performing": 200}
    assert_sorted_rows_equal(
        result_df,
        [(b, s, amounts[b], principals[s]) for b in amounts for s in principals],
    )


def test_keep_empty_groups_retains_filtered_out_groups(model):
    args = ["transaction_count", "total_amount"], ["type_client"], {"year": [2023]}
    assert_sorted_rows_equal(model.evaluate(*args), [("Person", 2, 150)])
    all_groups_df = model.evaluate(*args, keep_empty_groups=True)
    assert_sorted_rows_equal(all_groups_df, [("Company", 0, None), ("Person", 2, 150)])


def test_supports_grouping_at_account_grain(model):
    by_account_df = model.evaluate(
        ["total_amount", "customer_count"], ["account_id", "type_client"]
    )
    assert_sorted_rows_equal(
        by_account_df, [(1, "Person", 150, 1), (2, "Company", 30, 2)]
    )


def test_filter_can_match_null(model):
    assert_sorted_rows_equal(
        model.evaluate(["total_amount"], filters={"annee_mois": [None, "2023-03"]}),
        [(80,)],
    )


def test_time_measures_include_empty_months(model):
    names = ["previous_month_amount", "amount_mom_growth", "amount_ytd"]
    assert_sorted_rows_equal(
        model.evaluate(names, by=["annee_mois"], filters={"year": [2023]}),
        [
            ("2023-01", None, None, 100),
            ("2023-02", 100, -1, 100),
            ("2023-03", None, None, 150),
        ],
    )


def test_empty_periods_are_filled_only_when_requested(model):
    args = ["total_amount", "amount_ytd"], ["account_id", "date_key"]
    january = date(2023, 1, 31)
    march = date(2023, 3, 2)
    expected = [(1, january, 100, 100), (1, march, 50, 150), (2, None, 30, None)]
    assert_sorted_rows_equal(model.evaluate(*args), expected)
    assert model.evaluate(*args, fill_periods=True).count() == 2 * 31 + 1


def test_orphan_origin_account_keeps_null_group_when_filtered_out(make_bank):
    bank = make_bank(
        customers=[{}], accounts=[{}], transactions=[{"account_origin_id": 77}]
    )
    filtered_df = DashboardModel.of(bank).evaluate(
        ["transaction_count"], ["type_client"], {"year": [1999]}, keep_empty_groups=True
    )
    assert_sorted_rows_equal(filtered_df, [("Person", 0), (None, 0)])


def test_time_measures_use_rows_outside_date_filter(model):
    def evaluate_range(start: date, end: date):
        filters = {"date_key": Between(start, end)}
        return model.evaluate(
            ["total_amount", "previous_month_amount", "amount_ytd"], [], filters
        )

    assert_sorted_rows_equal(
        evaluate_range(date(2023, 2, 1), date(2023, 2, 28)), [(None, 100, 100)]
    )
    assert_sorted_rows_equal(
        evaluate_range(date(2023, 2, 1), date(2023, 2, 10)), [(None, None, 100)]
    )
    assert_sorted_rows_equal(
        evaluate_range(date(2023, 3, 2), date(2023, 3, 2)), [(50, None, 150)]
    )


@pytest.mark.parametrize(
    "name, by, wanted",
    [
        ("amount_year_to_date", ["date_key", "type_transaction"], ["amount_ytd"]),
        ("amount_same_month_last_year", ["annee_mois", "agence"], ["last_year_amount"]),
    ],
)
def test_model_matches_trend_chart_sql(spark, small_export, name, by, wanted):
    names = ["total_amount", *wanted]
    result_df = queries.evaluate_any_measures(
        spark, small_export, names, by, fill_periods=True
    )
    assert_matches_sql(result_df.dropna(subset=by[0]), small_export, build_query(name))


def test_rejects_unknown_measures_and_attributes(model):
    with pytest.raises(ValueError, match="Choose measures"):
        model.evaluate(["profit"])
    with pytest.raises(ValueError, match="Unknown attributes"):
        model.evaluate(["total_amount"], by=["planet"])


def test_rejects_duplicate_keys(model):
    def load_with_duplicate_accounts(name: str):
        table = model.table(name)
        return table.union(table) if name == measures.ACCOUNTS else table

    model.check_keys()
    with pytest.raises(DuplicateKeyError, match="vw_dim_account"):
        DashboardModel(load_with_duplicate_accounts).check_keys()


def test_fraud_rate_band_is_orange_at_both_boundaries(spark, make_frame):
    cases = [(49, "green"), (50, "orange"), (200, "orange"), (201, "red")]
    band = visuals.fraud_rate_band(F.col("suspects"), F.lit(10_000))
    df = make_frame(spark, cases, "suspects long, expected string")
    assert_same_rows(df.select("suspects", band).collect(), cases)
