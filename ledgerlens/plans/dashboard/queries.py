"""Queries for dashboard measures and visuals, on raw Parquet tables or a previous run's output."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables
from ledgerlens.plans.dashboard import visuals
from ledgerlens.plans.dashboard.measures import HEADLINE_MEASURES
from ledgerlens.plans.dashboard.model import Between, DashboardModel, Filters

ALL_DASHBOARD_MEASURES = (
    *HEADLINE_MEASURES,
    "previous_month_amount",
    "amount_mom_growth",
    "amount_ytd",
)


def _load_model(spark: SparkSession, data_dir: str) -> DashboardModel:
    return DashboardModel.of(load_bank_tables(spark, data_dir))


def evaluate_any_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = ALL_DASHBOARD_MEASURES,
    by: Sequence[str] = ("annee_mois", "type_client"),
    filters: Filters | None = None,
    fill_periods: bool = False,
) -> DataFrame:
    """Evaluate measures for any grouping and filters (default: all, by month and customer type)."""
    return _load_model(spark, data_dir).evaluate(
        measures, by, filters, fill_periods=fill_periods
    )


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs: total balance and customer, account and transaction counts."""
    return visuals.overview_cards(_load_model(spark, data_dir))


def measures_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sixteen headline measures per customer type."""
    return _load_model(spark, data_dir).evaluate(HEADLINE_MEASURES, by=["type_client"])


def measures_under_slicers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 31),
    branches: Collection[str] = ("Head Office", "Online Desk"),
    transaction_types: Collection[str] = ("Wire", "Card Purchase"),
) -> DataFrame:
    """Return measures per country. The date, branch and type slicers filter only transactions."""
    unfiltered_measures = [
        "customer_count",
        "account_count",
        "total_balance",
        "loan_principal",
        "npl_ratio",
    ]
    slicers = {
        "date_key": Between(first_day, last_day),
        "agence": branches,
        "type_transaction": transaction_types,
    }
    return _load_model(spark, data_dir).evaluate(
        [*unfiltered_measures, *visuals.TRANSACTION_MEASURES],
        ["pays"],
        slicers,
        keep_empty_groups=True,
    )


def measures_by_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account measures per account type and status."""
    measures = [
        "customer_count",
        "account_count",
        "total_balance",
        "balance_per_customer",
        "active_account_share",
    ]
    return _load_model(spark, data_dir).evaluate(
        measures, by=["type_compte", "statut_compte"]
    )


def loan_measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit measures per account type and loan status."""
    measures = [
        "loan_principal",
        "overdue_principal",
        "npl_ratio",
        "average_interest_rate",
    ]
    return _load_model(spark, data_dir).evaluate(
        measures, by=["type_compte", "statut_pret"]
    )


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and fraud measures for every combination of month, branch and type."""
    return visuals.slicer_totals(_load_model(spark, data_dir))


def fraud_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's fraud rate and its green, orange or red band."""
    return visuals.fraud_rate_bands(_load_model(spark, data_dir), by=["agence"])


def amount_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts and month-over-month growth per transaction type."""
    measures = ["total_amount", "previous_month_amount", "amount_mom_growth"]
    bank = load_bank_tables(spark, data_dir)
    return visuals.amount_trend(bank, "annee_mois", "type_transaction", measures)


def amount_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and year-to-date amounts per transaction type."""
    measures = ["total_amount", "amount_ytd"]
    return visuals.amount_trend(
        load_bank_tables(spark, data_dir), "date_key", "type_transaction", measures
    )


def amount_same_month_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's monthly amount with the same month of the previous year."""
    measures = ["total_amount", "last_year_amount"]
    return visuals.amount_trend(
        load_bank_tables(spark, data_dir), "annee_mois", "agence", measures
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and amount by day of week and hour."""
    return visuals.activity_heatmap(load_bank_tables(spark, data_dir))


def customers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and total balance by country and city, for the map visual."""
    return visuals.customers_by_location(load_bank_tables(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct origin account count per branch and month, with totals."""
    return visuals.active_account_estimates(
        load_bank_tables(spark, data_dir).table("transactions")
    )
