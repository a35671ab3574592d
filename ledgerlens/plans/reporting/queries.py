"""KPI, view and date dimension queries over raw Parquet tables or a previous run's output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables
from ledgerlens.plans.reporting import activity, calendar, kpis, views
from ledgerlens.settings import get_cutoff_date


def kpi_portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of account holders and accounts, with total and mean balance."""
    return kpis.portfolio_overview(load_bank_tables(spark, data_dir))


def kpi_balance_by_type_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account counts and balances by account type and status."""
    return kpis.balance_by_type_status(load_bank_tables(spark, data_dir))


def kpi_account_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of accounts per status."""
    return kpis.account_status_share(load_bank_tables(spark, data_dir))


def kpi_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, principal, mean rate and percentage of loans per loan status."""
    return kpis.loan_portfolio(load_bank_tables(spark, data_dir))


def kpi_npl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of loan principal that is overdue or in default."""
    return kpis.npl_ratio(load_bank_tables(spark, data_dir))


def kpi_monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and amount per month."""
    return kpis.monthly_transactions(load_bank_tables(spark, data_dir))


def kpi_transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and amount per type."""
    return kpis.transactions_by_type(load_bank_tables(spark, data_dir))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total balance."""
    return kpis.top_customers(load_bank_tables(spark, data_dir))


def kpi_branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and amount per branch."""
    return kpis.branch_performance(load_bank_tables(spark, data_dir))


def kpi_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall count, rate and amount of suspected fraud transactions."""
    return kpis.fraud_rate(load_bank_tables(spark, data_dir))


def kpi_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for each of the six fraud rules."""
    return kpis.rule_hits(load_bank_tables(spark, data_dir))


def kpi_top_risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten transactions by fraud risk score."""
    return kpis.top_risky_transactions(load_bank_tables(spark, data_dir))


def kpi_branch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank branches by mean fraud risk score."""
    return kpis.branch_risk(load_bank_tables(spark, data_dir))


def kpi_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account holder counts and balances by customer type."""
    return kpis.customer_segments(load_bank_tables(spark, data_dir))


def kpi_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts opened in each month."""
    return kpis.new_accounts(load_bank_tables(spark, data_dir))


def vw_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored transactions with their month, type name and branch name."""
    return views.fact_transactions(load_bank_tables(spark, data_dir))


def vw_dim_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with type, city, country, account count and total balance."""
    return views.customer_360(load_bank_tables(spark, data_dir))


def vw_dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with their type and status names."""
    return views.dim_account(load_bank_tables(spark, data_dir))


def vw_fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with their status name and account owner."""
    return views.fact_loans(load_bank_tables(spark, data_dir))


def vw_kpi_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction volume, amount and fraud rate per month."""
    return views.monthly_summary(load_bank_tables(spark, data_dir))


def vw_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspected fraud by branch."""
    return views.fraud_summary(load_bank_tables(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the full transaction date range."""
    return calendar.dim_date(load_bank_tables(spark, data_dir).table("transactions"))


def account_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflow, outflow, net flow and counterparty count per account and month."""
    return activity.account_monthly_flows(
        load_bank_tables(spark, data_dir).table("transactions")
    )


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for accounts, grouped into cohorts by opening month."""
    bank = load_bank_tables(spark, data_dir)
    return activity.cohort_retention(
        bank.table("accounts"), bank.table("transactions"), get_cutoff_date(spark)
    )
