"""The fifteen banking KPIs.

Output columns keep the French names used in the bank's reports. Percentages range from 0 to 100,
and means and percentages are rounded once, half away from zero. KPIs that aggregate transactions
can share one scan: pass the pre-aggregated output of ``totals.report_cells`` as ``cells``.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.bank import BankTables
from ledgerlens.functions.dates import month_label
from ledgerlens.functions.numbers import (
    money_sum,
    null_to_zero,
    percentage,
    decimal_divide,
)
from ledgerlens.functions.text import full_name
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.staging import stage
from ledgerlens.plans.reporting import totals
from ledgerlens.plans.risk.credit import is_non_performing
from ledgerlens.plans.risk.rules import RULES
from ledgerlens.schemas import MONEY, MONEY_TOTAL

_PERCENT = "decimal(9,2)"


def _aggregate_balances(bank: BankTables, *keys: str) -> DataFrame:
    """Pre-aggregate accounts by key, so that even a heavily skewed key joins as one row."""
    return (
        bank.table("accounts")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("accounts"),
            F.sum("balance").alias("balance_sum"),
            F.count("balance").alias("balances"),
        )
    )


def _mean_balance() -> Column:
    return decimal_divide(F.sum("balance_sum"), F.sum("balances"), MONEY)


def _account_holders(bank: BankTables) -> DataFrame:
    return _aggregate_balances(bank, "customer_id").join(
        bank.table("customers"), "customer_id"
    )


def _loans_by_status(bank: BankTables) -> DataFrame:
    """Aggregate loans by status, excluding unknown statuses."""
    status_totals = (
        bank.table("loans")
        .groupBy("loan_status_id")
        .agg(
            F.count("*").alias("loans"),
            F.sum("principal_amount").alias("principal"),
            F.sum("interest_rate").alias("rate_sum"),
            F.count("interest_rate").alias("rates"),
        )
    )
    return status_totals.join(bank.table("loan_statuses"), "loan_status_id")


def _percent_of_table(count: str, table: DataFrame) -> Column:
    """Express a count as a percentage of all table rows, including those in no reported group."""
    return percentage(count, table.agg(F.count("*")).scalar(), _PERCENT)


def portfolio_overview(bank: BankTables) -> DataFrame:
    """Return holder and account counts with total and mean balance, excluding orphaned accounts."""
    return _account_holders(bank).agg(
        F.count("*").alias("nb_clients"),
        null_to_zero(F.sum("accounts")).alias("nb_comptes"),
        money_sum("balance_sum").alias("balance_totale"),
        _mean_balance().alias("balance_moyenne_compte"),
    )


def balance_by_type_status(bank: BankTables) -> DataFrame:
    """Return account counts and balances by account type and status, largest total first."""
    return (
        _aggregate_balances(bank, "account_type_id", "account_status_id")
        .join(bank.table("account_types"), "account_type_id")
        .join(bank.table("account_statuses"), "account_status_id")
        .withColumnsRenamed(
            {"type_name": "type_compte", "status_name": "statut_compte"}
        )
        .groupBy("type_compte", "statut_compte")
        .agg(
            F.sum("accounts").alias("nb_comptes"),
            money_sum("balance_sum").alias("balance_totale"),
            _mean_balance().alias("balance_moyenne"),
        )
        .orderBy(F.desc("balance_totale"))
    )


def account_status_share(bank: BankTables) -> DataFrame:
    """Return the percentage of accounts per status. The denominator includes unknown statuses."""
    return (
        _aggregate_balances(bank, "account_status_id")
        .join(bank.table("account_statuses"), "account_status_id")
        .groupBy(F.col("status_name").alias("statut_compte"))
        .agg(F.sum("accounts").alias("nb_comptes"))
        .withColumn(
            "pct_du_total", _percent_of_table("nb_comptes", bank.table("accounts"))
        )
        .orderBy(F.desc("nb_comptes"))
    )


def loan_portfolio(bank: BankTables) -> DataFrame:
    """Return count, principal, unweighted mean rate and percentage of loans per loan status."""
    mean_rate = percentage(F.sum("rate_sum"), F.sum("rates"), _PERCENT)
    return (
        _loans_by_status(bank)
        .groupBy(F.col("status_name").alias("statut_pret"))
        .agg(
            F.sum("loans").alias("nb_prets"),
            money_sum("principal").alias("encours_total"),
            mean_rate.alias("taux_interet_moyen_pct"),
        )
        .withColumn(
            "pct_du_portefeuille", _percent_of_table("nb_prets", bank.table("loans"))
        )
        .orderBy(F.desc("encours_total"))
    )


def npl_ratio(bank: BankTables) -> DataFrame:
    """Return the non-performing percentage of principal across loans with a known status."""
    npl_principal = null_to_zero(F.sum(F.when(is_non_performing(), F.col("principal"))))
    ratio = percentage(npl_principal, F.sum("principal"), MONEY_TOTAL)
    return _loans_by_status(bank).agg(ratio.alias("npl_ratio_pct"))


def monthly_transactions(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Return transaction count, total and mean amount per month."""
    metrics = ("nb_transactions", "montant_total", "montant_moyen")
    return totals.aggregate_by_month(
        cells or bank.table("transactions"), "mois", *metrics
    )


def transactions_by_type(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Return count, total and mean amount per transaction type, largest total first."""
    return (
        totals.subtotals(cells or bank.table("transactions"), "transaction_type_id")
        .join(bank.table("transaction_types"), "transaction_type_id")
        .groupBy(F.col("type_name").alias("type_transaction"))
        .agg(
            *totals.metric_aggregates(
                "nb_transactions", "montant_total", "montant_moyen"
            )
        )
        .orderBy(F.desc("montant_total"))
    )


def top_customers(bank: BankTables, count: int = 10) -> DataFrame:
    """Return the top customers by total balance, breaking ties by lowest id."""
    holders = _account_holders(bank).select(
        "customer_id",
        full_name().alias("client"),
        F.col("accounts").alias("nb_comptes"),
        F.col("balance_sum").alias("balance_totale"),
    )
    return holders.orderBy(F.desc("balance_totale"), "customer_id").limit(count)


def branch_performance(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Return transaction count, total and mean amount per branch name, largest total first."""
    metrics = ("nb_transactions", "montant_total", "montant_moyen")
    report = totals.aggregate_by_branch(
        cells or bank.table("transactions"), bank.table("branches"), *metrics
    )
    return report.orderBy(F.desc("montant_total"))


def fraud_rate(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Return the overall count, rate and amount of suspected fraud transactions."""
    metrics = (
        "nb_transactions",
        "nb_suspectes",
        "taux_fraude_pct",
        "montant_suspect_total",
    )
    report = totals.subtotals(cells or bank.scores).agg(
        *totals.metric_aggregates(*metrics)
    )
    return report.withColumnRenamed("nb_transactions", "total_transactions")


def rule_hits(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Count hits per rule in one scan, including hits on transactions not suspected of fraud."""
    counts = (null_to_zero(rule.label).alias(rule.label) for rule in RULES.values())
    hits = totals.subtotals(cells or bank.scores).select(*counts)
    return hits.unpivot([], None, "regle", "occurrences").orderBy(F.desc("occurrences"))


def top_risky_transactions(bank: BankTables, count: int = 10) -> DataFrame:
    """Return the top transactions by risk score, then amount, breaking ties by lowest id."""
    scored = bank.scores.select(
        "transaction_id",
        "account_origin_id",
        "account_destination_id",
        "amount",
        "transaction_date",
        "fraud_risk_score",
    )
    sort_order = [F.desc("fraud_risk_score"), F.desc("amount"), "transaction_id"]
    return scored.orderBy(*sort_order).limit(count)


def branch_risk(bank: BankTables, cells: DataFrame | None = None) -> DataFrame:
    """Return mean risk score and suspected fraud count per branch name, highest mean first."""
    metrics = ("score_risque_moyen", "nb_suspectes")
    report = totals.aggregate_by_branch(
        cells or bank.scores, bank.table("branches"), *metrics
    )
    return report.orderBy(F.desc("score_risque_moyen"))


def customer_segments(bank: BankTables) -> DataFrame:
    """Return account holder counts and balances by customer type. The mean is per account."""
    return (
        lookup_join(
            _account_holders(bank),
            bank.table("customer_types"),
            "customer_type_id",
            "inner",
        )
        .groupBy(F.col("type_name").alias("type_client"))
        .agg(
            F.count("*").alias("nb_clients"),
            money_sum("balance_sum").alias("balance_totale"),
            _mean_balance().alias("balance_moyenne"),
        )
        .orderBy(F.desc("balance_totale"))
    )


def new_accounts(bank: BankTables) -> DataFrame:
    """Count the accounts opened in each month, earliest first."""
    return (
        bank.table("accounts")
        .filter("opening_date is not null")
        .groupBy(month_label("opening_date").alias("mois_ouverture"))
        .agg(F.count("*").alias("nb_nouveaux_comptes"))
        .orderBy("mois_ouverture")
    )


class Kpi(NamedTuple):
    """A KPI definition: its compute function, key columns and whether it accepts ``cells``."""

    compute: Callable[..., DataFrame]
    keys: tuple[str, ...] = ()
    takes_cells: bool = False


KPIS: Mapping[str, Kpi] = {
    "kpi_portfolio_overview": Kpi(portfolio_overview),
    "kpi_balance_by_type_status": Kpi(
        balance_by_type_status, ("type_compte", "statut_compte")
    ),
    "kpi_account_status_share": Kpi(account_status_share, ("statut_compte",)),
    "kpi_loan_portfolio": Kpi(loan_portfolio, ("statut_pret",)),
    "kpi_npl_ratio": Kpi(npl_ratio),
    "kpi_monthly_transactions": Kpi(monthly_transactions, ("mois",), takes_cells=True),
    "kpi_transactions_by_type": Kpi(
        transactions_by_type, ("type_transaction",), takes_cells=True
    ),
    "kpi_top_customers": Kpi(top_customers, ("customer_id",)),
    "kpi_branch_performance": Kpi(
        branch_performance, ("branch_name",), takes_cells=True
    ),
    "kpi_fraud_rate": Kpi(fraud_rate, takes_cells=True),
    "kpi_rule_hits": Kpi(rule_hits, ("regle",), takes_cells=True),
    "kpi_top_risky_transactions": Kpi(top_risky_transactions, ("transaction_id",)),
    "kpi_branch_risk": Kpi(branch_risk, ("branch_name",), takes_cells=True),
    "kpi_customer_segments": Kpi(customer_segments, ("type_client",)),
    "kpi_new_accounts": Kpi(new_accounts, ("mois_ouverture",)),
}


def kpi_report(bank: BankTables) -> DataFrame:
    """Combine all fifteen KPIs in long format, with one row per KPI row and metric.

    Pass materialized bank tables so that every KPI reads the same snapshot and nothing is
    cleaned or scored more than once.
    """
    cells = stage(totals.report_cells(bank.scores), "kpi-cells")
    return union_all(
        _unpivot_kpi(name, kpi.compute(bank, *[cells] * kpi.takes_cells), kpi.keys)
        for name, kpi in KPIS.items()
    )


def _unpivot_kpi(name: str, kpi_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    numeric_columns = (
        field.name for field in kpi_df.schema if isinstance(field.dataType, NumericType)
    )
    metrics = [
        column
        for column in numeric_columns
        if column not in keys and not column.endswith("_id")
    ]
    first_key, second_key, *_ = *keys, "null", "null"
    wide_df = kpi_df.selectExpr(
        f"'{name}' as kpi",
        f"string({first_key}) as label_1",
        f"string({second_key}) as label_2",
        *(f"cast({metric} as decimal(31,3)) as {metric}" for metric in metrics),
    )
    return wide_df.unpivot(
        ["kpi", "label_1", "label_2"], metrics, "metric", "metric_value"
    )
