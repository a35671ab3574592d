"""Datasets for the dashboard's cards, gauge, heatmap, map and trend charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.bank import BankTables
from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.numbers import decimal_literal, money_sum
from ledgerlens.operators.staging import stage
from ledgerlens.plans.dashboard import measures
from ledgerlens.plans.dashboard.model import DashboardModel
from ledgerlens.plans.dashboard.periods import period_amounts
from ledgerlens.plans.reporting.calendar import dim_date
from ledgerlens.plans.reporting.totals import subtotals
from ledgerlens.plans.reporting.views import enrich_customers, with_type_and_branch

# The fraud gauge is orange from 0.5% to 2% inclusive, green below and red above.
ORANGE_MIN_RATE = 0.005
ORANGE_MAX_RATE = 0.02

# Maps each slicer column to the flag indicating whether a subtotal is grouped by it.
SLICERS = {
    "annee_mois": "by_month",
    "agence": "by_branch",
    "type_transaction": "by_type",
}

TRANSACTION_MEASURES = (
    "transaction_count",
    "total_amount",
    "average_amount",
    "suspect_count",
    "fraud_rate",
    "suspect_amount",
    "average_risk_score",
)

# 2^13 registers per HyperLogLog sketch give a standard error of about 1.2%.
_SKETCH_BITS = 13


def overview_cards(model: DashboardModel) -> DataFrame:
    """Return the four KPIs shown at the top of the overview page."""
    return model.evaluate(
        ["total_balance", "customer_count", "account_count", "transaction_count"]
    )


def fraud_rate_band(suspect_count: Column, transaction_count: Column) -> Column:
    """Return the gauge colour for the unrounded fraud rate, or null with no transactions."""
    return (
        F.when(transaction_count == 0, None)
        .when(
            suspect_count < transaction_count * decimal_literal(ORANGE_MIN_RATE),
            "green",
        )
        .when(
            suspect_count <= transaction_count * decimal_literal(ORANGE_MAX_RATE),
            "orange",
        )
        .otherwise("red")
    )


def fraud_rate_bands(model: DashboardModel, by: Sequence[str] = ()) -> DataFrame:
    """Return the fraud rate and its colour band for each group."""
    rates = model.evaluate(["transaction_count", "suspect_count", "fraud_rate"], by)
    return rates.withColumn(
        "band", fraud_rate_band(rates.suspect_count, rates.transaction_count)
    )


def slicer_totals(model: DashboardModel) -> DataFrame:
    """Compute transaction measures by month, branch and type, including all subtotals.

    The cube runs on pre-aggregated rows to avoid expanding each transaction eight times.
    """
    base_measures = measures.resolve_base_measures(TRANSACTION_MEASURES)
    cube = (
        model.evaluate(base_measures, list(SLICERS))
        .cube(*SLICERS)
        .agg(
            *(
                (F.grouping(slicer) == 0).alias(flag)
                for slicer, flag in SLICERS.items()
            ),
            *(F.sum(name).alias(name) for name in base_measures),
        )
    )
    measure_cols = map(measures.measure_column, TRANSACTION_MEASURES)
    return cube.select(*SLICERS.values(), *SLICERS, *measure_cols)


def amount_trend(
    bank: BankTables, period_col: str, group_col: str, measure_names: Sequence[str]
) -> DataFrame:
    """Build a gap-filled time series of amounts per ``type_transaction`` or ``agence``.

    Equivalent to ``DashboardModel.evaluate``, but needs no scores and scans transactions once.
    """
    day = F.to_date("transaction_date").alias("date_key")
    preaggregated = subtotals(
        bank.table("transactions"), day, "transaction_type_id", "branch_id"
    )
    preaggregated = stage(preaggregated, "daily")
    daily = (
        with_type_and_branch(preaggregated, bank)
        .groupBy(group_col, "date_key")
        .agg(money_sum("amount_sum").alias("total_amount"))
    )
    calendar = dim_date(preaggregated, "date_key")
    amounts = period_amounts(
        daily,
        calendar,
        [group_col],
        [period_col],
        measures.resolve_base_measures(measure_names),
    )
    return amounts.select(
        period_col, group_col, *map(measures.measure_column, measure_names)
    )


def activity_heatmap(bank: BankTables) -> DataFrame:
    """Count and sum fact view rows with a non-null date by day of week (Monday is 0) and hour."""
    transactions = bank.table("transactions").filter("transaction_date is not null")
    time_aliases = {"transaction_dow": "day_of_week", "transaction_hour": "hour_of_day"}
    preaggregated = subtotals(
        transactions, *time_aliases, "transaction_type_id", "branch_id"
    ).withColumnsRenamed(time_aliases)
    return (
        with_type_and_branch(preaggregated, bank)
        .groupBy(*time_aliases.values())
        .agg(
            F.sum("rows").alias("transaction_count"),
            money_sum("amount_sum").alias("total_amount"),
        )
    )


def customers_by_location(bank: BankTables) -> DataFrame:
    """Return customer count and balance by country and city. Missing addresses form one group."""
    return (
        enrich_customers(bank)
        .groupBy("pays", "ville")
        .agg(
            F.count("*").alias("customer_count"),
            money_sum("balance_totale").alias("total_balance"),
        )
    )


def active_account_estimates(transactions: DataFrame) -> DataFrame:
    """Estimate the distinct origin account count per branch and month, with totals over each.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable. Totals merge the
    per-group sketches, so only sketches are shuffled.
    """
    non_null = transactions.dropna(
        subset=["account_origin_id", "branch_id", "transaction_date"]
    )
    sketches = non_null.groupBy(
        "branch_id", month_start("transaction_date").alias("month")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("account_origin_id", _SKETCH_BITS).alias("accounts"),
    )
    cube = sketches.cube("branch_id", "month").agg(
        F.sum("rows").alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("account_estimate"),
    )
    return cube.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "annee_mois"
    )
