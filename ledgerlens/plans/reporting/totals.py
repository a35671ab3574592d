"""Additive transaction subtotals and the report metrics derived from them.

Reports group by name, but transactions only store ids. Pre-aggregating by id means that only a
few subtotal rows are joined to the dimension tables, rather than every transaction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.numbers import (
    money_sum,
    null_to_zero,
    percentage,
    decimal_divide,
)
from ledgerlens.plans.risk.rules import RULES
from ledgerlens.schemas import MONEY

_AMOUNT_SUBTOTALS = {
    "rows": "count(*)",
    "amount_sum": "sum(amount)",
    "amounts": "count(amount)",
}
_RISK_SUBTOTALS = {
    "suspects": "count_if(is_suspected_fraud = 1)",
    "suspect_sum": "sum(if(is_suspected_fraud = 1, amount, null))",
    "score_sum": "sum(fraud_risk_score)",
    **{rule.label: f"count_if({rule.column})" for rule in RULES.values()},
}

_METRICS = {
    "nb_transactions": lambda: null_to_zero(F.sum("rows")),
    "montant_total": lambda: money_sum("amount_sum"),
    "montant_moyen": lambda: decimal_divide(
        F.sum("amount_sum"), F.sum("amounts"), MONEY
    ),
    "nb_suspectes": lambda: null_to_zero(F.sum("suspects")),
    "taux_fraude_pct": lambda: percentage(
        F.sum("suspects"), F.sum("rows"), "decimal(9,3)"
    ),
    "score_risque_moyen": lambda: decimal_divide(
        F.sum("score_sum"), F.sum("rows"), "decimal(9,2)"
    ),
    "montant_suspect_total": lambda: null_to_zero(money_sum("suspect_sum")),
}


def subtotals(transactions: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute counts and sums by key, including risk subtotals only if the input is scored.

    Also accepts finer-grained subtotals, such as ``report_cells``, and rolls them up.
    """
    agg_exprs = {**_AMOUNT_SUBTOTALS, **_RISK_SUBTOTALS}
    if "rows" in transactions.columns:
        agg_exprs = {
            name: f"sum(`{name}`)" for name in agg_exprs if name in transactions.columns
        }
    elif "fraud_risk_score" not in transactions.columns:
        agg_exprs = _AMOUNT_SUBTOTALS
    return transactions.groupBy(*keys).agg(
        *(F.expr(f"{agg_expr} as `{name}`") for name, agg_expr in agg_exprs.items())
    )


def report_cells(scored: DataFrame) -> DataFrame:
    """Pre-aggregate by month, type and branch, the grain that all transaction totals roll up from."""
    month = month_start("transaction_date").alias("transaction_date")
    return subtotals(scored, month, "transaction_type_id", "branch_id")


def metric_aggregates(*metrics: str) -> list[Column]:
    """Return aggregate expressions that compute the given metrics from ``subtotals``."""
    return [_METRICS[metric]().alias(metric) for metric in metrics]


def aggregate_by_month(
    transactions: DataFrame, month_alias: str, *metrics: str
) -> DataFrame:
    """Compute the given metrics per month, earliest first, excluding undated transactions."""
    dated = transactions.filter("transaction_date is not null")
    monthly_subtotals = subtotals(dated, month_start("transaction_date").alias("month"))
    report = monthly_subtotals.groupBy("month").agg(*metric_aggregates(*metrics))
    return report.select(month_label("month").alias(month_alias), *metrics).orderBy(
        month_alias
    )


def aggregate_by_branch(
    transactions: DataFrame, branches: DataFrame, *metrics: str
) -> DataFrame:
    """Compute the given metrics per branch name.

    Branches with the same name are grouped together, an id with two names is counted under both,
    and unknown ids are excluded.
    """
    branch_subtotals = subtotals(transactions, "branch_id").join(branches, "branch_id")
    return branch_subtotals.groupBy("branch_name").agg(*metric_aggregates(*metrics))
