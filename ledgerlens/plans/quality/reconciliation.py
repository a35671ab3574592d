"""Reconcile the dashboard's monthly totals with the monthly summary view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.bank import BankTables
from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.numbers import money_sum, null_to_zero
from ledgerlens.operators.staging import stage
from ledgerlens.plans.reporting.totals import subtotals
from ledgerlens.plans.reporting.views import with_type_and_branch


def reconcile_monthly_totals(bank: BankTables) -> DataFrame:
    """Compare summary and dashboard metrics per month, with dropped and duplicated row counts.

    The summary counts every dated transaction once. The dashboard's fact view drops transactions
    with an unknown type or branch, and duplicates those whose branch id has two names.
    """
    dated = bank.scores.filter("transaction_date is not null")
    month = month_start("transaction_date").alias("month")
    subtotals_df = stage(
        subtotals(dated, month, "transaction_type_id", "branch_id"), "subtotals"
    )
    model = (
        with_type_and_branch(subtotals_df, bank)
        .groupBy("month")
        .agg(*_reconciliation_aggregates("model"))
    )
    summary = (
        _with_expected_fanout(subtotals_df, bank)
        .groupBy("month")
        .agg(
            *_reconciliation_aggregates("summary"),
            F.expr("sum(if(copies = 0, `rows`, 0)) as dropped_count"),
            F.expr("sum(greatest(copies - 1, 0) * `rows`) as extra_count"),
        )
    )
    return summary.join(model, "month", "left").select(
        month_label("month").alias("annee_mois"),
        "summary_count",
        "summary_amount",
        "summary_suspects",
        null_to_zero("model_count").alias("model_count"),
        "model_amount",
        null_to_zero("model_suspects").alias("model_suspects"),
        "dropped_count",
        "extra_count",
        F.expr("dropped_count = 0 and extra_count = 0 as is_reconciled"),
    )


def _reconciliation_aggregates(prefix: str) -> list[Column]:
    return [
        F.sum("rows").alias(f"{prefix}_count"),
        money_sum("amount_sum").alias(f"{prefix}_amount"),
        F.sum("suspects").alias(f"{prefix}_suspects"),
    ]


def _with_expected_fanout(subtotals_df: DataFrame, bank: BankTables) -> DataFrame:
    """Add each subtotal's expected join fan-out, computed independently of the fact view."""
    branch_counts = bank.table("branches").groupBy("branch_id").count()
    return (
        subtotals_df.join(
            bank.table("transaction_types"), "transaction_type_id", "left"
        )
        .join(branch_counts, "branch_id", "left")
        .withColumn(
            "copies",
            F.when(F.isnotnull("type_name"), null_to_zero("count")).otherwise(0),
        )
    )
