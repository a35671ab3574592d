"""Suspected fraud reports for investigators, by branch and by customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.bank import BankTables
from ledgerlens.fields import ORIGIN
from ledgerlens.functions.numbers import money_sum, null_to_zero
from ledgerlens.functions.text import full_name
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.ordered import OrderedGroups, running_sum
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk.credit import is_non_performing
from ledgerlens.plans.risk.rules import fired_rules, is_suspect


def suspect_case_list(bank: BankTables) -> DataFrame:
    """Rank suspect transactions within each branch, adding the fired rules and the customer.

    Rows are ranked by score descending, amount descending, then id ascending. Transactions with
    an unknown account or owner are retained with null customer columns.
    """
    detail_columns = [ORIGIN, "transaction_date", "amount", "fraud_risk_score"]
    suspects = bank.scores.filter(is_suspect()).select(
        "transaction_id",
        "branch_id",
        *detail_columns,
        fired_rules().alias("fired_rules")
    )
    suspects = stage(suspects, "suspects")
    sort_keys = {
        "lower_score": -F.col("fraud_risk_score"),
        "lacks_amount": F.isnull("amount"),
        "lower_amount": -F.col("amount"),
    }
    ranked = OrderedGroups.of(
        suspects.withColumns(sort_keys), ["branch_id"], [*sort_keys, "transaction_id"]
    ).with_running({"branch_rank": running_sum(F.lit(1))})

    names = bank.table("customers").select(
        "customer_id", full_name().alias("customer_name")
    )
    accounts = bank.table("accounts").select(
        F.col("account_id").alias(ORIGIN), "customer_id"
    )
    owners = lookup_join(accounts, names, "customer_id", "inner")
    return lookup_join(ranked.rows, owners, ORIGIN, skewed_like=suspects).select(
        "transaction_id",
        "branch_id",
        "branch_rank",
        ORIGIN,
        "customer_id",
        "customer_name",
        "transaction_date",
        "amount",
        "fraud_risk_score",
        "fired_rules",
    )


def customer_risk_exposure(bank: BankTables) -> DataFrame:
    """Summarize deposits, loans, non-performing loans and suspected fraud per customer.

    Loans and transactions are pre-aggregated by account to avoid join fan-out and skew from
    high-volume accounts.
    """
    loans = lookup_join(
        bank.table("loans"), bank.table("loan_statuses"), "loan_status_id"
    )
    loan_totals = loans.groupBy("account_id").agg(
        F.sum("principal_amount").alias("principal"),
        F.sum(F.when(is_non_performing(), F.col("principal_amount"))).alias(
            "bad_principal"
        ),
    )
    transaction_stats = bank.scores.groupBy(F.col(ORIGIN).alias("account_id")).agg(
        F.count("*").alias("transactions"),
        F.count_if(is_suspect()).alias("suspects"),
        F.sum(F.when(is_suspect(), F.col("amount"))).alias("suspect_money"),
        F.max("fraud_risk_score").alias("top_score"),
    )
    accounts = (
        bank.table("accounts")
        .join(loan_totals, "account_id", "left")
        .join(transaction_stats, "account_id", "left")
    )
    customers = bank.table("customers").select(
        "customer_id", F.lit(True).alias("is_known")
    )
    exposure = (
        union_all([accounts, customers])
        .groupBy("customer_id")
        .agg(
            F.count("account_id").alias("account_count"),
            null_to_zero(money_sum("balance")).alias("total_balance"),
            null_to_zero(money_sum("principal")).alias("loan_principal"),
            null_to_zero(money_sum("bad_principal")).alias("non_performing_principal"),
            null_to_zero(F.sum("transactions")).alias("transaction_count"),
            null_to_zero(F.sum("suspects")).alias("suspect_count"),
            null_to_zero(money_sum("suspect_money")).alias("suspect_amount"),
            F.max("top_score").alias("max_risk_score"),
            F.bool_or("is_known").alias("is_known"),
        )
    )
    return exposure.filter("is_known").drop("is_known")
