"""Incremental aggregates. Each adds a batch's inserted rows and subtracts its retracted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import ORIGIN
from ledgerlens.functions.columns import all_of
from ledgerlens.functions.numbers import null_to_zero
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.moments import MOMENTS, moment_terms, with_statistics
from ledgerlens.operators.profiling import count_issues
from ledgerlens.operators.ranges import near_keys_of
from ledgerlens.operators.staging import stage
from ledgerlens.plans.quality.report import fault_flags, raw_fault_counts
from ledgerlens.schemas import COUNT, DATE, KEY, MONEY_TOTAL, TEXT, TIMESTAMP
from ledgerlens.settings import DEFAULT_RULES
from ledgerlens.sources.journal import SIGN, added, taken_back
from ledgerlens.streaming.feed import LiveTable, MicroBatch


def _build_signed_sums(measures: Mapping[str, Column]) -> list[Column]:
    is_insert = F.col(SIGN) == 1
    return [
        F.sum(F.when(is_insert, col).otherwise(-col)).alias(name)
        for name, col in measures.items()
    ]


def _build_sums(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _get_affected_rows(
    current_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in ``delta_df``, using a null-safe join."""
    current_df = current_df.filter(near_keys_of(delta_df, keys[0]))
    join_condition = all_of(current_df[key].eqNullSafe(delta_df[key]) for key in keys)
    return stage(
        current_df.join(delta_df, join_condition, "left_semi"), "touched-totals"
    )


def _build_upsert_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Retract the old totals and insert the new ones, dropping groups with no transactions left."""
    return union_all(
        [taken_back(old_df), added(new_df.filter("transaction_count > 0"))]
    )


class BranchDailyTotals(LiveTable):
    """Transaction totals per branch and calendar day. Late rows count toward their event date."""

    name = "branch_daily_totals"
    keys = ("branch_id", "date_key")
    layout = {
        "branch_id": KEY,
        "date_key": DATE,
        "transaction_count": COUNT,
        "night_count": COUNT,
        "amount_count": COUNT,
        "total_amount": MONEY_TOTAL,
    }

    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        measures = {
            "transaction_count": F.lit(1),
            "night_count": F.col("is_night").cast("int"),
            "amount_count": F.isnotnull("amount").cast("int"),
            "total_amount": F.col("amount"),
        }
        dated_df = batch.changes.filter("transaction_date is not null")
        date_key = F.to_date("transaction_date").alias("date_key")
        delta_df = dated_df.groupBy("branch_id", date_key).agg(
            *_build_signed_sums(measures)
        )
        if batch.is_first:
            return added(delta_df)
        old_df = _get_affected_rows(current_df, delta_df, self.keys)
        return _build_upsert_changes(
            old_df,
            union_all([old_df, delta_df])
            .groupBy(*self.keys)
            .agg(*_build_sums(measures)),
        )

    def present(self, current_df: DataFrame) -> DataFrame:
        total = F.when(F.col("amount_count") > 0, F.col("total_amount"))
        return current_df.withColumn("total_amount", total).drop("amount_count")


class AccountBaselines(LiveTable):
    """Amount statistics per origin account, computed from exact sums to avoid rounding drift."""

    name = "account_baselines"
    keys = (ORIGIN,)
    layout = {
        ORIGIN: KEY,
        "transaction_count": COUNT,
        **MOMENTS,
        "last_transaction": TIMESTAMP,
    }

    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        measures = {"transaction_count": F.lit(1), **moment_terms("amount")}
        delta_df = (
            batch.changes.filter(F.isnotnull(ORIGIN))
            .groupBy(ORIGIN)
            .agg(
                *_build_signed_sums(measures),
                F.expr(
                    f"max(if({SIGN} = 1, transaction_date, null)) as last_transaction"
                ),
                F.expr(
                    f"max(if({SIGN} = -1, transaction_date, null)) as last_displaced"
                ),
            )
        )
        if batch.is_first:
            return added(delta_df)
        old_df = _get_affected_rows(current_df, delta_df, self.keys)
        max_timestamps = [
            F.max(name).alias(name) for name in ("last_transaction", "last_displaced")
        ]
        new_df = (
            union_all([old_df, delta_df])
            .groupBy(ORIGIN)
            .agg(*_build_sums(measures), *max_timestamps)
        )
        return _build_upsert_changes(
            old_df,
            self._with_true_latest(stage(new_df, "baselines"), batch.transactions),
        )

    def present(self, current_df: DataFrame) -> DataFrame:
        sigmas = DEFAULT_RULES.outlier_sigmas
        min_count = DEFAULT_RULES.outlier_min_count
        return with_statistics(current_df, sigmas, min_count).select(
            ORIGIN, "amount_count", "mean_amount", "std_amount", "last_transaction"
        )

    @staticmethod
    def _with_true_latest(totals_df: DataFrame, transactions: DataFrame) -> DataFrame:
        """Recompute ``last_transaction`` where its row was retracted, since max is not invertible."""
        is_stale = F.expr("last_displaced >= last_transaction")
        stale_accounts = totals_df.filter(is_stale).select(ORIGIN)
        if stale_accounts.isEmpty():
            return totals_df
        history_df = lookup_join(transactions, stale_accounts, ORIGIN, "inner")
        recomputed_df = history_df.groupBy(ORIGIN).agg(
            F.max("transaction_date").alias("found")
        )
        last_transaction = F.when(is_stale, F.col("found")).otherwise(
            F.col("last_transaction")
        )
        return totals_df.join(recomputed_df, ORIGIN, "left").withColumn(
            "last_transaction", last_transaction
        )


class QualityCounters(LiveTable):
    """The quality report's transaction issue counts, plus rows read. Requires a feed with ``accounts``."""

    name = "quality_counters"
    keys = ("issue",)
    layout = {"issue": TEXT, "issue_count": COUNT}

    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        raw_aggs = {
            "rows_read": F.count("*"),
            "duplicate_keys": F.count("*"),
            **raw_fault_counts("transactions", batch.cut_off, batch.dates),
        }
        change_aggs = {
            issue: null_to_zero(F.sum(F.col(flag).cast("int") * F.col(SIGN)))
            for issue, flag in fault_flags("transactions").items()
        }
        change_aggs["duplicate_keys"] = -null_to_zero(F.sum(SIGN))
        count_dfs = [
            current_df,
            count_issues(batch.raw, raw_aggs),
            count_issues(batch.changes, change_aggs),
        ]
        totals_df = (
            union_all(count_dfs).groupBy("issue").agg(*_build_sums(["issue_count"]))
        )
        return union_all([taken_back(current_df), added(totals_df)])
