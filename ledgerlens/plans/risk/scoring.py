"""Transaction scoring: compute the rule inputs and apply the fraud rules.

The burst window runs on a narrow projection, with hot accounts split into slices to limit skew.
The results are then joined back to the full-width rows, which are shuffled at most once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.concurrency import run_concurrently
from ledgerlens.fields import EVIDENCE_COLUMNS, ID, ORIGIN, TIME
from ledgerlens.functions.numbers import null_to_zero
from ledgerlens.operators.gathering import join_and_cluster_by_group
from ledgerlens.operators.joins import lookup_join, lookup_join_all
from ledgerlens.operators.moments import is_outlier, moment_terms
from ledgerlens.operators.ordered import OrderedGroups
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk import rules
from ledgerlens.plans.risk.baselines import (
    Baselines,
    high_amount,
    compute_outlier_thresholds,
)
from ledgerlens.plans.risk.velocity import (
    account_timelines,
    burst_hits,
    null_if_unknown_origin,
)
from ledgerlens.schemas import MONEY, SCORE_COLUMNS
from ledgerlens.settings import DEFAULT_RULES, ScoringRules


def origin_accounts(accounts: DataFrame, account_statuses: DataFrame) -> DataFrame:
    """Return each account's current balance and status, aliased as origin account columns."""
    return lookup_join(accounts, account_statuses, "account_status_id").select(
        F.col("account_id").alias("account_origin_id"),
        F.col("balance").alias("origin_balance"),
        F.col("account_status_id").alias("origin_status_id"),
        F.col("status_name").alias("origin_status"),
    )


def score_transactions(
    transactions: DataFrame, origins: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score cleaned transactions against baselines computed from the same transactions.

    Undated, future-dated and orphan rows are also scored and included in the baselines.

    Args:
        transactions: Read several times, so it should be stored or staged.
        origins: The result of ``origin_accounts``.

    Returns:
        The input rows with the rule flags, origin balance and status, score and verdict.
    """
    if _is_narrow(transactions):
        return _score_with_inline_baselines(transactions, origins, settings)
    night_threshold, outlier_thresholds = run_concurrently(
        transactions.sparkSession,
        lambda: high_amount(transactions, settings),
        lambda: stage(compute_outlier_thresholds(transactions, settings), "ceilings"),
    )
    return score_against_baselines(
        transactions, origins, Baselines(outlier_thresholds, night_threshold), settings
    )


def score_by_month(
    transactions: DataFrame, origins: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """``score_transactions`` with each month's rows together, so storing needs no more shuffle."""
    scored = score_transactions(
        transactions.select(*EVIDENCE_COLUMNS), origins, settings
    )
    return join_and_cluster_by_group(
        transactions, scored, ID, null_to_zero(F.year(TIME) * 12 + F.month(TIME))
    )


def score_against_baselines(
    transactions: DataFrame,
    origins: DataFrame,
    baselines: Baselines,
    settings: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score like ``score_transactions``, but against baselines that were drawn elsewhere."""
    rows = _with_rule_inputs(transactions, origins, baselines.ceilings, settings)
    flags = rules.rule_flags(settings, baselines.high_amount)
    return _with_flags_and_score(rows, flags, settings).select(
        *transactions.columns, *SCORE_COLUMNS
    )


def _score_with_inline_baselines(
    transactions: DataFrame, origins: DataFrame, settings: ScoringRules
) -> DataFrame:
    """Score narrow rows, reusing the burst window's partitioning to aggregate amounts by account.

    In a large bank few accounts repeat within a task, so map-side aggregation saves little and a
    separate aggregation would shuffle most rows again.
    """
    night_threshold, timelines = run_concurrently(
        transactions.sparkSession,
        lambda: high_amount(transactions, settings),
        lambda: _payer_timelines(transactions, origins, settings),
    )
    rows = _with_burst_start(timelines.with_sums(moment_terms("amount")))
    outlier_flag = is_outlier(
        "amount", settings.outlier_sigmas, settings.outlier_min_count
    )
    flags = rules.rule_flags(settings, night_threshold) | {
        "amount_outlier": F.isnotnull(ORIGIN) & outlier_flag
    }
    return _with_flags_and_score(rows, flags, settings).select(
        *transactions.columns, *SCORE_COLUMNS
    )


def stage_bursts(transactions: DataFrame, settings: ScoringRules) -> DataFrame:
    """Stage the id, origin account and ``burst_start`` of transactions that fire the burst rule."""
    hits = burst_hits(transactions.select(ID, ORIGIN, TIME), settings)
    return stage(hits.select(ID, ORIGIN, "burst_start"), "bursts")


def _with_rule_inputs(
    transactions: DataFrame,
    origins: DataFrame,
    outlier_thresholds: DataFrame,
    settings: ScoringRules,
) -> DataFrame:
    """Add origin account columns and ``burst_start``; narrow rows share one shuffle for both."""
    if not _is_narrow(transactions):
        bursts = stage_bursts(transactions, settings)
        return lookup_join_all(
            transactions,
            ORIGIN,
            ID,
            [(origins, []), (outlier_thresholds, []), (bursts, [ID])],
        )
    timelines = _payer_timelines(transactions, origins, settings)
    return _with_burst_start(timelines.with_group_columns(outlier_thresholds))


def _is_narrow(transactions: DataFrame) -> bool:
    return set(transactions.columns) <= set(EVIDENCE_COLUMNS)


def _payer_timelines(
    transactions: DataFrame, origins: DataFrame, settings: ScoringRules
) -> OrderedGroups:
    timelines = account_timelines(
        transactions, {"burst_start": settings.burst_max_count}
    )
    return timelines.with_group_columns(origins)


def _with_burst_start(timelines: OrderedGroups) -> DataFrame:
    return timelines.rows.withColumn(
        "burst_start", null_if_unknown_origin("burst_start")
    )


def _with_flags_and_score(
    rows: DataFrame, flags: Mapping[str, Column], settings: ScoringRules
) -> DataFrame:
    flagged = rows.withColumns(
        {rules.RULES[name].column: flag for name, flag in flags.items()}
    )
    return with_score(flagged, settings)


def with_score(flagged: DataFrame, settings: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Compute the score and verdict from the rule flags. Only this step depends on the weights."""
    score = rules.risk_score(rules.stored_flags(), settings.weights, settings.cap)
    verdict = rules.flag_suspected("fraud_risk_score", settings.threshold)
    return flagged.withColumn("fraud_risk_score", score).withColumn(
        "is_suspected_fraud", verdict
    )


def score_with_estimated_limit(
    transactions: DataFrame, origins: DataFrame, settings: ScoringRules
) -> DataFrame:
    """Score transactions, adding the night rule threshold and the points from the other rules.

    The threshold is approximate when ``quantile_rank_error`` is set; the extra columns show which
    results depend on the approximation.
    """
    night_threshold = high_amount(transactions, settings)
    baselines = Baselines(
        compute_outlier_thresholds(transactions, settings), night_threshold
    )
    other_flags = rules.stored_flags()
    del other_flags["night_high_amount"]
    return score_against_baselines(transactions, origins, baselines, settings).select(
        "transaction_id",
        "amount",
        "is_night",
        rules.sum_rule_weights(other_flags, settings.weights).alias("other_points"),
        F.lit(night_threshold).cast(MONEY).alias("amount_limit"),
        "fraud_risk_score",
        "is_suspected_fraud",
    )
