"""Queries for fraud rule inputs and analyses, on raw Parquet tables or a previous run's output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk import baselines, cases, outliers, scoring, tuning, velocity
from ledgerlens.settings import ScoringRules

# Trial settings to compare with the defaults: tighter rule limits and a higher score threshold.
TRIAL_RULES = ScoringRules(
    weights={
        "amount_outlier": 30,
        "night_high_amount": 20,
        "self_transfer": 10,
        "burst": 25,
    },
    outlier_min_count=10,
    outlier_sigmas=2.5,
    high_amount_quantile=0.95,
    burst_max_count=3,
    burst_minutes=30,
    drain_ratio=0.8,
    threshold=55,
)


def account_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount statistics and the outlier threshold for each origin account."""
    bank = load_bank_tables(spark, data_dir)
    return baselines.account_amount_stats(bank.history, bank.rules)


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles and count the transactions above each."""
    return baselines.amount_quantiles(load_bank_tables(spark, data_dir).history)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each month's amounts."""
    return baselines.monthly_quantile_estimates(
        load_bank_tables(spark, data_dir).table("transactions")
    )


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive transactions for each account."""
    return velocity.transaction_gaps(load_bank_tables(spark, data_dir).history)


def trailing_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling transaction count over a trailing one-hour window."""
    return velocity.trailing_counts(
        load_bank_tables(spark, data_dir).history, minutes=60
    )


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize burst rule hits into one row per episode."""
    bank = load_bank_tables(spark, data_dir)
    return velocity.burst_episodes(bank.history, bank.rules)


def likely_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate payments: same accounts and amount, different id, within 10 minutes."""
    return velocity.likely_double_payments(load_bank_tables(spark, data_dir).history)


def prior_history_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point-in-time amount outliers using only each account's prior history."""
    bank = load_bank_tables(spark, data_dir)
    return outliers.prior_history_outliers(bank.history, bank.rules)


def trimmed_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by iterative trimming, including those masked by a larger amount."""
    bank = load_bank_tables(spark, data_dir)
    return outliers.trimmed_outliers(bank.history, bank.rules)


def approx_score_transactions(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Score transactions with an approximate night rule threshold; all other rules are exact."""
    bank = load_bank_tables(spark, data_dir)
    settings = replace(bank.rules, quantile_rank_error=rank_error)
    return scoring.score_with_estimated_limit(bank.history, bank.origins, settings)


def rescore_with_settings(
    spark: SparkSession, data_dir: str, trial: ScoringRules = TRIAL_RULES
) -> DataFrame:
    """Return the transactions whose verdict would change under the ``trial`` settings."""
    bank = load_bank_tables(spark, data_dir)
    return tuning.changed_verdicts(bank.history, bank.origins, bank.rules, trial)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume at score thresholds from 0 to 100."""
    return tuning.threshold_sweep(load_bank_tables(spark, data_dir).scores)


def rule_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which rules fire together and which combinations flag suspected fraud."""
    return tuning.rule_combinations(load_bank_tables(spark, data_dir).scores)


def monthly_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's monthly hits and the verdicts that depend on it."""
    bank = load_bank_tables(spark, data_dir)
    return tuning.monthly_rule_impact(bank.scores, bank.rules)


def review_sample_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified audit sample of up to 50 transactions per score."""
    scores = load_bank_tables(spark, data_dir).scores
    verdicts = scores.select(
        "transaction_id", "amount", "fraud_risk_score", "is_suspected_fraud"
    )
    return tuning.review_sample(stage(verdicts, "verdicts"))


def suspect_case_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suspect transactions within each branch, adding the fired rules and the customer."""
    return cases.suspect_case_list(load_bank_tables(spark, data_dir))


def customer_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deposits, loans, non-performing loans and suspected fraud per customer."""
    return cases.customer_risk_exposure(load_bank_tables(spark, data_dir))
