"""Transaction amount baselines, per origin account and bank-wide."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import ORIGIN
from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.numbers import null_to_zero
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.moments import moment_sums, with_statistics
from ledgerlens.operators.quantiles import estimated_quantiles, quantiles
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk import rules
from ledgerlens.schemas import MONEY
from ledgerlens.settings import DEFAULT_RULES, ScoringRules


class Baselines(NamedTuple):
    """Thresholds for the amount-outlier and night high-amount rules.

    Attributes:
        ceilings: The outlier threshold (``usual_ceiling``) for each origin account.
        high_amount: The night high-amount threshold; ``None`` when there are no amounts.
    """

    ceilings: DataFrame
    high_amount: Decimal | None


def account_baselines(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the amount count, mean, standard deviation and outlier threshold per account."""
    with_origin = transactions.filter(F.isnotnull(ORIGIN))
    moments = with_origin.groupBy(ORIGIN).agg(
        F.count("*").alias("transaction_count"),
        F.max("amount").alias("highest_amount"),
        *moment_sums("amount"),
    )
    return with_statistics(moments, settings.outlier_sigmas, settings.outlier_min_count)


def compute_outlier_thresholds(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each account's upper bound for non-outliers, or null with insufficient history."""
    return account_baselines(transactions, settings).select(ORIGIN, "usual_ceiling")


def high_amount(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> Decimal | None:
    """Return the night rule threshold: a quantile of day and night amounts, floored to cents."""
    probabilities = [settings.high_amount_quantile]
    (threshold,) = quantiles(
        transactions, "amount", probabilities, settings.quantile_rank_error
    )
    return None if threshold is None else rules.floor_to_cents(threshold)


def account_amount_stats(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return amount statistics, the outlier threshold and the outlier count per origin account."""
    statistics = stage(account_baselines(transactions, settings), "baselines")
    thresholds = statistics.filter("highest_amount > usual_ceiling").select(
        ORIGIN, "usual_ceiling"
    )
    amounts = transactions.select("transaction_id", ORIGIN, "amount")
    outliers = lookup_join(amounts, thresholds, ORIGIN, "inner").filter(
        "amount > usual_ceiling"
    )
    return statistics.join(outliers.groupBy(ORIGIN).count(), ORIGIN, "left").select(
        ORIGIN,
        "transaction_count",
        "amount_count",
        "mean_amount",
        "std_amount",
        "outlier_limit",
        null_to_zero("count").alias("outlier_count"),
    )


def amount_quantiles(
    transactions: DataFrame, percent_levels: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute exact amount percentiles and count the night rule's hits at each as its threshold."""
    thresholds = quantiles(
        transactions, "amount", [level / 100 for level in percent_levels]
    )
    level_stats = (
        F.struct(
            F.lit(level).alias("percent_level"),
            F.lit(threshold).cast("double").alias("amount_limit"),
            F.count_if(rules.amount_above(threshold)).alias("rows_above"),
            F.count_if(rules.rule_night_high_amount(threshold)).alias(
                "night_rows_above"
            ),
        )
        for level, threshold in zip(percent_levels, thresholds)
    )
    return transactions.agg(F.array(*level_stats).alias("levels")).select(
        F.inline("levels")
    )


def monthly_quantile_estimates(
    transactions: DataFrame,
    percent_levels: Sequence[int] = (50, 90, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate monthly amount percentiles to monitor drift in the high-amount threshold."""
    estimates = estimated_quantiles(
        "amount", [level / 100 for level in percent_levels], accuracy
    )
    monthly = (
        transactions.dropna(subset=["transaction_date", "amount"])
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(F.count("*").alias("amount_count"), estimates.alias("estimates"))
    )
    by_level = F.map_from_arrays(F.lit(list(percent_levels)), "estimates")
    return monthly.select(
        "*", F.explode(by_level).alias("percent_level", "estimate")
    ).select(
        month_label("month").alias("annee_mois"),
        "percent_level",
        "amount_count",
        F.col("estimate").cast(MONEY).alias("amount_estimate"),
    )
