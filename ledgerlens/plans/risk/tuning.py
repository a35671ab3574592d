"""Analyses for tuning the fraud rules: what-if scoring, alert volume and rule overlap."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.concurrency import map_concurrently
from ledgerlens.fields import ORIGIN, SCORE
from ledgerlens.functions.dates import month_label, month_start
from ledgerlens.functions.numbers import safe_divide, money_sum, null_to_zero
from ledgerlens.operators.dedup import top_n_per_group
from ledgerlens.operators.joins import union_all
from ledgerlens.plans.risk import rules
from ledgerlens.plans.risk.baselines import high_amount, compute_outlier_thresholds
from ledgerlens.plans.risk.velocity import account_timelines, null_if_unknown_origin
from ledgerlens.schemas import MONEY_TOTAL
from ledgerlens.settings import DEFAULT_RULES, ScoringRules


def score_variants(
    transactions: DataFrame, origins: DataFrame, variants: Mapping[str, ScoringRules]
) -> DataFrame:
    """Add ``<name>_score`` and ``<name>_verdict`` for each settings variant, in one shuffle."""
    night_thresholds = map_concurrently(
        transactions.sparkSession,
        variants,
        lambda name: high_amount(transactions, variants[name]),
    )
    lags = {
        f"{name}_burst": settings.burst_max_count for name, settings in variants.items()
    }
    timelines = account_timelines(transactions, lags).with_group_columns(origins)
    scores, verdicts = {}, {}
    for name, settings in variants.items():
        threshold_column = f"{name}_ceiling"
        outlier_thresholds = compute_outlier_thresholds(transactions, settings).toDF(
            ORIGIN, threshold_column
        )
        timelines = timelines.with_group_columns(outlier_thresholds)
        flags = rules.rule_flags(
            settings, night_thresholds[name], threshold_column, f"{name}_burst"
        )
        scores[f"{name}_score"] = rules.risk_score(
            flags, settings.weights, settings.cap
        )
        verdicts[f"{name}_verdict"] = rules.flag_suspected(
            f"{name}_score", settings.threshold
        )
    rule_inputs = timelines.rows.withColumns(
        {lag: null_if_unknown_origin(lag) for lag in lags}
    )
    scored = rule_inputs.withColumns(scores).withColumns(verdicts)
    return scored.select(*transactions.columns, *scores, *verdicts)


def changed_verdicts(
    transactions: DataFrame, origins: DataFrame, old: ScoringRules, new: ScoringRules
) -> DataFrame:
    """Return the transactions whose verdict differs between the ``old`` and ``new`` settings."""
    scored = score_variants(transactions, origins, {"old": old, "new": new})
    return scored.filter("old_verdict != new_verdict").select(
        "transaction_id",
        "amount",
        "old_score",
        "new_score",
        "old_verdict",
        "new_verdict",
    )


def threshold_sweep(scored: DataFrame, step: int = 5, cap: int = 100) -> DataFrame:
    """Compute the alert count, rate, amount and account count for thresholds from 0 to ``cap``.

    Rows are pre-aggregated by score, with each account counted once at its maximum score, so only
    a few subtotals need to be compared with the thresholds.
    """
    per_account = scored.groupBy(ORIGIN, SCORE).agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    max_score = F.max(SCORE).over(Window.partitionBy(ORIGIN))
    per_score = (
        per_account.withColumn(
            "is_highest", F.isnotnull(ORIGIN) & (F.col(SCORE) == max_score)
        )
        .groupBy(SCORE)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("amount").alias("amount"),
            F.count_if("is_highest").alias("accounts"),
        )
    )
    # The placeholder row keeps every threshold in the result when there are no transactions.
    exploded = union_all(
        [per_score, scored.sparkSession.range(1, numPartitions=1)]
    ).withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(cap), F.lit(step))))

    def sum_over_alerts(column: str) -> Column:
        return null_to_zero(
            F.sum(F.when(F.col(SCORE) >= F.col("threshold"), F.col(column)))
        )

    sweep = exploded.groupBy("threshold").agg(
        sum_over_alerts("rows").alias("alert_count"),
        safe_divide(sum_over_alerts("rows"), F.sum("rows")).alias("alert_rate"),
        sum_over_alerts("amount").cast(MONEY_TOTAL).alias("alert_amount"),
        sum_over_alerts("accounts").alias("account_count"),
    )
    return sweep.orderBy("threshold")


def rule_combinations(scored: DataFrame) -> DataFrame:
    """Summarize the score, volume and account count for each combination of fired rules."""
    flags = [rule.column for rule in rules.RULES.values()]
    combinations = scored.groupBy(*flags, SCORE, "is_suspected_fraud").agg(
        F.count("*").alias("transaction_count"),
        money_sum("amount").alias("total_amount"),
        F.count_distinct(ORIGIN).alias("account_count"),
    )
    return combinations.select(rules.fired_rules().alias("fired_rules"), "*").drop(
        *flags
    )


def monthly_rule_impact(
    scored: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count hits, hits on suspect transactions and decisive hits per month and rule.

    A hit is decisive if the transaction would not be suspect without it. A rule that fires often
    but is rarely decisive adds review effort and changes few verdicts.
    """
    flags = rules.stored_flags()
    dated = scored.filter("transaction_date is not null")
    with_points = dated.withColumn(
        "points", rules.sum_rule_weights(flags, settings.weights)
    )

    def aggregate_impact(name: str) -> Column:
        is_suspect_hit = flags[name] & rules.is_suspect()
        depends_on_rule = F.col("points") - settings.weights[name] < settings.threshold
        return F.struct(
            F.lit(rules.RULES[name].label).alias("regle"),
            F.count_if(flags[name]).alias("hit_count"),
            safe_divide(F.count_if(flags[name]), F.count("*")).alias("hit_rate"),
            F.count_if(is_suspect_hit).alias("suspect_count"),
            F.count_if(is_suspect_hit & depends_on_rule).alias("decisive_count"),
        )

    by_month = with_points.groupBy(month_start("transaction_date").alias("month"))
    impacts = by_month.agg(F.array(*map(aggregate_impact, flags)).alias("rules"))
    return impacts.select(month_label("month").alias("annee_mois"), F.inline("rules"))


def review_sample(scored: DataFrame, rows_per_score: int = 50) -> DataFrame:
    """Draw a weighted sample, stratified by score, for manual review of the rules.

    Rows are selected by the SHA-256 digest of their id, so an auditor can reproduce the sample
    with any tool. The weights sum to the number of transactions.

    Args:
        scored: Read twice, so it should be stored or staged.
    """
    rows = scored.select("transaction_id", "amount", SCORE, "is_suspected_fraud")
    hashed = rows.withColumn(
        "draw", F.sha2(F.col("transaction_id").cast("string"), 256)
    )
    sample = top_n_per_group(hashed, [SCORE], ["draw"], rows_per_score)
    stratum_sizes = rows.groupBy(SCORE).agg(F.count("*").alias("stratum_size"))
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(rows_per_score)))
    return sample.join(stratum_sizes, SCORE).select(
        *rows.columns, "stratum_size", weight.alias("sample_weight")
    )
