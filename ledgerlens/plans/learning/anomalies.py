"""Unsupervised detection of transactions that deviate from their account's baseline.

The baseline covers four features: amount, time of day, transaction type and branch. For each
feature, a transaction's surprisal is the negative log probability of a value at least as unusual
for that account. The anomaly score is the sum of the four surprisals (Fisher's method), so a
score of 7 means that the product of the four probabilities is about 0.001.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.concurrency import map_concurrently
from ledgerlens.fields import ID, ORIGIN, SCORE, TIME
from ledgerlens.functions.numbers import log_scale, null_to_zero
from ledgerlens.operators.joins import lookup_join_all
from ledgerlens.operators.ordered import OrderedGroups, running_sum
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk.rules import is_suspect

# Weight of the bank-wide amount prior, in rows. Smooths estimates for short account histories.
_PRIOR_ROWS = 5
# Model log amounts with a heavy-tailed Student's t so the amount cannot dominate the score.
_DEGREES_OF_FREEDOM = 8
_MIN_VARIANCE = 0.01
_HOURS_PER_SLOT = 4

# Default score threshold at or above which a transaction is reported.
DEFAULT_MIN_SCORE = 7.0

_OUTPUT_COLUMNS = [ID, ORIGIN, TIME, "amount", SCORE]


def anomaly_scores(scored: DataFrame) -> DataFrame:
    """Compute ``anomaly_score`` and ``main_reason`` for each transaction with an origin account."""
    categorical_features = {
        "time_of_day": F.floor(F.hour(TIME) / _HOURS_PER_SLOT),
        "transaction_type": F.col("transaction_type_id"),
        "branch": F.col("branch_id"),
    }
    features_df = scored.filter(F.isnotnull(ORIGIN)).select(
        *_OUTPUT_COLUMNS,
        "is_suspected_fraud",
        log_scale(F.abs("amount")).alias("level"),
        *(expr.alias(feature) for feature, expr in categorical_features.items()),
    )
    features_df = stage(features_df, "habits")

    moments = _log_amount_moments(features_df)
    surprisals = map_concurrently(
        features_df.sparkSession,
        categorical_features,
        lambda feature: _categorical_surprisals(features_df, feature),
    )
    lookups = [
        (moments, []),
        *((lookup, [feature]) for feature, lookup in surprisals.items()),
    ]
    enriched = lookup_join_all(features_df, ORIGIN, ID, lookups)
    enriched = enriched.withColumn("amount_surprise", _amount_surprisal(moments))

    components = {
        reason: null_to_zero(f"{reason}_surprise")
        for reason in ["amount", *categorical_features]
    }
    reasons = (
        F.struct(components[name].alias("size"), F.lit(name).alias("name"))
        for name in components
    )
    return enriched.select(
        *_OUTPUT_COLUMNS,
        "is_suspected_fraud",
        sum(components.values()).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def missed_anomalies(
    scored: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Rank transactions that score at least ``min_score`` but are not suspect under the rules."""
    missed = anomaly_scores(scored).filter(
        ~is_suspect() & (F.col("anomaly_score") >= min_score)
    )
    missed = stage(
        missed.withColumn("lower_score", -F.col("anomaly_score")), "anomalies"
    )
    ordered = OrderedGroups.of(missed, ["is_suspected_fraud"], ["lower_score", ID])
    ranked = ordered.with_running({"anomaly_rank": running_sum(F.lit(1))}).rows
    return ranked.select(
        "anomaly_rank", *_OUTPUT_COLUMNS, "anomaly_score", "main_reason"
    )


def _log_amount_moments(df: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of each account's log amounts."""
    moments = df.groupBy(ORIGIN).agg(
        F.count("level").alias("levels"),
        F.sum("level").alias("level_sum"),
        F.sum(F.pow("level", 2)).alias("level_squares"),
    )
    return stage(moments, "levels")


def _amount_surprisal(moments: DataFrame) -> Column:
    """Compute each log amount's two-sided surprisal from leave-one-out account statistics."""
    global_moments = moments.agg(
        F.sum("levels"), F.sum("level_sum"), F.sum("level_squares")
    )
    count, total, sum_squares = global_moments.first()
    if not count:
        return F.lit(0.0)

    log_amount = F.col("level")
    effective_count = F.col("levels") - 1 + _PRIOR_ROWS
    mean = (
        F.col("level_sum") - log_amount + _PRIOR_ROWS * total / count
    ) / effective_count
    mean_square = (
        F.col("level_squares") - log_amount**2 + _PRIOR_ROWS * sum_squares / count
    ) / effective_count
    squared_z_score = (log_amount - mean) ** 2 / F.greatest(
        mean_square - mean**2, F.lit(_MIN_VARIANCE)
    )
    return _DEGREES_OF_FREEDOM / 2 * F.log1p(squared_z_score / _DEGREES_OF_FREEDOM)


def _categorical_surprisals(df: DataFrame, feature: str) -> DataFrame:
    """Compute the surprisal per account and observed value. Assumes a low-cardinality feature."""
    counts = df.filter(F.isnotnull(feature)).groupBy(ORIGIN, feature).count()
    account_window = Window.partitionBy(ORIGIN)
    tail_count = F.sum("count").over(account_window.orderBy("count"))
    surprisal = F.log(F.sum("count").over(account_window) / tail_count)
    return stage(
        counts.select(ORIGIN, feature, surprisal.alias(f"{feature}_surprise")),
        "surprises",
    )
