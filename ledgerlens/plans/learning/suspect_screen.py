"""Screening model that scores incoming transactions before account history is available.

It predicts the rule-based fraud label from the transaction itself and the origin account's
balance and status. Rule flags, risk scores and other transactions are never used as features.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import start_of_day
from ledgerlens.functions.numbers import safe_divide, null_to_zero
from ledgerlens.operators.staging import stage
from ledgerlens.plans.learning.classifier import (
    WEIGHT,
    Predictions,
    fit_classifier,
    evaluate_predictions,
)

LABEL = "is_suspected_fraud"
PROBABILITY = "suspect_probability"

_PRIOR_STDDEV = 2.0


def screen_features() -> dict[str, Column]:
    """Return the screening model's feature expressions, keyed by name."""
    amount = null_to_zero("amount").cast("double")
    positive_balance = F.when(F.col("origin_balance") > 0, F.col("origin_balance"))
    balance_ratio = null_to_zero(safe_divide("amount", positive_balance))
    return {
        "amount_level": F.signum(amount) * F.log1p(F.abs(amount)),
        "share_of_balance": F.greatest(F.lit(0), F.least(F.lit(1), balance_ratio)),
        "at_night": F.col("is_night"),
        "to_itself": F.col("is_self_transfer"),
        "payer_status": F.col("origin_status_id").cast("string"),
        "payment_type": F.col("transaction_type_id").cast("string"),
    }


def predict_suspect_probabilities(
    scored: DataFrame, test_from: date, rows_per_label: int = 100_000
) -> Predictions:
    """Train on transactions before ``test_from``, then score and evaluate those on or after it.

    Args:
        rows_per_label: Approximate cap on training rows per class. Rows are sampled by a hash
            of their id and weighted by the inverse sampling rate. The test set is always
            scored in full.
    """
    features = screen_features()
    examples = scored.filter("transaction_date is not null").select(
        "transaction_id",
        LABEL,
        (F.col("transaction_date") < start_of_day(test_from)).alias("is_training"),
        *(expr.alias(name) for name, expr in features.items()),
    )
    examples = stage(examples, "screen-examples")
    train_df = stage(
        _downsample_by_label(examples.filter("is_training"), rows_per_label),
        "screen-training",
    )
    model = fit_classifier(train_df, list(features), LABEL, _PRIOR_STDDEV)
    scored_test_df = model.with_probability(
        examples.filter("not is_training"), PROBABILITY
    )
    predictions = stage(
        scored_test_df.select("transaction_id", LABEL, PROBABILITY),
        "screen-probabilities",
    )
    return Predictions(
        predictions, evaluate_predictions(predictions, LABEL, PROBABILITY)
    )


def _downsample_by_label(examples: DataFrame, rows_per_label: int) -> DataFrame:
    counts = dict(examples.groupBy(LABEL).count().collect())
    class_weights = [
        max(1.0, counts.get(label, 0) / rows_per_label) for label in (0, 1)
    ]
    uniform_hash = F.shiftrightunsigned(F.xxhash64("transaction_id"), 11) / 2**53
    weighted = examples.withColumn(WEIGHT, F.lit(class_weights)[F.col(LABEL)])
    return weighted.filter(uniform_hash * F.col(WEIGHT) < 1)
