"""Credit risk model that predicts the probability that a loan is non-performing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.bank import BankTables
from ledgerlens.concurrency import map_concurrently
from ledgerlens.functions.numbers import log_scale
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.staging import stage
from ledgerlens.plans.learning.classifier import (
    WEIGHT,
    Predictions,
    fit_classifier,
    evaluate_predictions,
)
from ledgerlens.plans.risk.credit import is_non_performing

LABEL = "is_non_performing"
PROBABILITY = "default_probability"

# The rate feature starts to saturate around this value. The transform preserves order but stops
# an outlier, such as a mistyped 625%, from dominating the fit.
_TYPICAL_RATE = 0.1
_RATE_SCALE = 30
_PRIOR_STDDEV = 0.25


def _numeric_features() -> dict[str, Column]:
    """Return the numeric features, scaled to have comparable expected effects per unit."""
    rate = F.col("interest_rate").cast("double")
    return {
        "rate_points": _RATE_SCALE * rate / (F.abs(rate) + _TYPICAL_RATE),
        "principal_level": log_scale("principal_amount") / 2,
        "balance_level": log_scale("balance") / 2,
    }


def _categorical_features() -> dict[str, Column]:
    return {
        "account_status": F.col("account_status_id").cast("string"),
        "is_overdrawn": F.col("balance") <= 0,
    }


def predict_default_probabilities(bank: BankTables, num_folds: int = 5) -> Predictions:
    """Predict an out-of-fold default probability for every loan with a known status.

    Loans are assigned to folds by a hash of their id, and each fold is scored by a model trained
    on the others. The reported metrics are therefore cross-validated.
    """
    loans = bank.table("loans")
    labelled = lookup_join(
        loans, bank.table("loan_statuses"), "loan_status_id", "inner"
    )
    numeric = _numeric_features()
    categorical = _categorical_features()
    examples = lookup_join(
        labelled, bank.table("accounts"), "account_id", skewed_like=loans
    ).select(
        "loan_id",
        is_non_performing().cast("int").alias(LABEL),
        F.pmod(F.xxhash64("loan_id"), num_folds).alias("fold"),
        F.lit(1.0).alias(WEIGHT),
        *(expr.alias(name) for name, expr in {**numeric, **categorical}.items()),
    )
    examples = stage(examples, "loan-examples")
    means = (
        examples.agg(*(F.avg(name).alias(name) for name in numeric)).first().asDict()
    )
    examples = examples.fillna({name: mean or 0.0 for name, mean in means.items()})

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        feature_cols = [*numeric, *categorical]
        model = fit_classifier(
            examples.filter(~in_fold), feature_cols, LABEL, _PRIOR_STDDEV
        )
        return model.with_probability(examples.filter(in_fold), PROBABILITY)

    scored = union_all(
        map_concurrently(bank.spark, range(num_folds), score_fold).values()
    )
    predictions = stage(
        scored.select("loan_id", LABEL, PROBABILITY), "loan-probabilities"
    )
    return Predictions(
        predictions, evaluate_predictions(predictions, LABEL, PROBABILITY)
    )
