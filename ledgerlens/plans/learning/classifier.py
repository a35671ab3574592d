"""Logistic regression on named feature columns, with evaluation on held-out data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT = "weight"

_HASHED_FEATURES = 1 << 12
_EPSILON = 1e-12
_BINS_PER_LOG_ODDS = 100


@dataclass(frozen=True)
class Classifier:
    """A fitted model, or a constant base rate if the training data had fewer than two classes."""

    share: float
    model: PipelineModel | None = None

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(self.share))
        predictions = self.model.transform(df)
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_stddev: float,
) -> Classifier:
    """Fit a ridge logistic regression. String and boolean features are treated as categorical.

    Args:
        train_df: Rows with the features, a 0/1 label and a ``weight``. Scanned more than once.
        prior_stddev: Prior standard deviation of the coefficients, in log-odds per feature unit.
            Sets the L2 penalty, which stabilises small training sets and weakens on large ones.
    """
    total_weight, positive_weight = train_df.agg(
        F.sum(WEIGHT), F.sum(F.col(WEIGHT) * F.col(label_col))
    ).first()
    if not positive_weight or positive_weight == total_weight:
        return Classifier(((positive_weight or 0) + 0.5) / ((total_weight or 0) + 1))
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol=label_col,
        weightCol=WEIGHT,
        regParam=1 / (prior_stddev**2 * total_weight),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Classifier(
        positive_weight / total_weight,
        Pipeline(stages=[hasher, regression]).fit(train_df),
    )


class ClassifierMetrics(NamedTuple):
    """Binary classification metrics. Metrics that are undefined for the data are NaN."""

    rows: int
    positives: int
    area_under_roc: float
    log_loss: float
    mean_probability: float


class Predictions(NamedTuple):
    """Out-of-sample predictions and their evaluation metrics."""

    rows: DataFrame
    quality: ClassifierMetrics


def evaluate_predictions(
    df: DataFrame, label_col: str, probability_col: str
) -> ClassifierMetrics:
    """Compute metrics in one scan, approximating ROC AUC with at most 5,600 log-odds bins."""
    clipped_prob = F.least(
        F.greatest(probability_col, F.lit(_EPSILON)), F.lit(1 - _EPSILON)
    )
    loss = -F.log(
        F.when(F.col(label_col) == 1, clipped_prob).otherwise(1 - clipped_prob)
    )
    binned = df.groupBy(
        F.floor(F.log(clipped_prob / (1 - clipped_prob)) * _BINS_PER_LOG_ODDS)
    ).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
        F.sum(loss).alias("loss"),
        F.sum(probability_col).alias("expected"),
    )
    bins = sorted(binned.collect())
    positives = negatives = concordant_pairs = 0
    for row in bins:
        concordant_pairs += row.positives * (negatives + row.negatives / 2)
        positives = positives + row.positives
        negatives = negatives + row.negatives
    count = positives + negatives
    return ClassifierMetrics(
        rows=count,
        positives=positives,
        area_under_roc=concordant_pairs / (positives * negatives or math.nan),
        log_loss=sum(row.loss for row in bins) / (count or math.nan),
        mean_probability=sum(row.expected for row in bins) / (count or math.nan),
    )
