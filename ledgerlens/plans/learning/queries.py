"""Model training and scoring queries, on raw Parquet tables or a previous run's output."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables
from ledgerlens.plans.learning import anomalies, loan_default, segments, suspect_screen
from ledgerlens.settings import get_cutoff_date, start_of_year

log = logging.getLogger(__name__)


def learn_loan_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loan's out-of-fold probability of being non-performing."""
    predictions, metrics = loan_default.predict_default_probabilities(
        load_bank_tables(spark, data_dir)
    )
    log.info("Loan default model on unseen loans: %s", metrics)
    return predictions


def learn_suspect_screen(
    spark: SparkSession, data_dir: str, test_from: date | None = None
) -> DataFrame:
    """Score transactions from ``test_from`` onward with a model trained on earlier rule labels.

    ``test_from`` defaults to the start of the cutoff date's year.
    """
    bank = load_bank_tables(spark, data_dir)
    test_from = test_from or start_of_year(get_cutoff_date(spark))
    predictions, metrics = suspect_screen.predict_suspect_probabilities(
        bank.scores, test_from
    )
    log.info("Suspect screen on the transactions from %s on: %s", test_from, metrics)
    return predictions


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster account holders into five segments by balance, activity and borrowing."""
    return segments.with_segments(
        segments.customer_behaviour(load_bank_tables(spark, data_dir))
    )


def learn_transaction_anomalies(
    spark: SparkSession, data_dir: str, min_score: float = anomalies.DEFAULT_MIN_SCORE
) -> DataFrame:
    """Rank transactions that are anomalous for their account but not suspect under the rules.

    Every transaction with an origin account is scored; ``min_score=0`` disables the threshold.
    """
    return anomalies.missed_anomalies(
        load_bank_tables(spark, data_dir).scores, min_score
    )
