"""Tests for the ML models, evaluated on held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.operators.staging import stage
from ledgerlens.plans.learning import anomalies, loan_default, segments, suspect_screen
from ledgerlens.sql_definitions import prepend_ctes
from tests.builders import timestamp_after, column
from tests.comparison import assert_matches_sql


def area_under_roc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def log_loss(labels, probabilities) -> float:
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


@pytest.fixture(scope="module")
def bank(spark, medium_export):
    return load_raw_export(spark, medium_export)


def test_loan_model_auc_and_calibration(bank):
    predictions, metrics = loan_default.predict_default_probabilities(bank)
    loans = (
        predictions.join(bank.table("loans"), "loan_id")
        .fillna({"interest_rate": 0})
        .toPandas()
    )
    labels = loans.is_non_performing
    probabilities = loans.default_probability
    auc = area_under_roc(labels, probabilities)
    assert auc >= area_under_roc(labels, loans.interest_rate) - 0.05
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert metrics.log_loss == pytest.approx(log_loss(labels, probabilities))


def test_loan_label_does_not_leak_into_own_prediction(make_bank):
    rng = random.Random(11)
    rates = [rng.choice([None, f"0.0{rng.randrange(10)}"]) for _ in range(60)]
    other_loans = [
        {"interest_rate": rate, "loan_status_id": n % 2 + 1}
        for n, rate in enumerate(rates)
    ]

    def predict_probabilities(first_loan_status: int) -> list[float]:
        bank = make_bank(loans=[{"loan_status_id": first_loan_status}, *other_loans])
        predictions = loan_default.predict_default_probabilities(bank).rows
        return column(predictions, "default_probability", "loan_id")

    performing_probs = predict_probabilities(1)
    overdue_probs = predict_probabilities(2)
    assert performing_probs[0] == pytest.approx(overdue_probs[0], abs=1e-9)
    assert performing_probs[1:] != pytest.approx(overdue_probs[1:], abs=1e-9)


def test_loan_model_preserves_ranking_at_high_interest_rates(make_bank):
    rng = random.Random(13)
    rates = [rng.uniform(0.05, 0.45) for _ in range(2000)]
    labels = [int(rng.random() < (rate / 0.5) ** 3) for rate in rates]
    loans = [
        {"interest_rate": f"{r:.4f}", "loan_status_id": 1 + y}
        for r, y in zip(rates, labels)
    ]
    metrics = loan_default.predict_default_probabilities(make_bank(loans=loans)).quality
    assert metrics.area_under_roc >= area_under_roc(labels, rates) - 0.01


def test_fraud_model_separates_similar_amounts_with_capped_training_sample(make_bank):
    rng = random.Random(14)
    payments = [
        {
            "account_origin_id": account_id,
            "amount": f"{(140 if rng.random() < 0.03 else 100) + rng.uniform(-2, 2):.2f}",
            "transaction_date": timestamp_after(days=day),
            "account_destination_id": 99,
        }
        for account_id in range(1, 11)
        for day in range(480)
    ]
    bank = make_bank(accounts=[{"account_status_id": 2}] * 10, transactions=payments)
    metrics = suspect_screen.predict_suspect_probabilities(
        bank.scores, date(2024, 1, 1), 500
    ).quality
    assert metrics.positives > 20 and metrics.area_under_roc == 1
    assert metrics.mean_probability == pytest.approx(
        metrics.positives / metrics.rows, abs=0.01
    )


def test_loan_model_handles_single_class_labels(make_bank):
    predictions = loan_default.predict_default_probabilities(
        make_bank(loans=[{}, {}, {"account_id": None}])
    ).rows
    assert [
        0 < p < 1 for p in column(predictions, "default_probability", "loan_id")
    ] == [True] * 3


def test_fraud_model_beats_baselines_without_label_leakage(bank):
    split_date = date(2024, 1, 1)
    scored_df = stage(bank.scores, "scores")
    predictions = suspect_screen.predict_suspect_probabilities(
        scored_df, split_date
    ).rows
    holdout_df = predictions.join(
        scored_df.select("transaction_id", "amount"), "transaction_id"
    )
    holdout_df = holdout_df.fillna({"amount": 0}).toPandas()
    labels = holdout_df.is_suspected_fraud
    probabilities = holdout_df.suspect_probability
    is_train = F.col("transaction_date") < split_date
    train_positive_rate = (
        scored_df.where(is_train).agg(F.avg("is_suspected_fraud")).first()[0]
    )
    assert len(holdout_df) == scored_df.where(~is_train).count()
    assert area_under_roc(labels, probabilities) >= area_under_roc(
        labels, holdout_df.amount
    )
    assert log_loss(labels, probabilities) < log_loss(labels, train_positive_rate)

    masked_label = F.when(is_train, F.col("is_suspected_fraud")).otherwise(0)
    masked_df = scored_df.withColumn("is_suspected_fraud", masked_label)
    masked_result = suspect_screen.predict_suspect_probabilities(masked_df, split_date)
    assert column(masked_result.rows, "suspect_probability") == pytest.approx(
        column(predictions, "suspect_probability")
    )


def test_segments_are_compact_and_non_empty(bank, medium_export):
    segmented_df = segments.with_segments(segments.customer_behaviour(bank))
    query = """SELECT customer_id, total_balance, transaction_count, loan_principal
                   FROM customer_risk_exposure WHERE account_count > 0"""
    assert_matches_sql(segmented_df.drop("segment"), medium_export, prepend_ctes(query))

    customers = segmented_df.toPandas()
    features = np.log1p(
        customers[list(segments.BEHAVIOUR_FEATURES)].to_numpy(float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == i].mean(axis=0) for i in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= (features**2).sum() / 2
    )


@pytest.mark.parametrize(
    "balances, expected",
    [(["5", "5", "5"], [0, 0, 0]), (["900", "-4", None], [1, 0, 0])],
)
def test_customers_with_identical_features_share_segment(make_bank, balances, expected):
    accounts = [
        {"customer_id": n, "balance": value}
        for n, value in enumerate(balances, start=1)
    ]
    features = segments.customer_behaviour(
        make_bank(customers=[{}] * 3, accounts=accounts)
    )
    assert (
        column(segments.with_segments(features), "segment", "customer_id") == expected
    )


def test_payments_atypical_for_their_own_account_rank_first(make_bank):
    rng = random.Random(12)

    def make_typical_payment(account: int) -> dict:
        return {
            "account_origin_id": account,
            "amount": f"{rng.lognormvariate(2 + account % 4, 0.2):.2f}",
            "transaction_date": timestamp_after(
                days=rng.randrange(300), hours=4 * (account % 3) - 4
            ),
            "transaction_type_id": account % 2 + 1,
            "branch_id": account % 5 if rng.random() < 0.9 else rng.randrange(5),
        }

    anomalous = [
        {**make_typical_payment(account + 1), "account_origin_id": account}
        for account in range(8)
    ]
    typical = [
        make_typical_payment(account) for account in range(20) for _ in range(80)
    ]
    incomplete = [{"amount": None, "transaction_date": None, "branch_id": None}]
    bank = make_bank(
        transactions=anomalous + typical + incomplete + [{"account_origin_id": None}]
    )
    ranked_df = anomalies.missed_anomalies(bank.scores)
    anomaly_ids = column(ranked_df, "transaction_id", "anomaly_rank")
    assert sorted(anomaly_ids[:8]) == list(range(1, 9))
    assert len(anomaly_ids) < 8 + len(typical) / 100
    assert column(ranked_df, "anomaly_rank", "anomaly_rank") == list(
        range(1, len(anomaly_ids) + 1)
    )
