"""Boundary tests for the fraud rules, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.risk import rules, scoring, velocity
from ledgerlens.settings import ScoringRules
from tests.builders import timestamp_after, column
from tests.comparison import assert_same_rows


def hits(scored_df, rule_name: str) -> list[int]:
    return column(scored_df.filter(rules.RULES[rule_name].column), "transaction_id")


def make_payments(origin: int | None, field: str, values) -> list[dict]:
    return [{"account_origin_id": origin, field: value} for value in values]


def test_outlier_statistics_include_current_row(make_bank):
    bank = make_bank(
        transactions=[
            *make_payments(1, "amount", ["1000"] + ["10"] * 10),
            *make_payments(2, "amount", ["1000"] + ["10"] * 9 + [None]),
            *make_payments(3, "amount", ["10.10"] * 30),
            *make_payments(None, "amount", ["1000"] + ["10"] * 20),
        ]
    )
    assert hits(bank.scores, "amount_outlier") == [1]


def test_amount_at_threshold_is_not_outlier(make_bank):
    mean_10_stddev_1_cent = ["10.03"] + ["9.99"] * 3 + ["10.00"] * 9
    bank = make_bank(transactions=make_payments(1, "amount", mean_10_stddev_1_cent))
    assert hits(bank.scores, "amount_outlier") == []


def test_night_rule_requires_amount_strictly_above_percentile(make_bank):
    night_timestamp = timestamp_after(hours=10)
    at_threshold = {"amount": "90", "transaction_date": night_timestamp}
    above_threshold = {"amount": "90.01", "transaction_date": night_timestamp}
    bank = make_bank(
        transactions=[at_threshold, above_threshold, {"amount": "500"}] + [{}] * 18
    )
    assert hits(bank.scores, "night_high_amount") == [2]


def test_burst_rule_and_trailing_counts(make_bank):
    first_five = [timestamp_after(minutes=minute) for minute in range(0, 60, 12)]
    bank = make_bank(
        transactions=[
            *make_payments(
                1, "transaction_date", [*first_five, timestamp_after(minutes=60)]
            ),
            *make_payments(
                2,
                "transaction_date",
                [*first_five, timestamp_after(minutes=60, microseconds=1)],
            ),
            *make_payments(3, "transaction_date", [timestamp_after()] * 7),
            *make_payments(4, "transaction_date", [timestamp_after()] * 5 + [None] * 6),
            *make_payments(None, "transaction_date", [timestamp_after()] * 6),
        ]
    )
    assert hits(bank.scores, "burst") == [6, 18, 19]
    assert column(velocity.trailing_counts(bank.history), "trailing_count") == [
        *[1, 2, 3, 4, 5, 6],
        *[1, 2, 3, 4, 5, 5],
        *[1, 2, 3, 4, 5, 6, 7],
        *[1, 2, 3, 4, 5],
        *[None] * 12,
    ]


def test_drains_balance_rule_requires_positive_balance(make_bank):
    bank = make_bank(
        accounts=[
            {"balance": balance} for balance in ("100", "100.01", "0", "-5", None)
        ],
        transactions=[
            {"account_origin_id": origin, "amount": "90"} for origin in range(1, 7)
        ],
    )
    assert hits(bank.scores, "drains_balance") == [1]


def test_inactive_and_closed_accounts(make_bank):
    bank = make_bank(
        accounts=[{"account_status_id": status} for status in (1, 2, 3, 4, 99, None)],
        transactions=[{"account_origin_id": origin} for origin in range(1, 8)],
    )
    assert hits(bank.scores, "inactive_account") == [2, 3]


@pytest.mark.parametrize(
    "fired, score, verdict",
    [("none", 0, 0), ("R1+R5", 45, 0), ("R1+R6", 50, 1), ("R2+R3+R4", 50, 1)]
    + [("R1+R2+R3+R4+R5+R6", 100, 1)],
)
def test_score_cap_and_threshold(spark, fired, score, verdict):
    flags = {rule.column: F.lit(rule.code in fired) for rule in rules.RULES.values()}
    scored_df = scoring.with_score(spark.range(1).withColumns(flags))
    row = scored_df.select(
        rules.fired_rules(), "fraud_risk_score", "is_suspected_fraud"
    ).first()
    assert row == (fired, score, verdict)


def test_rule_weights_are_configurable(make_bank):
    bank = make_bank(transactions=[{"account_destination_id": 1}, {}])
    settings = ScoringRules(weights={"self_transfer": 70}, cap=60)
    scored_df = scoring.score_transactions(bank.history, bank.origins, settings)
    assert column(scored_df, "fraud_risk_score") == [60, 0]
    with pytest.raises(ValueError, match="Unknown rules"):
        ScoringRules(weights={"bursts": 5})


def test_all_rules_fire_and_scores_are_independent_of_partitioning(
    spark, spark_at_scale, awkward_export
):
    baseline_df = load_raw_export(spark, awkward_export).scores
    partitioned_df = load_raw_export(spark_at_scale, awkward_export).scores.select(
        *baseline_df.columns
    )
    rows = baseline_df.collect()
    assert all(any(row[rule.column] for row in rows) for rule in rules.RULES.values())
    assert_same_rows(partitioned_df.collect(), rows)
