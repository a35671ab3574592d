import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.flows import network, transfers
from ledgerlens.plans.risk import outliers
from tests.builders import timestamp_after, column
from tests.comparison import assert_same_rows


def make_transfer(origin: int, destination: int, **time_offset: float) -> dict:
    account_ids = {"account_origin_id": origin, "account_destination_id": destination}
    return {**account_ids, "transaction_date": timestamp_after(**time_offset)}


def flag_suspected_fraud(transactions, *ids: int):
    is_suspect = F.col("transaction_id").isin(*ids)
    return transactions.withColumn("is_suspected_fraud", is_suspect.cast("int"))


@pytest.mark.parametrize("amounts_per_pass", [1000, 8])
def test_trimmed_outliers_match_iterative_three_sigma_rule(make_bank, amounts_per_pass):
    rng = random.Random(10)
    amounts = [rng.randrange(10, 20) for _ in range(300)] + [
        2**power for power in range(5, 25)
    ] * 2
    remaining, expected, iteration = dict(enumerate(amounts, start=1)), [], 0
    while True:
        threshold = statistics.mean(remaining.values()) + 3 * statistics.stdev(
            remaining.values()
        )
        outlier_ids = [
            txn_id for txn_id, amount in remaining.items() if amount > threshold
        ]
        if not outlier_ids:
            break
        iteration += 1
        expected += [
            (txn_id, 1, remaining.pop(txn_id), iteration, threshold)
            for txn_id in outlier_ids
        ]

    bank = make_bank(transactions=[{"amount": str(amount)} for amount in amounts])
    outliers_df = outliers.trimmed_outliers(
        bank.history, amounts_per_pass=amounts_per_pass
    )
    assert iteration > 5
    assert_same_rows(outliers_df.collect(), expected)


def test_prior_history_excludes_rows_with_same_timestamp(make_bank):
    history = [{"transaction_date": timestamp_after(days=day)} for day in range(5)]
    tied_rows = [
        {"amount": a, "transaction_date": timestamp_after(days=9)}
        for a in ("5000", "10.01", "10")
    ]
    outliers_df = outliers.prior_history_outliers(
        make_bank(transactions=history + tied_rows).history
    )
    assert column(outliers_df, "transaction_id") == [6, 7]
    assert column(outliers_df, "history_count") == [5, 5]


def test_round_trip_return_is_strictly_later_and_within_24_hours(make_bank):
    bank = make_bank(
        transactions=[
            *[make_transfer(1, 2), make_transfer(2, 1)],
            *[
                make_transfer(3, 4),
                make_transfer(4, 3, hours=24),
                make_transfer(4, 3, hours=24),
            ],
            *[make_transfer(5, 6), make_transfer(6, 5, hours=24, microseconds=1)],
        ]
    )
    (trip,) = transfers.find_round_trips(bank.history).collect()
    assert (trip.transaction_id, trip.return_id, trip.minutes_to_return) == (3, 4, 1440)


def test_fund_tracing_stops_at_five_hops_and_uses_lowest_source_id(make_bank):
    suspect_transfers = [make_transfer(98, 1, hours=1), make_transfer(99, 1, hours=2)]
    chain = [make_transfer(hop, hop + 1, days=hop, hours=1) for hop in range(1, 8)]
    outside_windows = [
        make_transfer(1, 50, hours=1),
        make_transfer(1, 50, hours=26, microseconds=1),
    ]
    in_second_window_only = [make_transfer(1, 50, hours=26)]
    rows = suspect_transfers + chain + outside_windows + in_second_window_only
    bank = make_bank(transactions=rows)
    traced_df = transfers.trace_suspect_funds(flag_suspected_fraud(bank.history, 1, 2))
    assert_same_rows(
        traced_df.select("transaction_id", "hops", "source_transaction_id").collect(),
        [(1, 0, 1), (2, 0, 2), *((2 + hop, hop, 1) for hop in range(1, 6)), (12, 1, 2)],
    )


def test_base_risk_is_uniform_without_suspected_fraud(make_bank):
    bank = make_bank(
        transactions=[make_transfer(1, 2), make_transfer(3, 2), make_transfer(4, 4)]
    )
    risks = network.risk_propagation(flag_suspected_fraud(bank.history, -1))
    assert column(risks, "base_risk", "account_id") == [0.25] * 4
    first_risk, receiver_risk, third_risk, fourth_risk = column(
        risks, "risk", "account_id"
    )
    assert receiver_risk > first_risk == third_risk == fourth_risk
    assert first_risk + receiver_risk + third_risk + fourth_risk == pytest.approx(1)
