"""Detection of funds that are forwarded or returned shortly after receipt.

Joining incoming to outgoing transfers would be quadratic for high-volume accounts. Both
analyses instead combine them in one timeline and compute a running aggregate over it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import DESTINATION, ID, ORIGIN, TIME
from ledgerlens.functions import dates
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.ordered import OrderedGroups, running_min
from ledgerlens.operators.staging import restage, stage
from ledgerlens.plans.risk.rules import is_suspect

SOURCE = "source_transaction_id"

_TRANSFER_COLUMNS = [ID, ORIGIN, DESTINATION, "amount", TIME]

MINUTES_PER_DAY = 24 * 60


def is_valid_transfer() -> Column:
    """Check for a non-null timestamp, a positive amount and two distinct accounts."""
    return (
        F.isnotnull(TIME)
        & (F.col("amount") > 0)
        & (F.col(ORIGIN) != F.col(DESTINATION))
    )


def find_round_trips(
    transactions: DataFrame, window_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Match transfers to their earliest subsequent return transfer within ``window_minutes``."""
    is_return = F.col("as_return")
    origin = F.col(ORIGIN)
    destination = F.col(DESTINATION)
    # Emit each transfer twice: for its account pair, and as a return for the reversed pair.
    timeline = (
        transactions.filter(is_valid_transfer())
        .select(*_TRANSFER_COLUMNS, F.explode(F.lit([False, True])).alias("as_return"))
        .withColumns(
            {
                ORIGIN: F.when(is_return, destination).otherwise(origin),
                DESTINATION: F.when(is_return, origin).otherwise(destination),
                "countdown": -dates.interval_since_epoch(TIME),
            }
        )
    )
    # Sort by descending time, returns last on ties, so only strictly later returns can match.
    account_pairs = OrderedGroups.of(
        timeline, [ORIGIN, DESTINATION], ["countdown", "as_return", ID]
    )
    return_candidate = F.when(is_return, F.struct(TIME, ID, "amount"))
    matched = account_pairs.with_running({"back": running_min(return_candidate)})
    returned_at = F.col(f"back.{TIME}")
    in_window = returned_at <= F.col(TIME) + dates.minutes(window_minutes)
    return matched.rows.filter(~is_return & in_window).select(
        ID,
        ORIGIN,
        DESTINATION,
        "amount",
        F.col(f"back.{ID}").alias("return_id"),
        F.col("back.amount").alias("return_amount"),
        dates.minutes_between(TIME, returned_at).alias("minutes_to_return"),
    )


def trace_suspect_funds(
    scored: DataFrame, max_hops: int = 5, window_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Trace funds downstream of suspect transfers using breadth-first search.

    A transfer follows another if it originates from the other's destination, strictly later and
    within ``window_minutes``. Each reached transfer is returned with its minimum ``hops`` from a
    suspect transfer and the lowest id among the suspect transfers at that distance.
    """
    transfers = scored.filter(is_valid_transfer()).select(
        *_TRANSFER_COLUMNS, "is_suspected_fraud"
    )
    transfers = stage(transfers, "movements")
    non_suspect = transfers.filter(~is_suspect()).select(*_TRANSFER_COLUMNS)
    levels = [
        transfers.filter(is_suspect()).select(
            *_TRANSFER_COLUMNS, F.col(ID).alias(SOURCE)
        )
    ]
    while len(levels) <= max_hops and not levels[-1].isEmpty():
        events = stage(
            _build_transfer_events(levels[-1], non_suspect, window_minutes), "events"
        )
        reached = _find_onward_transfers(events, window_minutes)
        unvisited = reached.join(union_all(levels).select(ID), ID, "left_anti")
        levels.append(restage(unvisited, "followers", events))
    return union_all(
        level.select(
            ID, ORIGIN, DESTINATION, "amount", F.lit(hops).alias("hops"), SOURCE
        )
        for hops, level in enumerate(levels)
    )


def _build_transfer_events(
    incoming: DataFrame, transfers: DataFrame, window_minutes: int
) -> DataFrame:
    """Union each account's incoming transfers with outgoing ones in the same or next ``period``."""
    period = dates.period_number(TIME, window_minutes)
    incoming = (
        incoming.groupBy(F.col(DESTINATION).alias(ORIGIN), TIME)
        .agg(F.min(SOURCE).alias(SOURCE))
        .withColumn("period", period)
    )
    candidate_periods = incoming.selectExpr(
        ORIGIN, "explode(array(period, period + 1)) as period"
    )
    outgoing = lookup_join(
        transfers.withColumn("period", period),
        candidate_periods.distinct(),
        [ORIGIN, "period"],
        "left_semi",
    )
    return union_all([outgoing, incoming])


def _find_onward_transfers(events: DataFrame, window_minutes: int) -> DataFrame:
    """Find outgoing transfers that follow an incoming one, with the lowest matching source id.

    Time is bucketed into periods of the window's length, so each lookback window spans the start
    of the current period and the end of the previous one. A forward running minimum within each
    period covers the first part, and a backward running minimum covers the second.
    """
    is_backward = F.col("backwards")
    is_incoming = F.isnotnull(SOURCE)
    is_lookback = is_backward & ~is_incoming
    sort_time = dates.interval_since_epoch(
        F.when(is_lookback, F.col(TIME) - dates.minutes(window_minutes)).otherwise(
            F.col(TIME)
        )
    )
    timeline = events.withColumn(
        "backwards", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "period": F.col("period") - is_lookback.cast("int"),
            "position": F.when(is_backward, -sort_time).otherwise(sort_time),
            # Break ties so the window includes its start but excludes the outgoing timestamp.
            "goes_second": is_incoming != is_backward,
        }
    )
    with_min_source = OrderedGroups.of(
        timeline, [ORIGIN, "period", "backwards"], ["position", "goes_second", ID]
    ).with_running({"lowest": running_min(SOURCE)})
    matched = with_min_source.rows.filter(~is_incoming & F.isnotnull("lowest"))
    return matched.groupBy(*_TRANSFER_COLUMNS).agg(F.min("lowest").alias(SOURCE))
