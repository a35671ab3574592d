"""Transaction velocity per account: time gaps, rolling counts and bursts.

An account's transactions are ordered by timestamp, then by id. Rows with a null timestamp or
origin account do not contribute to velocity metrics.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import ID, ORIGIN, TIME
from ledgerlens.functions import dates
from ledgerlens.functions.numbers import money_sum
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.ordered import OrderedGroups, running_max, running_sum
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk.rules import rule_burst
from ledgerlens.settings import DEFAULT_RULES, ScoringRules


def account_timelines(
    transactions: DataFrame, lag_offsets: Mapping[str, int]
) -> OrderedGroups:
    """Order each origin account's transactions and add lagged timestamp columns.

    Undated rows sort first and yield null lag values, so they never affect a dated row.

    Args:
        lag_offsets: Maps each output column name to the number of rows to lag the timestamp by.
    """
    lags = {name: (TIME, offset) for name, offset in lag_offsets.items()}
    return OrderedGroups.of(transactions, [ORIGIN], [TIME, ID], lags)


def null_if_unknown_origin(column: str) -> Column:
    """Null out a timeline column where the origin account is null, as those rows are unrelated."""
    return F.when(F.isnotnull(ORIGIN), F.col(column))


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return the account's previous transaction timestamp and the gap in minutes for each row."""
    timelines = account_timelines(
        transactions.select(ID, ORIGIN, TIME), {"prev_time": 1}
    )
    gaps = timelines.rows.withColumn("prev_time", null_if_unknown_origin("prev_time"))
    return gaps.withColumn("gap_minutes", dates.minutes_between("prev_time", TIME))


def trailing_counts(transactions: DataFrame, minutes: int = 60) -> DataFrame:
    """Count the account's transactions in the trailing ``minutes``, including the current row.

    Each transaction emits an entry event (+1) at its timestamp and an exit event (-1) ``minutes``
    later, with exits sorted after entries on ties. The running sum of these events is the count.
    This takes linear time, whereas a sliding frame would recount a burst for each of its rows.
    """
    rows = transactions.select(ID, ORIGIN, TIME)
    has_origin_and_time = F.isnotnull(ORIGIN) & F.isnotnull(TIME)
    is_exit = F.col("leaves")
    event_time = F.when(is_exit, F.col(TIME) + dates.minutes(minutes)).otherwise(
        F.col(TIME)
    )
    events = (
        rows.filter(has_origin_and_time)
        .withColumn("leaves", F.explode(F.lit([False, True])))
        .withColumn(TIME, event_time)
    )
    running_counts = OrderedGroups.of(
        events, [ORIGIN], [TIME, "leaves", ID]
    ).with_running({"trailing_count": running_sum(F.when(is_exit, -1).otherwise(1))})
    entries = running_counts.rows.filter(~is_exit).drop("leaves")
    return entries.unionByName(
        rows.filter(~has_origin_and_time), allowMissingColumns=True
    )


def burst_hits(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the transactions that fire the burst rule, with their ``burst_start`` timestamp."""
    valid_rows = transactions.dropna(subset=[ORIGIN, TIME])
    lagged = account_timelines(
        valid_rows, {"burst_start": settings.burst_max_count}
    ).rows
    return lagged.filter(rule_burst("burst_start", settings.burst_minutes))


def periods_around_changes(changes: DataFrame, minutes: int) -> DataFrame:
    """Return the periods per account needed to recompute bursts around changed transactions.

    Time is bucketed into periods one window long. A change affects its own ``period`` and the next.
    The preceding period is included only for lookback, with ``is_affected`` set to false.
    """
    period = dates.period_number(TIME, minutes) + F.col("offset")
    periods = (
        changes.dropna(subset=[ORIGIN, TIME])
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(ORIGIN, period.alias("period"))
        .agg((F.max("offset") >= 0).alias("is_affected"))
    )
    return stage(periods, "periods")


def filter_to_periods(
    transactions: DataFrame, periods: DataFrame, minutes: int
) -> DataFrame:
    """Filter transactions to the result of ``periods_around_changes``, adding ``is_affected``."""
    with_period = transactions.withColumn("period", dates.period_number(TIME, minutes))
    return lookup_join(with_period, periods, [ORIGIN, "period"], "inner").drop("period")


def burst_episodes(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each account's burst hits into episodes, split at gaps longer than the window."""
    rows = transactions.select(ID, ORIGIN, TIME, "account_destination_id", "amount")
    hits = stage(burst_hits(rows, settings), "burst-hits")
    continues_episode = rule_burst("previous_hit", settings.burst_minutes)
    sessionized = account_timelines(hits, {"previous_hit": 1}).with_running(
        {"first_hit": running_max(F.when(~continues_episode, F.col(TIME)))}
    )
    return sessionized.rows.groupBy(ORIGIN, "first_hit").agg(
        F.max(TIME).alias("last_hit"),
        F.count("*").alias("hit_count"),
        money_sum("amount").alias("hit_amount"),
        F.count_distinct("account_destination_id").alias("destination_count"),
    )


def likely_double_payments(
    transactions: DataFrame, within_minutes: int = 10
) -> DataFrame:
    """Find payments with the same accounts and amount as a recent payment but a different id.

    Cleaning deduplicates only by id, so a payment that was submitted twice is counted twice.
    """
    payment_keys = [ORIGIN, "account_destination_id", "amount"]
    payments = (
        transactions.select(ID, *payment_keys, TIME).dropna().filter("amount > 0")
    )
    lags = {"earlier_id": (ID, 1), "earlier_time": (TIME, 1)}
    lagged = OrderedGroups.of(payments, payment_keys, [TIME, ID], lags).rows
    return (
        lagged.filter(
            F.col("earlier_time") >= F.col(TIME) - dates.minutes(within_minutes)
        )
        .withColumn("minutes_apart", dates.minutes_between("earlier_time", TIME))
        .drop("earlier_time")
    )
