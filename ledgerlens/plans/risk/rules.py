"""Row-level column expressions for the six fraud rules and the risk score.

A rule with a missing input evaluates to false, never null, so that every row gets a score.
"""

from collections.abc import Iterable, Mapping
from decimal import ROUND_FLOOR, Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions import dates
from ledgerlens.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_false,
    concat_matching_labels,
)
from ledgerlens.functions.numbers import decimal_literal
from ledgerlens.functions.text import contains_any
from ledgerlens.settings import DEFAULT_WEIGHTS, ScoringRules

_CENT = Decimal("0.01")


class Rule(NamedTuple):
    """Identifiers for a rule in settings, tables and reports."""

    number: int
    name: str

    @property
    def code(self) -> str:
        return f"R{self.number}"

    @property
    def label(self) -> str:
        return f"{self.code}_{self.name}"

    @property
    def column(self) -> str:
        return f"rule_r{self.number}_{self.name}"


RULES = {
    name: Rule(number, name) for number, name in enumerate(DEFAULT_WEIGHTS, start=1)
}


def rule_amount_outlier(threshold: ColumnOrName) -> Column:
    """Flag amounts above the account's outlier threshold."""
    return null_to_false(F.col("amount") > as_column(threshold))


def floor_to_cents(threshold: Decimal) -> Decimal:
    """Round a threshold down to whole cents. This does not change which amounts exceed it."""
    return threshold.quantize(_CENT, ROUND_FLOOR)


def amount_above(threshold: Decimal | None) -> Column:
    """Flag amounts strictly above a threshold, which may include fractional cents."""
    if threshold is None:
        return F.lit(False)
    return null_to_false(F.col("amount") > floor_to_cents(threshold))


def rule_night_high_amount(threshold: Decimal | None) -> Column:
    """Flag night transactions above the bank-wide high-amount threshold."""
    return F.col("is_night") & amount_above(threshold)


def rule_self_transfer() -> Column:
    """Flag transfers with the same origin and destination account."""
    return F.col("is_self_transfer")


def rule_burst(burst_start: ColumnOrName, minutes: int) -> Column:
    """Flag transactions whose account exceeds the allowed count in the trailing window.

    A window holds more than n transactions if and only if it includes the n-th previous one.
    ``burst_start`` is the timestamp of that transaction.
    """
    return null_to_false(
        as_column(burst_start) >= F.col("transaction_date") - dates.minutes(minutes)
    )


def rule_drains_balance(ratio: float) -> Column:
    """Flag amounts of at least ``ratio`` times the origin balance, if that balance is positive."""
    balance = F.col("origin_balance")
    return null_to_false(
        (balance > 0) & (F.col("amount") >= balance * decimal_literal(ratio))
    )


def rule_inactive_account(keywords: Iterable[str]) -> Column:
    """Flag transactions whose origin account's current status contains an inactive keyword."""
    return contains_any("origin_status", keywords)


def rule_flags(
    settings: ScoringRules,
    night_threshold: Decimal | None,
    outlier_threshold_column: str = "usual_ceiling",
    burst_start_column: str = "burst_start",
) -> dict[str, Column]:
    """Build the boolean expressions for all six rules, keyed by rule name."""
    return {
        "amount_outlier": rule_amount_outlier(outlier_threshold_column),
        "night_high_amount": rule_night_high_amount(night_threshold),
        "self_transfer": rule_self_transfer(),
        "burst": rule_burst(burst_start_column, settings.burst_minutes),
        "drains_balance": rule_drains_balance(settings.drain_ratio),
        "inactive_account": rule_inactive_account(settings.inactive_words),
    }


def stored_flags() -> dict[str, Column]:
    """Return the flag columns of a scored transaction, keyed by rule name."""
    return {name: F.col(rule.column) for name, rule in RULES.items()}


def sum_rule_weights(flags: Mapping[str, Column], weights: Mapping[str, int]) -> Column:
    """Sum the weights of the flags that are true. Any boolean column can serve as a rule."""
    return sum(
        (flag.cast("int") * weights[name] for name, flag in flags.items()), F.lit(0)
    )


def risk_score(
    flags: Mapping[str, Column], weights: Mapping[str, int], cap: int
) -> Column:
    """Return the total weight of the fired rules, capped at ``cap``."""
    return F.least(sum_rule_weights(flags, weights), F.lit(cap))


def flag_suspected(score: ColumnOrName, threshold: int) -> Column:
    """Return the fraud verdict: 1 if the score is at least ``threshold``, otherwise 0."""
    return (as_column(score) >= threshold).cast("int")


def is_suspect() -> Column:
    """Return true for a scored transaction flagged as suspected fraud."""
    return F.col("is_suspected_fraud") == 1


def fired_rules() -> Column:
    """Return the codes of the rules that fired, such as ``R1+R6``, or ``none``."""
    codes = concat_matching_labels(
        {rule.code: F.col(rule.column) for rule in RULES.values()}, "+"
    )
    return F.coalesce(F.nullif(codes, F.lit("")), F.lit("none"))
