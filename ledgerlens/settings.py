"""Settings for operators and fraud analysts: the cutoff date, date formats and scoring rules."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import SparkSession

CUTOFF_CONFIG_KEY = "spark.ledgerlens.cutOff"
DEFAULT_CUTOFF_DATE = date(2024, 7, 1)

# The points that each fraud rule adds to a transaction's score.
DEFAULT_WEIGHTS: Mapping[str, int] = {
    "amount_outlier": 25,
    "night_high_amount": 15,
    "self_transfer": 15,
    "burst": 20,
    "drains_balance": 20,
    "inactive_account": 25,
}


def get_cutoff_date(spark: SparkSession) -> date:
    """Return the data's export date. Timestamps after 00:00 on that date are future-dated.

    The date comes from config rather than the system clock, so reruns are deterministic.
    """
    return date.fromisoformat(
        spark.conf.get(CUTOFF_CONFIG_KEY, DEFAULT_CUTOFF_DATE.isoformat())
    )


def start_of_year(day: date) -> date:
    """Return 1 January of the same year, where backtests split historical from recent data."""
    return day.replace(month=1, day=1)


@dataclass(frozen=True)
class DateSettings:
    """Date parsing options for input data.

    Attributes:
        day_first: Parse ``03/04/2021`` as 3 April. Falls back to month-first if that is invalid.
        extra_formats: Additional date patterns, such as ``yyyyMMdd`` or ``d MMM yyyy``.
    """

    day_first: bool = False
    extra_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "extra_formats", tuple(self.extra_formats))


DEFAULT_DATE_SETTINGS = DateSettings()


@dataclass(frozen=True)
class ScoringRules:
    """Thresholds and weights for the six fraud rules.

    Attributes:
        weights: Points per rule. Omitted rules keep their default weights.
        outlier_min_count: Minimum number of amounts per account for outlier detection.
        outlier_sigmas: Outlier threshold, in standard deviations above the account's mean.
        high_amount_quantile: Quantile of all amounts above which a night payment is flagged.
        quantile_rank_error: Relative rank error allowed for that quantile. A value of
            0.001 usually saves a scan.
        burst_max_count: Maximum transactions allowed per account within ``burst_minutes``.
        burst_minutes: Length of the burst window.
        drain_ratio: Minimum fraction of the balance for a payment to count as draining it.
        inactive_words: Substrings of a status name that mark an account as inactive.
        cap: Maximum possible score.
        threshold: Minimum score at which a transaction is flagged as suspected fraud.
    """

    weights: Mapping[str, int] = field(default_factory=dict)
    outlier_min_count: int = 5
    outlier_sigmas: float = 3.0
    high_amount_quantile: float = 0.9
    quantile_rank_error: float = 0.0
    burst_max_count: int = 5
    burst_minutes: int = 60
    drain_ratio: float = 0.9
    inactive_words: tuple[str, ...] = ("inactive", "closed")
    cap: int = 100
    threshold: int = 50

    def __post_init__(self) -> None:
        unknown = sorted(set(self.weights) - set(DEFAULT_WEIGHTS))
        if unknown:
            raise ValueError(
                f"Unknown rules {unknown}; the rules are {list(DEFAULT_WEIGHTS)}"
            )
        if not 0 <= self.high_amount_quantile <= 1:
            raise ValueError("high_amount_quantile must lie between 0 and 1")
        if min(self.burst_max_count, self.burst_minutes, self.outlier_min_count) < 1:
            raise ValueError("Counts and the burst window must be at least 1")
        if self.outlier_sigmas < 1:
            raise ValueError("outlier_sigmas must be at least 1")
        object.__setattr__(self, "weights", {**DEFAULT_WEIGHTS, **self.weights})
        object.__setattr__(self, "inactive_words", tuple(self.inactive_words))

    def to_json(self) -> str:
        """Serialize all settings to a JSON object."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> ScoringRules:
        """Parse a JSON object, using defaults for any omitted settings."""
        return cls(**json.loads(json_str))


DEFAULT_RULES = ScoringRules()
