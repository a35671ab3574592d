"""Incrementally maintained alert tables.

Whether a row is part of a burst depends on its account's rows in the trailing window, so an
inserted or retracted row can raise or clear alerts up to one window later. Each micro-batch
re-evaluates only the affected accounts and time ranges, reading them from a narrow, time-sorted
projection of the transactions.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.fields import EVIDENCE_COLUMNS, ID, ORIGIN, TIME
from ledgerlens.functions.dates import period_number
from ledgerlens.operators.joins import union_all
from ledgerlens.operators.ranges import near_keys_of
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk.baselines import Baselines
from ledgerlens.plans.risk.rules import fired_rules, is_suspect
from ledgerlens.plans.risk.scoring import score_against_baselines
from ledgerlens.plans.risk.velocity import (
    filter_to_periods,
    periods_around_changes,
    trailing_counts,
)
from ledgerlens.schemas import COUNT, TEXT
from ledgerlens.settings import DEFAULT_RULES, ScoringRules
from ledgerlens.sources.journal import SIGN, added, net_changes
from ledgerlens.streaming.feed import LiveTable, MicroBatch


class _EvidenceTimeline(LiveTable):
    """Evidence columns of transactions with an origin and a date, in window-sized time buckets."""

    keys = ("period", ID)
    layout = {
        "period": COUNT,
        **schemas.select_fields(schemas.SCORED_SCHEMA, *EVIDENCE_COLUMNS),
    }

    def __init__(self, minutes: int) -> None:
        self.name = f"timeline_{minutes}_minutes"
        self.minutes = minutes

    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        valid_df = batch.changes.dropna(subset=[ORIGIN, TIME])
        return valid_df.withColumn("period", period_number(TIME, self.minutes))


class _WindowedAlerts(LiveTable):
    """Base class for per-transaction alerts that look back at most one burst window."""

    keys = (ID,)

    def __init__(self, settings: ScoringRules = DEFAULT_RULES) -> None:
        self.settings = settings
        self.draws_on = [_EvidenceTimeline(settings.burst_minutes)]

    @abstractmethod
    def find(self, transactions: DataFrame) -> DataFrame:
        """Return the alerts raised by the given transactions."""

    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        if batch.is_first:
            return added(self.find(batch.transactions.select(*EVIDENCE_COLUMNS)))
        context_df = stage(self._nearby(batch), "nearby-transactions")
        # A retracted row may no longer be in its period, but its alert must still be removed.
        affected_ids = union_all(
            [context_df.filter("is_affected").select(ID), batch.changes.select(ID)]
        )
        new_alerts = self.find(context_df.select(*EVIDENCE_COLUMNS)).select(
            *self.layout
        )
        old_alerts = current_df.filter(near_keys_of(affected_ids, ID)).join(
            affected_ids, ID, "left_semi"
        )
        return net_changes(old_alerts, new_alerts.join(affected_ids, ID, "left_semi"))

    def _nearby(self, batch: MicroBatch) -> DataFrame:
        """Return the rows that the batch can affect, plus their lookback window as context."""
        (timeline,) = self.draws_on
        periods = periods_around_changes(batch.changes, timeline.minutes)
        timeline_df = batch.read(timeline).filter(near_keys_of(periods, "period"))
        has_null_key = F.isnull(ORIGIN) | F.isnull(TIME)
        null_key_df = batch.changes.filter((F.col(SIGN) == 1) & has_null_key).select(
            *EVIDENCE_COLUMNS
        )
        in_range_df = filter_to_periods(timeline_df, periods, timeline.minutes)
        return union_all(
            [in_range_df, null_key_df.withColumn("is_affected", F.lit(True))]
        )


class BurstAlerts(_WindowedAlerts):
    """Alerts for transactions that exceed the per-account count limit in the trailing window."""

    name = "burst_alerts"
    layout = {
        **schemas.select_fields(schemas.SCORED_SCHEMA, ID, ORIGIN, TIME),
        "trailing_count": COUNT,
    }

    def find(self, transactions: DataFrame) -> DataFrame:
        counts_df = trailing_counts(transactions, self.settings.burst_minutes)
        return counts_df.filter(F.col("trailing_count") > self.settings.burst_max_count)


class FraudAlerts(_WindowedAlerts):
    """Alerts for suspected fraud, with the two amount rules evaluated against frozen baselines."""

    name = "fraud_alerts"
    layout = {
        **schemas.select_fields(
            schemas.SCORED_SCHEMA, ID, ORIGIN, TIME, "amount", "fraud_risk_score"
        ),
        "fired_rules": TEXT,
    }

    def __init__(
        self,
        origins: DataFrame,
        baselines: Baselines,
        settings: ScoringRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(settings)
        self.origins = origins
        self.baselines = baselines

    def find(self, transactions: DataFrame) -> DataFrame:
        scored_df = score_against_baselines(
            transactions, self.origins, self.baselines, self.settings
        )
        return scored_df.filter(is_suspect()).withColumn("fired_rules", fired_rules())
