"""Baselines persisted by a batch run, so that the stream always scores against the same snapshot."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.concurrency import run_concurrently
from ledgerlens.plans.risk.baselines import Baselines, account_baselines, high_amount
from ledgerlens.schemas import COUNT, KEY, MONEY, ColumnTypes
from ledgerlens.settings import DEFAULT_RULES, ScoringRules
from ledgerlens.sources.stores import MissingTableError
from ledgerlens.sources.warehouse import Warehouse

_ACCOUNT_BASELINES_TABLE = "frozen_account_baselines"
_ACCOUNT_BASELINES_SCHEMA: ColumnTypes = {
    "account_origin_id": KEY,
    "amount_count": COUNT,
    "mean_amount": "double",
    "std_amount": "double",
    "usual_ceiling": MONEY,
}

_THRESHOLD_TABLE = "frozen_high_amount"
_THRESHOLD_SCHEMA: ColumnTypes = {"high_amount": MONEY}


def freeze_baselines(
    history: DataFrame, warehouse: Warehouse, settings: ScoringRules = DEFAULT_RULES
) -> None:
    """Persist per-account amount statistics and the night rule's threshold, computed from ``history``."""

    def write_account_baselines() -> None:
        warehouse.write_table(
            _ACCOUNT_BASELINES_TABLE,
            account_baselines(history, settings),
            _ACCOUNT_BASELINES_SCHEMA,
        )

    def write_threshold() -> None:
        threshold = F.lit(high_amount(history, settings)).alias("high_amount")
        threshold_df = warehouse.spark.range(1, numPartitions=1).select(threshold)
        warehouse.write_table(_THRESHOLD_TABLE, threshold_df, _THRESHOLD_SCHEMA)

    run_concurrently(warehouse.spark, write_account_baselines, write_threshold)


def load_frozen_baselines(warehouse: Warehouse) -> Baselines:
    """Load the baselines written by ``freeze_baselines``."""
    baselines_df = warehouse.read_table(
        _ACCOUNT_BASELINES_TABLE, _ACCOUNT_BASELINES_SCHEMA
    )
    threshold = (
        warehouse.read_table(_THRESHOLD_TABLE, _THRESHOLD_SCHEMA).first().high_amount
    )
    return Baselines(
        baselines_df.select("account_origin_id", "usual_ceiling"), threshold
    )


def get_or_create_baselines(
    warehouse: Warehouse,
    load_history: Callable[[], DataFrame],
    settings: ScoringRules = DEFAULT_RULES,
) -> Baselines:
    """Load the frozen baselines, creating them on the first run and reusing them after restarts."""
    try:
        return load_frozen_baselines(warehouse)
    except MissingTableError:
        freeze_baselines(load_history(), warehouse, settings)
        return load_frozen_baselines(warehouse)
