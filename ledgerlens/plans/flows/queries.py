"""Fund flow queries, on raw Parquet tables or a previous run's output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables
from ledgerlens.plans.flows import network, transfers


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers followed by a transfer in the opposite direction within a day."""
    return transfers.find_round_trips(load_bank_tables(spark, data_dir).history)


def trace_suspect_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace suspect funds for up to five hops, each within a day of the previous transfer."""
    return transfers.trace_suspect_funds(load_bank_tables(spark, data_dir).scores)


def suspect_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by suspect transactions so they can be investigated together."""
    return network.suspect_rings(load_bank_tables(spark, data_dir).scores)


def account_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's share of the risk after propagation through the transfer graph."""
    return network.risk_propagation(load_bank_tables(spark, data_dir).scores)
