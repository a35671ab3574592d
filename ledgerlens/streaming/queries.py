"""Streaming jobs that read raw transactions from a directory of Parquet tables.

Each job processes all available files and returns its output table. When rerun with the same
``output_dir``, it resumes from the checkpoint and reads only new files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.functions.dates import start_of_day
from ledgerlens.operators.staging import scratch_path
from ledgerlens.settings import get_cutoff_date, start_of_year
from ledgerlens.sources import parquet
from ledgerlens.sources.warehouse import Warehouse
from ledgerlens.streaming.alerts import BurstAlerts, FraudAlerts
from ledgerlens.streaming.feed import LiveTable, TransactionFeed
from ledgerlens.streaming.frozen import get_or_create_baselines
from ledgerlens.streaming.totals import (
    AccountBaselines,
    BranchDailyTotals,
    QualityCounters,
)


def _run_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    live: LiveTable | None = None,
    flag_orphans: bool = False,
) -> DataFrame:
    """Process all available data and return the live table if given, otherwise the clean table."""
    feed = TransactionFeed(
        spark,
        output_dir or scratch_path(spark, "feed"),
        get_cutoff_date(spark),
        parquet.read_input(spark, data_dir, "accounts") if flag_orphans else None,
        [live] if live else [],
    )
    input_path = parquet.get_input_path(data_dir, "transactions")
    feed.catch_up(parquet.stream_raw_transactions(spark, input_path))
    return feed.read(live) if live else feed.transactions()


def stream_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and flag transactions as they arrive."""
    return _run_feed(spark, data_dir, output_dir, flag_orphans=True)


def stream_quality_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the feed's data quality counters."""
    return _run_feed(spark, data_dir, output_dir, QualityCounters(), flag_orphans=True)


def stream_branch_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each branch's daily transaction count and total amount."""
    return _run_feed(spark, data_dir, output_dir, BranchDailyTotals())


def stream_account_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each account's mean amount and standard deviation for the outlier rule."""
    return _run_feed(spark, data_dir, output_dir, AccountBaselines())


def stream_burst_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an account makes more than five transactions within an hour."""
    return _run_feed(spark, data_dir, output_dir, BurstAlerts())


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    frozen_before: date | None = None,
) -> DataFrame:
    """Raise fraud alerts using baselines frozen on the first run, by default from prior years' data."""
    bank = load_raw_export(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or scratch_path(spark, "feed"))
    is_historical = F.col("transaction_date") < start_of_day(
        frozen_before or start_of_year(bank.cut_off)
    )
    baselines = get_or_create_baselines(
        warehouse, lambda: bank.history.filter(is_historical)
    )
    return _run_feed(
        spark, data_dir, warehouse.folder, FraudAlerts(bank.origins, baselines)
    )
