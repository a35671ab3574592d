"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.functions.dates import start_of_day
from ledgerlens.settings import DEFAULT_CUTOFF_DATE
from ledgerlens.sources.parquet import get_input_path, stream_raw_transactions
from ledgerlens.sources.warehouse import Warehouse
from ledgerlens.sql_definitions import build_query
from ledgerlens.streaming.alerts import BurstAlerts, FraudAlerts
from ledgerlens.streaming.feed import TransactionFeed
from ledgerlens.streaming.frozen import get_or_create_baselines
from ledgerlens.streaming.totals import (
    AccountBaselines,
    BranchDailyTotals,
    QualityCounters,
)
from tests.builders import timestamp_after, column, build_raw_table
from tests.comparison import assert_matches_sql
from tests.measuring import get_input_rows_by_stage

NUM_FILES = 4


class FailOnceTable(BranchDailyTotals):
    """Fails the stream once, in a micro-batch that other tables have already committed."""

    has_failed = False

    def changes(self, batch, current):
        if batch.number == 2 and not self.has_failed:
            self.has_failed = True
            raise ConnectionError("the cluster went away")
        return super().changes(batch, current)


@pytest.fixture(scope="module", params=["spark", "spark_at_scale"])
def results(request, awkward_export, tmp_path_factory):
    """Return all tables after streaming out-of-order micro-batches with one failure and restart."""
    spark = request.getfixturevalue(request.param)
    input_dir = tmp_path_factory.mktemp("arrivals")
    output_dir = str(tmp_path_factory.mktemp("feed"))
    raw_table = pq.read_table(get_input_path(awkward_export, "transactions"))
    for file_index in range(NUM_FILES):
        shard = raw_table.take(list(range(file_index, len(raw_table), NUM_FILES)))
        pq.write_table(shard, input_dir / f"{file_index}.parquet")

    bank = load_raw_export(spark, awkward_export)
    history_df = bank.history.filter(
        F.col("transaction_date") < start_of_day(date(2024, 1, 1))
    )
    baselines = get_or_create_baselines(
        Warehouse(spark, output_dir), lambda: history_df
    )
    live_tables = {
        "stream_score_transactions": FraudAlerts(bank.origins, baselines),
        "stream_burst_alerts": BurstAlerts(),
        "stream_branch_daily_totals": FailOnceTable(),
        "stream_account_baselines": AccountBaselines(),
        "stream_quality_counters": QualityCounters(),
    }
    feed = TransactionFeed(
        spark,
        output_dir,
        bank.cut_off,
        bank.raw("accounts"),
        list(live_tables.values()),
    )
    with pytest.raises(StreamingQueryException, match="went away"):
        feed.catch_up(
            stream_raw_transactions(spark, str(input_dir), max_files_per_batch=1)
        )
    feed.catch_up(stream_raw_transactions(spark, str(input_dir), max_files_per_batch=1))
    tables = {name: feed.read(table) for name, table in live_tables.items()}
    return {**tables, "stream_clean_transactions": feed.transactions()}


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_transactions",
        "stream_score_transactions",
        "stream_burst_alerts",
        "stream_branch_daily_totals",
        "stream_account_baselines",
        "stream_quality_counters",
    ],
)
def test_streaming_result_matches_batch_result(results, awkward_export, name):
    assert assert_matches_sql(results[name], awkward_export, build_query(name)) > 0


def test_late_rows_trigger_alerts_and_lower_seq_duplicates_retract_them(
    spark, tmp_path
):
    alerts = BurstAlerts()
    totals = BranchDailyTotals()
    baselines = AccountBaselines()
    live_tables = [alerts, totals, baselines]
    feed = TransactionFeed(
        spark, str(tmp_path / "feed"), DEFAULT_CUTOFF_DATE, live_tables=live_tables
    )
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def ingest_batch(name: str, rows: list[dict]) -> None:
        pq.write_table(
            build_raw_table("transactions", rows), input_dir / f"{name}.parquet"
        )
        feed.catch_up(stream_raw_transactions(spark, str(input_dir)))

    ingest_batch(
        "five",
        [{"transaction_date": timestamp_after(minutes=10 * n)} for n in range(5)],
    )
    ingest_batch(
        "future",
        [{"source_seq": 7, "transaction_id": 7, "transaction_date": "2030-01-01"}],
    )
    assert feed.read(alerts).isEmpty()

    backdated_fields = {"transaction_date": timestamp_after(minutes=-20)}
    ingest_batch("late", [{"source_seq": 8, "transaction_id": 8, **backdated_fields}])
    assert column(feed.read(alerts), "transaction_id") == [5]

    null_fields = {"transaction_date": None, "amount": None}
    ingest_batch(
        "first",
        [{"source_seq": -key, "transaction_id": key, **null_fields} for key in (7, 8)],
    )
    assert feed.read(alerts).isEmpty()
    assert feed.read(totals).collect() == [(1, date(2023, 3, 1), 5, 0, 50)]
    assert feed.read(baselines).collect() == [
        (1, 5, 10, 0, datetime(2023, 3, 1, 12, 40))
    ]

    feed.live_tables = [QualityCounters()]
    with pytest.raises(StreamingQueryException, match="start the feed in a new folder"):
        ingest_batch("more", [{}])


def test_small_batch_scans_small_fraction_of_large_table(spark, tmp_path):
    def build_raw_transactions(ids_df):
        return ids_df.selectExpr(
            "id as source_seq",
            "if(id % 100 = 3, id * 1000003 + 10000000000, id) as transaction_id",
            "if(id % 3 = 0, 0, 1 + id % 500) as account_origin_id",
            *(
                f"1L as {name}_id"
                for name in ("account_destination", "transaction_type", "branch")
            ),
            "'10' as amount",
            "string(timestamp_ntz'2023-01-01' + interval '1' minute * id) as transaction_date",
            "string(null) as description",
        )

    num_rows, alerts = 1_000_000, BurstAlerts()
    feed = TransactionFeed(
        spark, str(tmp_path), DEFAULT_CUTOFF_DATE, live_tables=[alerts]
    )
    feed.process(build_raw_transactions(spark.range(num_rows).filter("id != 60000")), 0)
    last_stage_id = max(get_input_rows_by_stage(spark))
    late_duplicate_and_new_ids_df = spark.range(60_000, 60_002).union(
        spark.range(num_rows, num_rows + 8)
    )
    feed.process(build_raw_transactions(late_duplicate_and_new_ids_df), 1)
    assert (
        sum(
            count
            for stage_id, count in get_input_rows_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        < num_rows / 10
    )
    assert feed.read(alerts).count() == len(range(0, num_rows + 8, 3)) - 5


def test_rejects_existing_tables_without_checkpoint(spark, awkward_export, tmp_path):
    feed = TransactionFeed(spark, str(tmp_path), DEFAULT_CUTOFF_DATE)
    feed.process(load_raw_export(spark, awkward_export).raw("transactions"), 0)
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        feed.catch_up(
            stream_raw_transactions(
                spark, get_input_path(awkward_export, "transactions")
            )
        )
