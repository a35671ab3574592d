import pytest
from pyspark.sql import functions as F

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.cleaning.tables import dedup_and_parse
from tests.builders import write_export


def make_raw_transactions(session, export_dir, ids):
    rows = [{"transaction_id": txn_id} for txn_id in ids]
    return load_raw_export(session, write_export(export_dir, transactions=rows)).raw(
        "transactions"
    )


def test_rows_with_unique_ids_are_not_repartitioned(mid_scale, tmp_path):
    session = mid_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_df = make_raw_transactions(session, tmp_path, [*range(2000), 0, None, None])
    deduped_rows = (
        dedup_and_parse(raw_df, "transactions")
        .withColumn("part", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.source_seq for row in deduped_rows) == [*range(1, 2001), 2002]
    assert len({row.part for row in deduped_rows if row.transaction_id}) == 1


@pytest.mark.parametrize("repeated", [3, 2000])
def test_removes_exact_duplicates_regardless_of_count(mid_scale, tmp_path, repeated):
    raw_df = make_raw_transactions(mid_scale, tmp_path, range(2000))
    deduped_df = dedup_and_parse(
        raw_df.union(raw_df.filter(f"source_seq <= {repeated}")), "transactions"
    )
    assert sorted(row.transaction_id for row in deduped_df.collect()) == list(
        range(2000)
    )
