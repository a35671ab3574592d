"""Tests for sharding with extendible hashing."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.sharding import build_directory, write_shards
from tests.llm.corpora import assert_rows_equal, build_edge_case_rows, generate_text

MAX_SHARD_SIZE = 3000
ROWS = [(n, generate_text(n, 5 + n % 40)) for n in range(300)]


def assign_and_validate_shards(documents_df, key="doc_id") -> dict[int, list]:
    """Return rows by shard ID, asserting valid shard sizes and no unnecessary splits."""
    assigned_df = build_directory(documents_df, MAX_SHARD_SIZE, key).assign(
        documents_df
    )
    assert_rows_equal(assigned_df.drop("shard"), map(tuple, documents_df.collect()))
    rows_by_shard = defaultdict(list)
    bucket_bytes = defaultdict(int)
    for row in assigned_df.collect():
        rows_by_shard[row.shard].append(row)
        for shift in range(row.shard.depth + 1):
            bucket_bytes[row.shard.shard_id >> shift] += len((row.text or "").encode())
    for shard, rows in rows_by_shard.items():
        assert (shard.shard_rows, shard.shard_bytes) == (
            len(rows),
            bucket_bytes[shard.shard_id],
        )
        assert shard.is_oversized == (shard.shard_bytes > MAX_SHARD_SIZE)
        assert not shard.is_oversized or len(set(rows)) == 1
        assert shard.depth == 0 or bucket_bytes[shard.shard_id >> 1] > MAX_SHARD_SIZE
    return {shard.shard_id: rows for shard, rows in rows_by_shard.items()}


def test_splits_only_oversized_buckets(make_documents):
    rows = [
        *ROWS,
        (500, "é" * 600_000),
        *[(501, "x" * 2000)] * 2,
        *build_edge_case_rows(),
    ]
    shards = assign_and_validate_shards(make_documents(rows)).values()
    assert sorted(rows[0].doc_id for rows in shards if rows[0].shard.is_oversized) == [
        500,
        501,
    ]


def test_rows_are_colocated_by_key_unless_oversized(spark_at_scale, make_documents):
    source = F.expr("if(doc_id % 3 = 0, 'hot', nullif(string(doc_id % 50), '7'))")
    documents_df = make_documents(ROWS, spark_at_scale).withColumn("source", source)
    shards_by_source = defaultdict(set)
    for shard_id, rows in assign_and_validate_shards(documents_df, "source").items():
        for row in rows:
            shards_by_source[row.source].add(shard_id)
    assert [
        source for source, shards in shards_by_source.items() if len(shards) > 1
    ] == ["hot"]


def test_adding_rows_only_splits_existing_shards(make_documents):
    before, after = (
        {
            row.doc_id: f"{shard_id:b}"
            for shard_id, rows in shards.items()
            for row in rows
        }
        for shards in (
            assign_and_validate_shards(make_documents(ROWS[:size]))
            for size in (120, 300)
        )
    )
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())


def test_each_shard_is_written_as_one_file(spark, make_documents, tmp_path):
    documents_df = make_documents(ROWS[:100])
    directory = build_directory(documents_df, MAX_SHARD_SIZE)
    write_shards(documents_df, directory, str(tmp_path / "shards"))
    assert (
        len(list(tmp_path.glob("shards/shard_id=*/*.parquet")))
        == directory.shards.count()
        > 1
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        ROWS[:100],
    )


def test_empty_input_returns_no_shards(make_documents):
    assert assign_and_validate_shards(make_documents([])) == {}


@pytest.mark.parametrize("rows", [ROWS[:100] + build_edge_case_rows(), []])
def test_query_result_matches_written_shards(
    spark, make_documents, tmp_path, monkeypatch, rows
):
    make_documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "MAX_SHARD_BYTES", MAX_SHARD_SIZE)
    monkeypatch.setattr(
        queries, "scratch_path", lambda _, purpose: str(tmp_path / purpose)
    )
    result_df = queries.extendible_hash_sharding(spark, str(tmp_path))

    written_rows, expected = [], []
    for file in tmp_path.glob("shards/shard_id=*/*.parquet"):
        shard_id = int(file.parent.name.removeprefix("shard_id="))
        shard_rows = [
            (row["doc_id"], row["text"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        sizes = [(doc_id, len((text or "").encode())) for doc_id, text in shard_rows]
        expected += [
            (*size, shard_id, len(sizes), sum(n for _, n in sizes)) for size in sizes
        ]
        written_rows += shard_rows
    assert Counter(written_rows) == Counter(rows)
    manifest_df = result_df.select(
        "doc_id", "n_bytes", "shard_id", "shard_rows", "shard_bytes"
    )
    assert_rows_equal(manifest_df, expected)


def test_query_runs_no_python_on_executors(spark, small_export):
    result_df = queries.extendible_hash_sharding(spark, small_export)
    assert result_df.where("shard_id is not null").count() == 200
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_shard_listing_does_not_shuffle_text_column(
    spark_at_scale, small_export, capsys
):
    queries.extendible_hash_sharding(spark_at_scale, small_export).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
