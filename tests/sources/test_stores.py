from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.sources.stores import (
    CatalogStore,
    JdbcConfig,
    DatabaseStore,
    MissingTableError,
    ParquetStore,
)
from tests.comparison import assert_same_rows

SCHEMA = schemas.select_fields(
    schemas.SCORED_SCHEMA,
    "transaction_id",
    "amount",
    "transaction_date",
    "description",
    "is_night",
)
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 0, 1)
ROWS = [
    (2**63 - 1, Decimal("9999999999999999.99"), DST_GAP_TIMESTAMP, "é🎁" * 9000, True),
    (-5, Decimal("-0.01"), datetime(1678, 1, 1), ' "a",\n\\ ', False),
    (None, None, None, None, None),
]


@pytest.fixture(params=["parquet", "catalog", "database"])
def store(request, spark_at_scale, tmp_path):
    if request.param == "database":
        # Use Spark's bundled Derby as an embedded in-memory database, so no server or port is needed.
        return DatabaseStore(
            spark_at_scale, JdbcConfig("jdbc:derby:memory:stores;create=true")
        )
    store_cls = ParquetStore if request.param == "parquet" else CatalogStore
    return store_cls(spark_at_scale, str(tmp_path))


def test_overwritten_table_round_trips_schema_and_rows(store, make_frame):
    store.write_table(
        "kept", make_frame(store.spark, [(1, "old")], "other int, shape string")
    )
    for _ in range(2):
        store.write_table("kept", make_frame(store.spark, ROWS, schemas.to_ddl(SCHEMA)))
    stored_df = store.read_table("kept", SCHEMA)
    assert stored_df.dtypes == list(SCHEMA.items())
    assert_same_rows(stored_df.collect(), ROWS)


def test_column_changes_are_applied_before_rows_are_written(spark):
    class ExtraColumnConfig(JdbcConfig):
        def column_changes(self, schema):
            return 'ADD COLUMN "mark" INT DEFAULT 7'

    store = DatabaseStore(
        spark, ExtraColumnConfig("jdbc:derby:memory:stores;create=true")
    )
    store.write_table("marked", spark.range(1))
    assert store.read_table("marked", {"id": "bigint", "mark": "int"}).collect() == [
        (0, 7)
    ]

    schema = schemas.create_empty_df(spark, SCHEMA).schema
    alter_clause = JdbcConfig("jdbc:mysql://db.example/bank").column_changes(schema)
    assert alter_clause == "MODIFY `transaction_date` DATETIME(6)"


def test_rejects_partially_written_parquet_table(spark, tmp_path):
    (tmp_path / "partial").mkdir()
    (tmp_path / "partial" / "part-0.parquet").touch()
    with pytest.raises(MissingTableError):
        ParquetStore(spark, str(tmp_path)).read_table("partial", SCHEMA)


def test_rejects_partially_written_database_table(spark):
    class PartialWriteStore(DatabaseStore):
        def _save(self, table, df, mode):
            super()._save(table, df.limit(3), mode)
            if mode == "append":
                raise ConnectionError("the cluster went away")

    config = JdbcConfig("jdbc:derby:memory:stores;create=true", connections=4)
    store = DatabaseStore(spark, config)
    schema = {"id": "bigint"}
    with pytest.raises(MissingTableError):
        store.read_table("halved", schema)
    store.write_table("halved", spark.range(99).union(spark.range(10**15, 10**15 + 1)))
    partition_sizes = (
        store.read_table("halved", schema)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sorted(row["count"] for row in partition_sizes) == pytest.approx(
        [25] * 4, abs=1
    )
    with pytest.raises(ConnectionError):
        PartialWriteStore(spark, config).write_table("halved", spark.range(100))
    with pytest.raises(MissingTableError):
        store.read_table("halved", schema)


def test_jdbc_config_is_loaded_from_environment():
    assert JdbcConfig.from_environment({"DB_HOST": "db.example"}) is None
    # Dummy credentials for testing only.
    credentials = {"DB_USER": "reports", "DB_PASSWORD": "not-a-real-password"}
    connection_env = {"DB_HOST": "db.example", "DB_PORT": "3307", "DB_NAME": "bank"}
    config = JdbcConfig.from_environment({**connection_env, **credentials})
    assert config.url.startswith("jdbc:mysql://db.example:3307/bank?")
    assert (config.user, config.password) == tuple(credentials.values())
    assert credentials["DB_PASSWORD"] not in repr(config)
