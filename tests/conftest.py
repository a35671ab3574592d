"""Shared Spark session and data fixtures. TEST_DATA_DIR points to the directory of sample exports."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import RawBankTables, load_raw_export
from ledgerlens.operators.sizing import HOT_GROUP_SETTING
from ledgerlens.operators.staging import CHECKPOINT_SETTING
from ledgerlens.session import build_session
from tests import builders
from tests.awkward import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """A session that forces the large-data code paths on small inputs, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_GROUP_SETTING, "12")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_export() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_export() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return builders.write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def make_bank(spark, tmp_path_factory) -> Callable[..., RawBankTables]:
    """Build ``RawBankTables`` from a few raw rows per table."""

    def build(**tables) -> RawBankTables:
        return load_raw_export(
            spark, builders.write_export(tmp_path_factory.mktemp("bank"), **tables)
        )

    return build


@pytest.fixture(scope="session")
def make_frame(tmp_path_factory) -> Callable[[SparkSession, list, str], DataFrame]:
    """Build a Parquet-backed DataFrame from tuples, so Spark has size statistics as in production."""

    def build(session: SparkSession, rows: list, schema: str) -> DataFrame:
        return builders.create_parquet_df(
            session, tmp_path_factory.mktemp("frame"), rows, schema
        )

    return build
