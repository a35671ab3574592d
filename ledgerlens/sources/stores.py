"""Backends that persist tables between jobs: Parquet, the session catalog or a SQL database."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from ledgerlens import schemas
from ledgerlens.naming import to_source_name
from ledgerlens.operators.staging import release, stage
from ledgerlens.schemas import ColumnTypes
from ledgerlens.sources import files

_PARTITION_COLUMNS = {schemas.SCORED_TABLE: ("transaction_year", "transaction_month")}

_TABLE_NOT_FOUND_PATTERN = re.compile(r"does(n't| not) exist|not found", re.IGNORECASE)


class MissingTableError(LookupError):
    """Raised when a required table is missing or was only partially written."""


class TableStore(Protocol):
    """Interface for overwriting and reading whole tables by name."""

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, replacing all existing rows."""

    def read_table(self, name: str, schema: ColumnTypes) -> DataFrame:
        """Read the table with its declared schema."""

    def column_names(self, name: str) -> list[str]:
        """Return the stored table's column names, or an empty list if they are unavailable."""


@dataclass(frozen=True)
class ParquetStore:
    """Table store with one Parquet directory per table.

    Scored transactions are always partitioned by year and month, so that date filters can prune
    partitions. External readers see those two columns last.

    Attributes:
        gathers_months: Rebalance by month before writing. Set to False if already clustered.
    """

    spark: SparkSession
    folder: str
    gathers_months: bool = True

    def write_table(self, name: str, df: DataFrame) -> None:
        columns = [
            column if column in df.columns else to_source_name(column)
            for column in _PARTITION_COLUMNS.get(name, ())
        ]
        # Rebalancing clusters rows by month and splits oversized partitions.
        output_df = (
            df.hint("rebalance", *columns) if columns and self.gathers_months else df
        )
        path = f"{self.folder}/{name}"
        writer = files.create_overwrite_writer(output_df, path)
        writer.parquet(path, partitionBy=columns or None, compression=files.TEXT_CODEC)

    def column_names(self, name: str) -> list[str]:
        path = f"{self.folder}/{name}"
        data_paths = files.glob_paths(
            self.spark, f"{files.escape_glob(path)}/{{part-*,*=*}}"
        )
        is_readable = data_paths and files.is_write_complete(self.spark, path)
        return self.spark.read.parquet(path).columns if is_readable else []

    def read_table(self, name: str, schema: ColumnTypes) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not files.is_write_complete(self.spark, path):
            raise MissingTableError(
                f"The table {path} is absent or was not written to its end"
            )
        return (
            self.spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)
        )


@dataclass(frozen=True)
class CatalogStore:
    """Table store that writes to ``folder`` and registers tables in the catalog for SQL access."""

    spark: SparkSession
    folder: str

    def write_table(self, name: str, df: DataFrame) -> None:
        path = f"{self.folder}/{name}"
        files.create_overwrite_writer(df, path).saveAsTable(name, "parquet", path=path)

    def read_table(self, name: str, schema: ColumnTypes) -> DataFrame:
        if not self.spark.catalog.tableExists(name):
            raise MissingTableError(f"The catalog has no table {name}")
        return schemas.conform_to_schema(self.spark.table(name), schema)

    def column_names(self, name: str) -> list[str]:
        return (
            self.spark.table(name).columns
            if self.spark.catalog.tableExists(name)
            else []
        )


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings. The JDBC driver must be on Spark's classpath.

    Attributes:
        connections: Maximum number of concurrent read or write tasks.
    """

    url: str
    user: str = ""
    password: str = field(default="", repr=False)
    connections: int = 13

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> JdbcConfig | None:
        """Build a MySQL config from DB_HOST, DB_PORT, DB_USER, DB_PASSWORD and DB_NAME.

        For other databases, set DB_URL to the JDBC URL. Returns ``None`` if neither DB_NAME nor
        DB_URL is set.
        """
        url = environment.get("DB_URL")
        db_name = environment.get("DB_NAME")
        if not url and not db_name:
            return None
        host = environment.get("DB_HOST", "localhost")
        port = environment.get("DB_PORT", "3306")
        url_params = (
            "characterEncoding=UTF-8&rewriteBatchedStatements=true&useCursorFetch=true"
        )
        return cls(
            url or f"jdbc:mysql://{host}:{int(port)}/{db_name}?{url_params}",
            environment.get("DB_USER", "root"),
            environment.get("DB_PASSWORD", ""),
        )

    @property
    def is_mysql(self) -> bool:
        return self.url.startswith("jdbc:mysql:")

    def quote(self, column: str) -> str:
        return f"`{column}`" if self.is_mysql else f'"{column}"'

    def column_changes(self, schema: StructType) -> str:
        """Return ALTER TABLE clauses that add the microsecond precision Spark omits in MySQL."""
        timestamp_cols = (
            column.name for column in schema if column.dataType == TimestampNTZType()
        )
        clauses = (f"MODIFY {self.quote(name)} DATETIME(6)" for name in timestamp_cols)
        return ", ".join(clauses) if self.is_mysql else ""

    def options(self, table: str) -> dict[str, str]:
        """Return the Spark JDBC reader and writer options for a table."""
        credentials = {"user": self.user, "password": self.password}
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **{key: value for key, value in credentials.items() if value},
        }


@dataclass(frozen=True)
class DatabaseStore:
    """Table store backed by a SQL database, with parallel JDBC reads and writes.

    Each table has a single-row marker table, ``<name>_loaded``. It is cleared before a load and
    populated afterwards with the ID bounds that split the table into even read partitions.
    """

    spark: SparkSession
    database: JdbcConfig

    def write_table(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, validate its row count, and mark the load as complete.

        If an executor is lost just after committing, the task retry inserts its rows again. The
        count check raises an error instead of silently keeping duplicates, and a rerun fixes it.
        """
        staged_df = stage(df, "database-rows")
        key = _get_partition_column(df.schema)
        expected, bounds = staged_df.agg(F.count("*"), self._part_bounds(key)).first()
        marker_df = self.spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(sorted(set(bounds or [])))).alias("bounds")
        )
        self._save(f"{name}_loaded", marker_df.limit(0), "overwrite")
        self._save(name, staged_df.limit(0), "overwrite")
        if alter_clauses := self.database.column_changes(df.schema):
            self._run_on_empty_table(name, f"ALTER TABLE {name} {alter_clauses}")
        if key:
            index_ddl = (
                f"CREATE INDEX {name}_by_id ON {name} ({self.database.quote(key)})"
            )
            self._run_on_empty_table(name, index_ddl)
        self._save(name, staged_df, "append")
        release(staged_df)
        actual = self._read(f"(SELECT COUNT(*) AS n FROM {name}) counted").first()[0]
        if actual != expected:
            raise RuntimeError(
                f"The table {name} holds {actual} rows and not {expected}"
            )
        self._save(f"{name}_loaded", marker_df, "append")

    def read_table(self, name: str, schema: ColumnTypes) -> DataFrame:
        marker = (
            self.column_names(f"{name}_loaded") and self._read(f"{name}_loaded").first()
        )
        if not marker:
            raise MissingTableError(
                f"The table {name} is absent or was not written to its end"
            )
        df = self._read(name)
        if bounds := json.loads(marker.bounds):
            ranges = _build_range_predicates(self.database.quote(df.columns[0]), bounds)
            options = self.database.options(name)
            df = self.spark.read.jdbc(
                options["url"], name, predicates=ranges, properties=options
            )
        return schemas.conform_to_schema(df, schema)

    def column_names(self, name: str) -> list[str]:
        try:
            return self._read(name).columns
        except (AnalysisException, Py4JJavaError) as error:
            if _TABLE_NOT_FOUND_PATTERN.search(
                f"{error} {getattr(error, '_cause', '')}"
            ):
                return []
            raise

    def _part_bounds(self, key: str | None) -> Column:
        """Return ID quantiles as partition bounds; outliers would skew equal-width ranges."""
        num_partitions = self.database.connections
        quantiles = [i / num_partitions for i in range(1, num_partitions)]
        return F.percentile_approx(key, quantiles) if key and quantiles else F.array()

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self.database.options(table))

    def _save(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, **self.database.options(table))

    def _run_on_empty_table(self, name: str, statement: str) -> None:
        """Execute a statement by reading the table, as Spark only runs custom SQL on connect."""
        reader = self.spark.read.format("jdbc").option(
            "sessionInitStatement", statement
        )
        reader.load(**self.database.options(name)).isEmpty()


def get_configured_store(spark: SparkSession) -> DatabaseStore | None:
    """Return the database store configured through environment variables, if any."""
    jdbc_config = JdbcConfig.from_environment()
    return DatabaseStore(spark, jdbc_config) if jdbc_config else None


def _get_partition_column(schema: StructType) -> str | None:
    return schema[0].name if schema[0].dataType == LongType() else None


def _build_range_predicates(key: str, bounds: Sequence[int]) -> list[str]:
    inner_ranges = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [
        f"{key} IS NULL OR {key} < {bounds[0]}",
        *inner_ranges,
        f"{key} >= {bounds[-1]}",
    ]
