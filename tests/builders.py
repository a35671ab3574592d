"""Builders for small test tables. All names and values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens import schemas
from ledgerlens.sources.parquet import FALLBACK_TABLE, get_input_path

LOOKUP_NAMES = {
    "account_statuses": [
        "Active",
        "INACTIVE",
        "Closed by bank",
        "Active, under review",
    ],
    "account_types": ["Everyday", "Savings"],
    "customer_types": ["Person", "Company"],
    "loan_statuses": ["Performing", "Overdue", "In default", "Delinquent"],
    "transaction_types": ["Wire", "Card Purchase"],
}

BASE_TIME = datetime(2023, 3, 1, 12)

_DEFAULT_VALUES = {
    "transactions": {
        "account_origin_id": 1,
        "account_destination_id": 2,
        "transaction_type_id": 1,
        "amount": "10",
        "transaction_date": str(BASE_TIME),
        "branch_id": 1,
    },
    "accounts": {"customer_id": 1, "account_type_id": 1, "account_status_id": 1},
    "loans": {"account_id": 1, "loan_status_id": 1},
    "customers": {"first_name": "Ada", "last_name": "Quill", "customer_type_id": 1},
    "branches": {"branch_name": "Head Office"},
}


def timestamp_after(**offset: float) -> str:
    """Return ``BASE_TIME`` plus the given ``timedelta`` offset as a timestamp string."""
    return str(BASE_TIME + timedelta(**offset))


def build_raw_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from partial rows, filling in defaults. Ids and source order start at 1."""
    schema = schemas.INPUT_SCHEMAS[table]
    sequence_columns = [schemas.SOURCE_SEQ, schemas.get_primary_key(schema)]
    records = [
        {
            **dict.fromkeys(sequence_columns, row_number),
            **_DEFAULT_VALUES.get(table, {}),
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    arrow_types = {schemas.KEY: pa.int64(), schemas.TEXT: pa.string()}
    return pa.Table.from_pylist(
        records, pa.schema({name: arrow_types[dtype] for name, dtype in schema.items()})
    )


def write_export(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the lookups and one branch."""
    defaults = {
        table: [{"status_name": name, "type_name": name} for name in names]
        for table, names in LOOKUP_NAMES.items()
    }
    defaults["branches"] = [{}]
    for table in schemas.INPUT_SCHEMAS:
        rows = tables.get(table, defaults.get(table, []))
        pq.write_table(
            build_raw_table(table, rows), get_input_path(str(output_dir), table)
        )
    fallback = build_raw_table("transactions", tables.get(FALLBACK_TABLE, []))
    pq.write_table(fallback, get_input_path(str(output_dir), FALLBACK_TABLE))
    return str(output_dir)


def create_parquet_df(
    spark: SparkSession, output_dir: Path, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        output_dir / "rows.parquet",
    )
    return spark.read.schema(schema).parquet(str(output_dir))


def column(df: DataFrame, name: str, order_by: str = "transaction_id") -> list:
    """Collect the values of column ``name``, sorted by ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]
