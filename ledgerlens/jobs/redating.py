"""Clean tables with custom date settings and report the changes for review before adoption."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import RawBankTables
from ledgerlens.concurrency import map_concurrently
from ledgerlens.operators.joins import union_all
from ledgerlens.sources.warehouse import Warehouse

DATED_TABLES = ("customers", "accounts", "loans", "transactions")


def store_and_compare(
    bank: RawBankTables, channels: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Clean and write the tables with date columns, and diff them against the default parsing.

    Args:
        channels: Additional raw transaction sources, keyed by output table name.

    Returns:
        One row per date that differs between the bank's date settings (``new_value``) and the
        default settings (``old_value``). The comparison is null-safe.
    """
    sources = {table: (bank, table) for table in DATED_TABLES}
    for name, raw_df in channels.items():
        sources[name] = bank.with_raw_table("transactions", raw_df), "transactions"

    def write_and_diff(name: str) -> DataFrame:
        source, table = sources[name]
        stored_df = warehouse.write_table(
            name, source.clean_table(table), schemas.CLEAN_SCHEMAS[table]
        )
        baseline_df = RawBankTables(source.spark, source.raw, source.cut_off).table(
            table
        )
        return _find_changed_dates(baseline_df, stored_df, table).selectExpr(
            f"'{name}' as table_name", "*"
        )

    return union_all(map_concurrently(bank.spark, sources, write_and_diff).values())


def _find_changed_dates(old_df: DataFrame, new_df: DataFrame, table: str) -> DataFrame:
    schema = schemas.TYPED_SCHEMAS[table]
    primary_key = schemas.get_primary_key(schema)
    value_pairs = (
        F.struct(
            F.lit(col_name).alias("column_name"),
            F.col(f"old.{col_name}").alias("old_value"),
            F.col(f"new.{col_name}").alias("new_value"),
        )
        for col_name, data_type in schema.items()
        if data_type == schemas.TIMESTAMP
    )
    joined_df = old_df.alias("old").join(new_df.alias("new"), primary_key)
    unpivoted_df = joined_df.select(
        F.col(primary_key).alias("record_id"), F.inline(F.array(*value_pairs))
    )
    return unpivoted_df.filter("old_value is distinct from new_value")
