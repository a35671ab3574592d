"""Column profiles and duplicate key conflicts for the raw tables, before cleaning."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import RawBankTables
from ledgerlens.concurrency import map_concurrently
from ledgerlens.operators.joins import union_all
from ledgerlens.operators.profiling import find_key_conflicts, profile_columns

DEDUPLICATED_BY_ID = ("customers", "accounts", "loans", "transactions")


def _union_table_reports(
    bank: RawBankTables, tables: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    reports = map_concurrently(bank.spark, tables, build_report)
    return union_all(
        report.select(F.lit(table).alias("table_name"), "*")
        for table, report in reports.items()
    )


def profile_raw_columns(bank: RawBankTables) -> DataFrame:
    """Profile missing values, distinct values, skew and length for every raw column."""
    return _union_table_reports(
        bank,
        schemas.RAW_SCHEMAS,
        lambda table: profile_columns(bank.raw(table).drop(schemas.SOURCE_SEQ)),
    )


def duplicate_key_conflicts(bank: RawBankTables) -> DataFrame:
    """Report duplicate keys and the columns where keeping the first row drops conflicting values."""
    return _union_table_reports(
        bank,
        DEDUPLICATED_BY_ID,
        lambda table: find_key_conflicts(
            bank.raw(table), schemas.get_primary_key(schemas.RAW_SCHEMAS[table])
        ),
    )
