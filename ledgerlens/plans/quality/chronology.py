"""Checks for valid dates in the wrong order. Cleaning only validates each date in isolation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import BankTables
from ledgerlens.operators.joins import lookup_join, union_all

# Expected (earlier, later) date columns, keyed by table and conflict name.
_EXPECTED_ORDER: Mapping[str, Mapping[str, tuple[str, str]]] = {
    "accounts": {"opened_before_birth": ("date_of_birth", "opening_date")},
    "loans": {
        "ends_before_start": ("start_date", "estimated_end_date"),
        "starts_before_opening": ("opening_date", "start_date"),
    },
    "transactions": {"paid_before_opening": ("opening_date", "transaction_date")},
}


def date_order_conflicts(bank: BankTables) -> DataFrame:
    """Return one row per record and out-of-order date pair, including both dates.

    Compares dates rather than timestamps because many source values have no time component.
    """
    birth_dates = bank.table("customers").select("customer_id", "date_of_birth")
    opening_dates = bank.table("accounts").select("account_id", "opening_date")
    origin_accounts = opening_dates.withColumnRenamed("account_id", "account_origin_id")
    enriched_tables = {
        "accounts": lookup_join(bank.table("accounts"), birth_dates, "customer_id"),
        "loans": lookup_join(bank.table("loans"), opening_dates, "account_id"),
        "transactions": lookup_join(
            bank.table("transactions"), origin_accounts, "account_origin_id"
        ),
    }
    return union_all(
        _find_table_conflicts(table, df) for table, df in enriched_tables.items()
    )


def _find_table_conflicts(table: str, df: DataFrame) -> DataFrame:
    date_pairs = (
        F.struct(
            F.lit(conflict).alias("conflict"),
            F.to_date(earlier_col).alias("should_be_first"),
            F.to_date(later_col).alias("should_be_second"),
        )
        for conflict, (earlier_col, later_col) in _EXPECTED_ORDER[table].items()
    )
    record_id = F.col(schemas.get_primary_key(schemas.CLEAN_SCHEMAS[table])).alias(
        "record_id"
    )
    exploded = df.select(
        F.lit(table).alias("table_name"), record_id, F.inline(F.array(*date_pairs))
    )
    return exploded.filter("should_be_first > should_be_second")
