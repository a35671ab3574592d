"""Cleaning transformations for each raw table.

Only duplicates are removed. Missing, unparseable, negative, future and orphan values are kept, as
nulls or with a flag, so that every total can be reconciled with the source data. Orphan flags need
the parent table and are added in a separate step, ``with_orphan_flags``.
"""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions import dates
from ledgerlens.functions.columns import (
    ColumnOrName,
    as_column,
    built_once,
    null_to_false,
)
from ledgerlens.functions.numbers import parse_number
from ledgerlens.functions.text import normalize_text, standard_name
from ledgerlens.operators.dedup import dedup_by_id, dedup_by_key, dedup_exact
from ledgerlens.operators.joins import (
    find_missing_ids,
    flag_ids_shuffled,
    flag_ids_broadcast,
    flag_orphans,
    lookup_join,
)
from ledgerlens.operators.sizing import broadcast_limit, fits_broadcast
from ledgerlens.operators.staging import stage
from ledgerlens.schemas import SOURCE_SEQ
from ledgerlens.settings import DEFAULT_DATE_SETTINGS, DateSettings

# Reports group by these free-text columns, so they are null-filled and title-cased.
NAME_COLUMNS = ("street", "city", "country", "first_name", "last_name")


class OrphanCheck(NamedTuple):
    """A referential integrity check: the parent table and each orphan flag's foreign key."""

    parent: str
    flags: Mapping[str, str]


ORPHAN_FLAGS = {
    "accounts": OrphanCheck("customers", {"is_orphan_customer": "customer_id"}),
    "loans": OrphanCheck("accounts", {"is_orphan_account": "account_id"}),
    "transactions": OrphanCheck(
        "accounts",
        {
            "origin_orphan": "account_origin_id",
            "destination_orphan": "account_destination_id",
        },
    ),
}


def orphan_flags(table: str) -> Mapping[str, str]:
    """Return a table's orphan flags, if any, mapped to their foreign key columns."""
    return ORPHAN_FLAGS[table].flags if table in ORPHAN_FLAGS else {}


@built_once
def clean_value(
    column: str, kind: str, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> Column:
    """Parse one raw column as its declared type."""
    if kind == schemas.KEY:
        return as_column(column)
    if kind == schemas.TIMESTAMP:
        return dates.parse_timestamp(column, written.day_first, written.extra_formats)
    if kind == schemas.TEXT:
        return (
            standard_name(column) if column in NAME_COLUMNS else normalize_text(column)
        )
    return parse_number(column, kind)


def parse_raw_columns(
    raw_df: DataFrame, table: str, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Parse raw string columns into dates, numbers and normalized text. No rows are dropped."""
    columns = schemas.TYPED_SCHEMAS[table].items()
    return raw_df.withColumns(
        {
            name: clean_value(name, kind, written)
            for name, kind in columns
            if kind != schemas.KEY
        }
    )


def dedup_and_parse(
    raw_df: DataFrame, table: str, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Deduplicate by primary key, keeping the first row and its ``source_seq``, then parse."""
    key = schemas.get_primary_key(schemas.RAW_SCHEMAS[table])
    deduped_df = (
        dedup_by_id(raw_df, key)
        if table == "transactions"
        else dedup_by_key(raw_df, [key])
    )
    return parse_raw_columns(deduped_df, table, written)


def with_orphan_flags(
    df: DataFrame, table: str, parent_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Add a table's orphan flags.

    If the parent has too many keys to broadcast, joining to them would reshuffle the full rows for
    each flag, so the keys missing from the parent are broadcast instead. If those are also too
    many, a Bloom filter selects the rows to join to them. When broadcasting is disabled, only the
    raw key columns are joined, and the orphans are joined back to the rows by primary key.

    Args:
        df: ``raw_df`` deduplicated to the first row per key, with its ``source_seq``.
        parent_df: The raw or cleaned parent table. Only its primary key is used.
    """
    parent_table, flags = ORPHAN_FLAGS[table]
    primary_key, parent_key = (
        schemas.get_primary_key(schemas.RAW_SCHEMAS[name])
        for name in (table, parent_table)
    )
    if fits_broadcast(parent_df.select(parent_key)):
        return flag_orphans(df, parent_df, parent_key, flags)

    foreign_keys_df = raw_df.unpivot(
        [primary_key, SOURCE_SEQ], list(flags.values()), "_column", "_pointer"
    )
    parent_keys_df = parent_df.select(F.col(parent_key).alias("_pointer")).distinct()
    foreign_keys_df = foreign_keys_df.filter("_pointer is not null")
    if broadcast_limit(df.sparkSession) >= 0:
        missing_keys_df = stage(
            find_missing_ids(foreign_keys_df.select("_pointer"), parent_keys_df),
            "unknown-ids",
        )
        if fits_broadcast(missing_keys_df):
            return flag_ids_broadcast(df, missing_keys_df, flags)
        return flag_ids_shuffled(df, missing_keys_df, flags, skewed_like=raw_df)

    orphans_df = lookup_join(foreign_keys_df, parent_keys_df, "_pointer", "left_anti")
    first_orphan_seq_df = orphans_df.groupBy(primary_key).agg(
        *(
            F.min(F.when(F.col("_column") == column, F.col(SOURCE_SEQ))).alias(flag)
            for flag, column in flags.items()
        )
    )
    return df.join(first_orphan_seq_df, primary_key, "left").withColumns(
        {
            flag: F.isnull(column) | null_to_false(F.col(flag) == F.col(SOURCE_SEQ))
            for flag, column in flags.items()
        }
    )


def flag_self_transfer(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Return true when origin and destination are the same account; false when either is null."""
    return null_to_false(as_column(origin) == as_column(destination))


def with_transaction_flags(transactions_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Add the flags and calendar fields derived from a typed transaction's own columns."""
    timestamp_col = "transaction_date"
    return transactions_df.withColumns(
        {
            "is_future_date": dates.flag_future_dates(timestamp_col, cutoff_date),
            "is_self_transfer": flag_self_transfer(
                "account_origin_id", "account_destination_id"
            ),
            **dates.time_parts(timestamp_col, "transaction"),
            "is_weekend": dates.flag_weekend(timestamp_col),
            "is_night": dates.flag_night(timestamp_col),
        }
    )


def clean_addresses(raw_df: DataFrame) -> DataFrame:
    """Standardize the text, then drop exact duplicates. An id with two addresses keeps both."""
    return dedup_exact(parse_raw_columns(raw_df, "addresses"))


def clean_branches(raw_df: DataFrame) -> DataFrame:
    """Normalize the names, then drop exact duplicates. An id with two names keeps both."""
    return dedup_exact(parse_raw_columns(raw_df, "branches"))


def clean_customers(
    raw_df: DataFrame, cutoff_date: date, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Return one row per customer, with standardized names and future birth dates set to null."""
    customers_df = dedup_and_parse(raw_df, "customers", written)
    return customers_df.withColumn(
        "date_of_birth", dates.null_future_dates("date_of_birth", cutoff_date)
    )


def clean_accounts(
    raw_df: DataFrame, cutoff_date: date, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Return one typed row per account, with future opening dates set to null."""
    accounts_df = dedup_and_parse(raw_df, "accounts", written)
    return accounts_df.withColumn(
        "opening_date", dates.null_future_dates("opening_date", cutoff_date)
    )


def clean_loans(
    raw_df: DataFrame, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Return one typed row per loan. Future dates are allowed."""
    return dedup_and_parse(raw_df, "loans", written)


def clean_transactions(
    raw_df: DataFrame, cutoff_date: date, written: DateSettings = DEFAULT_DATE_SETTINGS
) -> DataFrame:
    """Return one typed row per transaction, with its flags and calendar fields."""
    return with_transaction_flags(
        dedup_and_parse(raw_df, "transactions", written), cutoff_date
    )


def clean_rows(
    raw_df: DataFrame,
    table: str,
    cutoff_date: date,
    written: DateSettings = DEFAULT_DATE_SETTINGS,
) -> DataFrame:
    """Clean any of the eleven tables, without adding orphan flags. Lookup tables pass through."""
    match table:
        case "addresses":
            return clean_addresses(raw_df)
        case "branches":
            return clean_branches(raw_df)
        case "customers":
            return clean_customers(raw_df, cutoff_date, written)
        case "accounts":
            return clean_accounts(raw_df, cutoff_date, written)
        case "loans":
            return clean_loans(raw_df, written)
        case "transactions":
            return clean_transactions(raw_df, cutoff_date, written)
    return raw_df
