"""Load jobs for consumers that enforce types and keys: the star schema and the quarantine."""

import logging

from pyspark.sql import DataFrame

from ledgerlens import schemas
from ledgerlens.bank import BankTables, RawBankTables
from ledgerlens.concurrency import map_concurrently, run_concurrently
from ledgerlens.operators.staging import stage
from ledgerlens.plans.cleaning.tables import parse_raw_columns
from ledgerlens.plans.quality.constraints import check_constraints
from ledgerlens.plans.quality.quarantine import find_rejected_transactions
from ledgerlens.plans.reporting.calendar import dim_date
from ledgerlens.plans.reporting.star import STAR_TABLE_NAMES, to_star_schema
from ledgerlens.schemas import COUNT, SOURCE_SEQ, TEXT, ColumnTypes
from ledgerlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit_constraints"
AUDIT_LAYOUT: ColumnTypes = {
    "table_name": TEXT,
    "constraint_kind": TEXT,
    "column_name": TEXT,
    "violations": COUNT,
}

ACCEPTED_TABLE = "transactions_accepted"
QUARANTINE_TABLE = "transactions_quarantined"
QUARANTINE_LAYOUT: ColumnTypes = {
    **schemas.RAW_SCHEMAS["transactions"],
    "reasons": TEXT,
}


def load_star_schema(bank: BankTables, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the twelve star tables and their constraint audit, and return the stored tables."""
    star_tables = to_star_schema(bank)

    def write_star_table(name: str) -> DataFrame:
        return warehouse.write_table(
            name, star_tables[name], schemas.STAR_SCHEMAS[name]
        )

    stored_tables = map_concurrently(
        warehouse.spark, reversed(STAR_TABLE_NAMES.values()), write_star_table
    )
    # Building the date dimension from the stored facts reads one column and avoids cleaning twice.
    star_tables[schemas.CALENDAR_TABLE] = dim_date(stored_tables["fact_transaction"])
    stored_tables[schemas.CALENDAR_TABLE] = write_star_table(schemas.CALENDAR_TABLE)
    audit_df = check_constraints(lambda table: stored_tables[STAR_TABLE_NAMES[table]])
    num_violated = (
        warehouse.write_table(AUDIT_TABLE, audit_df, AUDIT_LAYOUT)
        .filter("violations > 0")
        .count()
    )
    log.info(
        "Loaded the star schema; %d of its rules are broken, see %s",
        num_violated,
        AUDIT_TABLE,
    )
    return stored_tables


def quarantine_transactions(bank: RawBankTables, warehouse: Warehouse) -> DataFrame:
    """Write valid transactions with parsed types, and rejected ones raw with rejection reasons.

    Returns:
        The quarantine table, read back from the warehouse.
    """
    raw_df = bank.raw("transactions")
    rejected_df = stage(find_rejected_transactions(bank), "refusals")
    accepted_df = parse_raw_columns(
        raw_df.join(rejected_df, SOURCE_SEQ, "left_anti"), "transactions"
    )
    _, quarantine_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write_table(
            ACCEPTED_TABLE, accepted_df, schemas.INGESTED_TRANSACTIONS_SCHEMA
        ),
        lambda: warehouse.write_table(
            QUARANTINE_TABLE, raw_df.join(rejected_df, SOURCE_SEQ), QUARANTINE_LAYOUT
        ),
    )
    return quarantine_df
