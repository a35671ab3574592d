"""The strictly typed star schema: nine dimensions and three fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerlens import schemas
from ledgerlens.bank import BankTables
from ledgerlens.plans.reporting.calendar import dim_date

# Maps each clean table to its name in the star schema.
STAR_TABLE_NAMES: Mapping[str, str] = {
    "customer_types": "dim_customer_type",
    "account_types": "dim_account_type",
    "account_statuses": "dim_account_status",
    "loan_statuses": "dim_loan_status",
    "transaction_types": "dim_transaction_type",
    "addresses": "dim_address",
    "branches": "dim_branch",
    "customers": "dim_customer",
    "accounts": "fact_account",
    "loans": "fact_loan",
    "transactions": "fact_transaction",
}


def to_star_schema(bank: BankTables) -> dict[str, DataFrame]:
    """Build the twelve tables with their declared types, keeping rows that violate constraints."""
    tables = {
        star_name: bank.clean_table(name)
        for name, star_name in STAR_TABLE_NAMES.items()
        if name != "transactions"
    }
    tables["fact_transaction"] = bank.scored_table()
    tables["dim_date"] = dim_date(tables["fact_transaction"])
    return {
        name: schemas.conform_to_schema(tables[name], schema)
        for name, schema in schemas.STAR_SCHEMAS.items()
    }
