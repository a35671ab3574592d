"""Data quality checks that run on a directory of raw Parquet tables.

Checks that only read clean tables also accept the output directory of a previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_bank_tables, load_raw_export
from ledgerlens.plans.quality import (
    chronology,
    constraints,
    deliveries,
    reconciliation,
    spelling,
)


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the star schema's 41 constraints."""
    return constraints.check_constraints(load_bank_tables(spark, data_dir).table)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values with their row counts and total amounts."""
    return constraints.orphan_references(load_bank_tables(spark, data_dir).table)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values, skew and length for every raw column."""
    return deliveries.profile_raw_columns(load_raw_export(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and the columns with conflicting values."""
    return deliveries.duplicate_key_conflicts(load_raw_export(spark, data_dir))


def city_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare city spellings at edit distance 1 from a common city."""
    return spelling.city_typo_suggestions(
        load_bank_tables(spark, data_dir).table("addresses")
    )


def reconcile_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's monthly metrics with the summary view and explain discrepancies."""
    return reconciliation.reconcile_monthly_totals(load_bank_tables(spark, data_dir))


def date_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans, accounts and transactions with chronologically inconsistent dates."""
    return chronology.date_order_conflicts(load_bank_tables(spark, data_dir))
