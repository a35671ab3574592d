"""Cleaning queries that run on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import load_raw_export
from ledgerlens.plans.cleaning import field_logs


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized addresses, with missing values filled and exact duplicates removed."""
    return load_raw_export(spark, data_dir).clean_table("addresses")


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches with normalized names and exact duplicates removed."""
    return load_raw_export(spark, data_dir).clean_table("branches")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with standardized names and future birth dates set to null."""
    return load_raw_export(spark, data_dir).clean_table("customers")


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per account, flagged as an orphan if its customer is unknown."""
    return load_raw_export(spark, data_dir).clean_table("accounts")


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per loan, flagged as an orphan if its account is unknown."""
    return load_raw_export(spark, data_dir).clean_table("loans")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per transaction, with integrity flags and calendar fields."""
    return load_raw_export(spark, data_dir).clean_table("transactions")


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned values of every free-text field that cleaning changes."""
    return field_logs.text_changes(load_raw_export(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse result of every raw date, flagging ambiguous ones."""
    return field_logs.parsed_dates(load_raw_export(spark, data_dir))


def parse_number_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value of every raw amount and rate, or the reason it is null."""
    return field_logs.parsed_numbers(load_raw_export(spark, data_dir))
