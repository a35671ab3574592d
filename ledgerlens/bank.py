"""A bank's cleaned and scored tables, either derived from a raw export or read from storage.

KPIs, views and analyses take a ``BankTables``, so they run unchanged on either source.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.concurrency import run_concurrently
from ledgerlens.operators.staging import stage
from ledgerlens.plans.cleaning import tables as cleaning
from ledgerlens.plans.risk import scoring
from ledgerlens.settings import (
    DEFAULT_DATE_SETTINGS,
    DEFAULT_RULES,
    DateSettings,
    ScoringRules,
    get_cutoff_date,
)
from ledgerlens.sources import parquet
from ledgerlens.sources.stores import get_configured_store
from ledgerlens.sources.warehouse import Warehouse


class BankTables(ABC):
    """Base tables for all reports. Each is built on first access and then reused.

    Attributes:
        rules: The configuration used for fraud scoring.
    """

    rules: ScoringRules

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    @abstractmethod
    def clean_table(self, name: str) -> DataFrame:
        """Return one of the eleven cleaned tables with its full schema."""

    @abstractmethod
    def scored_table(self) -> DataFrame:
        """Return the cleaned transactions with all columns, plus rule flags, score and verdict."""

    def table(self, name: str) -> DataFrame:
        """Return a cleaned table for analysis. May omit the orphan flags, which require a join."""
        if name not in self._tables:
            self._tables[name] = self._table_for_analysis(name)
        return self._tables[name]

    @cached_property
    def history(self) -> DataFrame:
        """Transactions materialized for repeated scans; may omit descriptions."""
        return self.table("transactions")

    @cached_property
    def scores(self) -> DataFrame:
        """``history`` with rule flags, score and verdict."""
        return self.scored_table()

    @cached_property
    def movements(self) -> DataFrame:
        """Transactions from the cheapest source for a single scan; may omit scores."""
        return self.scores

    @cached_property
    def origins(self) -> DataFrame:
        """Origin account attributes required by the fraud rules."""
        return scoring.origin_accounts(
            self.table("accounts"), self.table("account_statuses")
        )

    def _table_for_analysis(self, name: str) -> DataFrame:
        return self.clean_table(name)


class RawBankTables(BankTables):
    """Cleans and scores a raw export on demand.

    Args:
        raw: Function that loads one of the eleven input tables by name.
        cut_off: The export date.
        dates: Date parsing settings for the export.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: Callable[[str], DataFrame],
        cut_off: date,
        rules: ScoringRules = DEFAULT_RULES,
        dates: DateSettings = DEFAULT_DATE_SETTINGS,
    ) -> None:
        super().__init__(spark)
        self.raw = cache(raw)
        self.cut_off = cut_off
        self.rules = rules
        self.dates = dates

    def with_raw_table(self, table: str, df: DataFrame) -> RawBankTables:
        """Return a copy with one raw table replaced by ``df``."""

        def read_raw(name: str) -> DataFrame:
            return df if name == table else self.raw(name)

        return RawBankTables(self.spark, read_raw, self.cut_off, self.rules, self.dates)

    def clean_table(self, name: str) -> DataFrame:
        if name not in cleaning.ORPHAN_FLAGS:
            return self.table(name)
        parent_df = self.raw(cleaning.ORPHAN_FLAGS[name].parent)
        flagged_df = cleaning.with_orphan_flags(
            self._cleaned(name), name, parent_df, self.raw(name)
        )
        return flagged_df.select(*schemas.CLEAN_SCHEMAS[name])

    def scored_table(self) -> DataFrame:
        return self._score(self.staged_transactions)

    def scored_by_month(self) -> DataFrame:
        """Return ``scored_table`` clustered by month, ready to be written."""
        return self._score(self.staged_transactions, scoring.score_by_month)

    def staged_transactions(self) -> DataFrame:
        """Stage the cleaned transactions, with all columns, for repeated scans."""
        return stage(self.clean_table("transactions"), "transactions", has_text=True)

    @cached_property
    def history(self) -> DataFrame:
        typed_df = cleaning.dedup_and_parse(
            self.raw("transactions"), "transactions", self.dates
        )
        staged_df = stage(typed_df.drop(schemas.SOURCE_SEQ, "description"), "history")
        return cleaning.with_transaction_flags(staged_df, self.cut_off)

    @cached_property
    def scores(self) -> DataFrame:
        return self._score(lambda: self.history)

    @cached_property
    def movements(self) -> DataFrame:
        is_staged = "history" in vars(self)
        return self.history if is_staged else self.table("transactions")

    @cached_property
    def origins(self) -> DataFrame:
        accounts_df = self.table("accounts")
        statuses_df = self.table("account_statuses")
        return stage(scoring.origin_accounts(accounts_df, statuses_df), "origins")

    def _score(
        self,
        stage_transactions: Callable[[], DataFrame],
        score_fn: Callable[..., DataFrame] = scoring.score_transactions,
    ) -> DataFrame:
        transactions_df, origins_df = run_concurrently(
            self.spark, stage_transactions, lambda: self.origins
        )
        return score_fn(transactions_df, origins_df, self.rules)

    def _table_for_analysis(self, name: str) -> DataFrame:
        return self._cleaned(name).drop(schemas.SOURCE_SEQ)

    def _cleaned(self, name: str) -> DataFrame:
        return cleaning.clean_rows(self.raw(name), name, self.cut_off, self.dates)


class StoredBankTables(BankTables):
    """Reads the tables that the batch jobs wrote to a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark)
        self.warehouse = warehouse

    def clean_table(self, name: str) -> DataFrame:
        return self.warehouse.read_table(name, schemas.CLEAN_SCHEMAS[name])

    def scored_table(self) -> DataFrame:
        return self.warehouse.read_table(schemas.SCORED_TABLE, schemas.SCORED_SCHEMA)

    @cached_property
    def rules(self) -> ScoringRules:
        rules_df = self.warehouse.read_table(schemas.RULES_TABLE, schemas.RULES_SCHEMA)
        return ScoringRules.from_json(rules_df.first().settings)


def load_raw_export(
    spark: SparkSession,
    data_dir: str,
    rules: ScoringRules = DEFAULT_RULES,
    dates: DateSettings = DEFAULT_DATE_SETTINGS,
) -> RawBankTables:
    """Load a directory of raw Parquet tables using the session's cutoff date."""
    read_raw = partial(parquet.read_input, spark, data_dir)
    return RawBankTables(spark, read_raw, get_cutoff_date(spark), rules, dates)


def load_bank_tables(spark: SparkSession, data_dir: str) -> BankTables:
    """Load a previous run's output from ``data_dir``, falling back to raw Parquet tables.

    Reusing the output avoids cleaning and scoring again for every query. Output tables are read
    from the database if one is configured in the environment.
    """
    warehouse = Warehouse(spark, data_dir, get_configured_store(spark))
    return (
        StoredBankTables(warehouse)
        if warehouse.has_output()
        else load_raw_export(spark, data_dir)
    )
