"""The transaction feed: a single stream that maintains the clean table and any live tables.

Duplicates can arrive out of order or a year apart, and late rows must never be dropped. That
rules out a watermark, and Spark's state store would have to retain every id indefinitely. The
stored table therefore serves as the deduplication state. Each micro-batch is merged into it, and
the resulting inserts and retractions are propagated to the live tables.

Every table commits under the micro-batch id, which makes writes idempotent. When Spark replays a
batch after a restart, tables that already committed it skip it and the others catch up.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import schemas
from ledgerlens.concurrency import map_concurrently
from ledgerlens.jobs.incremental import first_copy_changes, transaction_table
from ledgerlens.operators.staging import scratch_scope
from ledgerlens.plans.cleaning import tables as cleaning
from ledgerlens.schemas import SOURCE_SEQ, ColumnTypes
from ledgerlens.settings import DEFAULT_DATE_SETTINGS, DateSettings
from ledgerlens.sources import files
from ledgerlens.sources.journal import JournalTable


@dataclass(frozen=True)
class MicroBatch:
    """The inputs available to a live table for one micro-batch.

    Attributes:
        raw: The raw input rows, including duplicates.
        changes: The clean rows that the batch inserted (``sign`` 1) or retracted (``sign`` -1).
        transactions: The full clean table, including this batch.
        read: Reads an upstream table listed in ``draws_on``, including this batch.
    """

    number: int
    cut_off: date
    dates: DateSettings
    raw: DataFrame
    changes: DataFrame
    transactions: DataFrame
    read: Callable[["LiveTable"], DataFrame]

    @property
    def is_first(self) -> bool:
        """Whether this is the first batch, when tables are empty and a backfill can skip joining them."""
        return self.number == 0


class LiveTable(ABC):
    """A materialized table maintained incrementally from the clean transactions.

    Attributes:
        draws_on: Upstream live tables that this one depends on. The feed updates them first.
    """

    name: str
    layout: ColumnTypes
    keys: Sequence[str]
    draws_on: Sequence["LiveTable"] = ()

    @abstractmethod
    def changes(self, batch: MicroBatch, current_df: DataFrame) -> DataFrame:
        """Return the signed change rows that bring ``current_df`` up to date with the batch."""

    def present(self, current_df: DataFrame) -> DataFrame:
        """Return the reader-facing view of the stored rows."""
        return current_df


class TransactionFeed:
    """Cleans a stream of raw transactions into ``folder``, which also holds its checkpoint.

    Args:
        accounts: The known accounts. If omitted, the clean table has no orphan flags.
        live_tables: The tables to maintain. They must be registered from the first batch onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cut_off: date,
        accounts: DataFrame | None = None,
        live_tables: Sequence[LiveTable] = (),
        dates: DateSettings = DEFAULT_DATE_SETTINGS,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.cut_off = cut_off
        self.accounts = accounts
        self.live_tables = live_tables
        self.dates = dates
        self._journals: dict[str, JournalTable] = {}
        schema = {
            name: dtype
            for name, dtype in {
                SOURCE_SEQ: schemas.KEY,
                **schemas.CLEAN_SCHEMAS["transactions"],
            }.items()
            if accounts is not None or name not in cleaning.orphan_flags("transactions")
        }
        self._transactions = transaction_table(spark, f"{folder}/transactions", schema)

    def start(self, raw_stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        checkpoint = f"{self.folder}/checkpoint"
        if self._transactions.last_commit() >= 0 and not files.exists(
            self.spark, checkpoint
        ):
            raise RuntimeError(f"{checkpoint} is gone; start the feed in a new folder")
        writer = raw_stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()

    def catch_up(self, raw_stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(raw_stream, availableNow=True).awaitTermination()

    def process(self, raw_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to every table that has not yet committed it."""
        clean_table = self._transactions
        with scratch_scope(self.spark):
            if _needs_batch(clean_table, batch_id):
                clean_table.commit(
                    batch_id, first_copy_changes(clean_table, self._clean(raw_df))
                )
            changes_df = clean_table.changes(batch_id)
            current_df = clean_table.read()
            batch = MicroBatch(
                batch_id,
                self.cut_off,
                self.dates,
                raw_df,
                changes_df,
                current_df,
                self.read,
            )
            dependencies = {
                dep.name: dep
                for live_table in self.live_tables
                for dep in live_table.draws_on
            }
            for tables in (dependencies.values(), self.live_tables):
                map_concurrently(
                    self.spark,
                    tables,
                    lambda live_table: self._update(live_table, batch),
                )

    def transactions(self) -> DataFrame:
        """Return the current snapshot of the clean transactions table."""
        return self._transactions.read().drop(SOURCE_SEQ)

    def read(self, live_table: LiveTable) -> DataFrame:
        """Return the current snapshot of a live table."""
        return live_table.present(self._stored(live_table).read())

    def _update(self, live_table: LiveTable, batch: MicroBatch) -> None:
        table = self._stored(live_table)
        if _needs_batch(table, batch.number):
            table.commit(batch.number, live_table.changes(batch, table.read()))

    def _stored(self, live_table: LiveTable) -> JournalTable:
        table = JournalTable(
            self.spark,
            f"{self.folder}/{live_table.name}",
            live_table.layout,
            live_table.keys,
        )
        return self._journals.setdefault(live_table.name, table)

    def _clean(self, raw_df: DataFrame) -> DataFrame:
        clean_df = cleaning.clean_transactions(raw_df, self.cut_off, self.dates)
        if self.accounts is None:
            return clean_df
        return cleaning.with_orphan_flags(
            clean_df, "transactions", self.accounts, raw_df
        )


def _needs_batch(table: JournalTable, batch_id: int) -> bool:
    """Return whether the table has yet to commit this batch. Raise if it is out of sync."""
    last_batch_id = table.last_commit()
    if last_batch_id not in (batch_id - 1, batch_id):
        raise RuntimeError(
            f"{table.folder} is at batch {last_batch_id} but the stream is at batch {batch_id}; "
            "start the feed in a new folder"
        )
    return last_batch_id < batch_id
