"""Output storage for batch jobs: tables and CSV exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.naming import to_source_name, with_source_names
from ledgerlens.schemas import ColumnTypes
from ledgerlens.sources import csv, files
from ledgerlens.sources.stores import ParquetStore, TableStore


class Warehouse:
    """Stores exports in ``<folder>/exports`` and tables in ``<folder>/tables`` or a custom store.

    Args:
        source_names: Write tables and exports with the source systems' column names, such as
            ``AccountID``. Reads always return the library's internal column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: TableStore | None = None,
        source_names: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.source_names = source_names
        self._store = store or ParquetStore(spark, f"{folder}/tables")
        self._written: set[str] = set()

    def has_output(self) -> bool:
        """Return whether a job has written to the warehouse directory."""
        return any(
            files.exists(self.spark, f"{self.folder}/{d}")
            for d in ("tables", "exports")
        )

    def write_table(
        self,
        name: str,
        df: DataFrame,
        schema: ColumnTypes,
        is_clustered_by_month: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` conformed to ``schema``, and return the stored table.

        Args:
            is_clustered_by_month: Rows are already clustered by month, so skip the rebalance.
        """
        store = self._store
        if is_clustered_by_month and isinstance(store, ParquetStore):
            store = replace(store, gathers_months=False)
        store.write_table(
            name, self.as_published(name, schemas.conform_to_schema(df, schema))
        )
        self._written.add(name)
        return self.read_table(name, schema)

    def read_table(self, name: str, schema: ColumnTypes) -> DataFrame:
        """Read a table that was stored with either source or internal column names."""
        source_schema = _to_source_schema(name, schema)
        if name in self._written:
            has_source_names = self.source_names
        else:
            has_source_names = set(source_schema) == set(self._store.column_names(name))
        if has_source_names:
            return self._store.read_table(name, source_schema).toDF(*schema)
        return self._store.read_table(name, schema)

    def export(self, name: str, df: DataFrame) -> None:
        """Overwrite the named CSV export, including headers."""
        csv.write_csv(self.as_published(name, df), self.export_path(name))

    def read_export(self, name: str, schema: ColumnTypes) -> DataFrame:
        """Read a CSV export with its declared schema."""
        export_schema = _to_source_schema(name, schema) if self.source_names else schema
        return csv.read_export(self.spark, self.export_path(name), export_schema).toDF(
            *schema
        )

    def export_path(self, name: str) -> str:
        """Return the directory that contains an export's CSV files."""
        return f"{self.folder}/exports/{name}"

    def as_published(self, name: str, df: DataFrame) -> DataFrame:
        """Rename columns to the source systems' names if ``source_names`` is enabled."""
        return with_source_names(df, name) if self.source_names else df


def _to_source_schema(dataset: str, schema: ColumnTypes) -> ColumnTypes:
    return {to_source_name(column, dataset): dtype for column, dtype in schema.items()}
