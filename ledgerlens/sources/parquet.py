"""Readers for raw Parquet exports: ``raw_<table>.parquet`` and ``<lookup>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.sources import files

# Raw transactions from the fallback channel, which payers use when the primary is unavailable.
FALLBACK_TABLE = "fallback_transactions"


def get_input_path(data_dir: str, table: str) -> str:
    """Return the file or directory path for one of the eleven input tables."""
    prefix = "raw_" if table in schemas.RAW_SCHEMAS else ""
    return f"{data_dir}/{prefix}{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table or the fallback transactions table with its declared schema."""
    path = get_input_path(data_dir, table)
    if not files.exists(spark, path):
        raise files.InputError(f"The raw table {path} is absent")
    schema = schemas.INPUT_SCHEMAS["transactions" if table == FALLBACK_TABLE else table]
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def stream_raw_transactions(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read raw transactions as a stream from a landing directory or a single file."""
    reader = spark.readStream.schema(
        schemas.to_ddl(schemas.RAW_SCHEMAS["transactions"])
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if files.is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
