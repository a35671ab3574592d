"""Document conventions shared by all operators: text encoding and the join key for results.

Null text is treated as empty. A document is identified by its id and a 64-bit hash of its text, so
duplicate rows are one document, while rows with the same id but different text remain distinct.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ["doc_id", "text_hash"]
IDENTITY_SCHEMA = "doc_id long, text_hash long"


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def build_identity_columns() -> list[Column]:
    """Return the expressions that compute ``IDENTITY_COLUMNS`` for a DataFrame of documents."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(utf8_bytes()).alias("text_hash"),
    ]


def join_result_column(
    documents: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Left-join one ``column`` of ``results`` on identity, aliased to avoid name collisions."""
    alias = f"_{uuid.uuid4().hex}"
    return _join_on_identity(
        documents, results, "left", F.col(column).alias(alias)
    ), F.col(alias)


def without(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded`` on identity, leaving the remaining rows unchanged."""
    return _join_on_identity(documents, excluded, "left_anti")


def _join_on_identity(
    documents: DataFrame, results: DataFrame, how: str, *result_columns: Column
) -> DataFrame:
    join_keys = [f"_{uuid.uuid4().hex}" for _ in IDENTITY_COLUMNS]
    renamed_df = results.select(
        *(F.col(old).alias(new) for old, new in zip(IDENTITY_COLUMNS, join_keys)),
        *result_columns,
    )
    join_condition = [
        F.col("doc_id").eqNullSafe(F.col(join_keys[0])),
        F.xxhash64(utf8_bytes()) == F.col(join_keys[1]),
    ]
    return documents.join(renamed_df, join_condition, how).drop(*join_keys)
