"""Deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.operators import sizing
from ledgerlens.operators.sieves import split_candidates
from ledgerlens.operators.staging import stage
from ledgerlens.schemas import SOURCE_SEQ

_ID_BYTES = 8


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Keep the first ``n`` rows of each group.

    Spark applies limits of up to 1,000 in each task before the shuffle, so even a heavily skewed
    group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n:d}").drop("_place")


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = (SOURCE_SEQ,)
) -> DataFrame:
    """Keep the first row per key unchanged, even if a later row is more complete."""
    return top_n_per_group(df, keys, order_by, 1)


def dedup_by_id(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``dedup_by_key``, for a large table with a mostly unique integer ``key``.

    Only the ids are shuffled to find duplicates; rows with unique ids are not shuffled or sorted.
    If there are too many duplicate ids to broadcast, ``split_candidates`` prefilters their rows.

    Args:
        df: Scanned multiple times, so it should be stored, staged or cheap to recompute.
    """
    broadcast_threshold = sizing.broadcast_limit(df.sparkSession)
    if broadcast_threshold < 0 or sizing.fits_broadcast(df):
        return dedup_by_key(df, [key])
    duplicate_ids = stage(
        df.groupBy(key).count().filter("count > 1").select(key), "repeated-ids"
    )
    if duplicate_ids.count() * _ID_BYTES > broadcast_threshold:
        unique_rows, candidates = split_candidates(df, duplicate_ids)
        return unique_rows.unionByName(dedup_by_key(candidates, [key]))
    duplicate_flags = F.broadcast(duplicate_ids.withColumn("_repeats", F.lit(True)))
    flagged = df.join(duplicate_flags, key, "left")
    is_unique = F.isnull("_repeats") & F.isnotnull(key)
    deduplicated = flagged.filter(is_unique).unionByName(
        dedup_by_key(flagged.filter(~is_unique), [key])
    )
    return deduplicated.select(*df.columns)


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop the source sequence column and remove exact duplicate rows."""
    return df.drop(SOURCE_SEQ).distinct()
