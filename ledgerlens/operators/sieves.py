"""Bloom filter pre-filtering for joins, so that only candidate rows are shuffled.

A key set too large to broadcast is aggregated into a Bloom filter of bounded size: each key sets a
few bits in one 64-bit word. The filter has no false negatives but does have false positives, more
of them beyond a few million keys, so the candidate rows still need an exact check.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import null_to_false
from ledgerlens.operators.sizing import broadcast_limit, estimated_bytes, fits_broadcast

_MIN_WORDS = 1 << 10
_MAX_WORDS = 1 << 20
_STORED_BYTES_PER_WORD = 16
_BITS_PER_KEY = 4


def flag_candidates(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true for every row whose key is in ``keys_df`` and for false positives.

    Args:
        keys_df: Key columns, named as in ``df``. Must be stored or staged. Null is a valid key.
    """
    num_words = min(
        max(estimated_bytes(keys_df) // _STORED_BYTES_PER_WORD, _MIN_WORDS), _MAX_WORDS
    )
    # Equal values have equal hashes only if they have the same type.
    keys_df = keys_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns}
    )
    word_index, mask = _word_index_and_mask(keys_df.columns, num_words)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    return joined_df.select(
        *df.columns,
        null_to_false(F.col("_bits").bitwiseAND(mask) == mask).alias(flag_col),
    )


def split_candidates(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``keys_df``, and candidate matches."""
    flagged_df = flag_candidates(df, keys_df, "_is_candidate")
    unmatched_df = flagged_df.filter("not _is_candidate")
    candidates_df = flagged_df.filter("_is_candidate")
    return unmatched_df.drop("_is_candidate"), candidates_df.drop("_is_candidate")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys_df``, shuffling little more than the matching rows."""
    if fits_broadcast(keys_df):
        keys_df = F.broadcast(keys_df)
    elif broadcast_limit(df.sparkSession) >= 0:
        _, df = split_candidates(df, keys_df)
    return df.join(keys_df, keys_df.columns, "left_semi")


def bloom_anti_join(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    join_condition: Callable[[DataFrame, DataFrame], Column],
) -> DataFrame:
    """Anti-join ``df`` to ``keys_df``, shuffling little more than the rows with matching keys.

    Args:
        keys_df: Must be stored or staged, with only the columns that the join needs.
        join_condition: Builds the condition from both sides. It must imply equal ``join_keys``.
    """

    def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, join_condition(left_df, right_df), "left_anti")

    if fits_broadcast(keys_df):
        return anti_join(df, F.broadcast(keys_df))
    if broadcast_limit(df.sparkSession) < 0:
        return anti_join(df, keys_df)
    unmatched_df, candidates_df = split_candidates(df, keys_df.select(*join_keys))
    return unmatched_df.unionByName(anti_join(candidates_df, keys_df))


def _word_index_and_mask(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and bit mask (from the low bits)."""
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    positions = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    mask_expr = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    return F.expr(f"shiftrightunsigned({hash_expr}, 32) % {num_words}"), F.expr(
        mask_expr
    )
