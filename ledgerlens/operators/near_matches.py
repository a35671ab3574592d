"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.staging import stage

_PATTERN = ["_pattern_1", "_pattern_2"]


def most_frequent_near_match(
    counts: DataFrame, group_cols: Sequence[str], text_col: str, count_col: str
) -> DataFrame:
    """Match each string to the most frequent one within edit distance 1, which may be itself.

    An edit inserts, deletes or replaces one code point. Each string generates one pattern per
    wildcard position, either replacing a character or inserted next to one. Two distinct strings
    share a pattern if and only if they are one edit apart. Only the top-ranked string per pattern
    is propagated, and a pattern has at most one string per possible character. Patterns are
    shuffled as 128-bit hashes with a string id, so the work is linear in string length.

    Args:
        counts: One row per ``group_cols`` and ``text_col``, with its frequency in ``count_col``.

    Returns:
        The input with ``match`` and ``match_count``. Ties go to the string that sorts first.
    """
    # Materialize the length, or generated code would recompute it for every character.
    ranked = counts.withColumn("_length", F.length(text_col)).orderBy(
        F.desc(count_col), text_col
    )
    numbered = stage(
        ranked.withColumn("_number", F.monotonically_increasing_id()), "texts"
    )
    best_ids = (
        _edit_pattern_hashes(
            _filter_by_similar_length(numbered, group_cols), group_cols, text_col
        )
        .withColumn("_best", F.min("_number").over(Window.partitionBy(*_PATTERN)))
        .groupBy("_number")
        .agg(F.min("_best").alias("_best"), F.min_by("_gap", "_best").alias("_gap"))
    )
    lookup = numbered.selectExpr(
        "_number as _best", f"struct({text_col}, {count_col}) as _match"
    )
    matches = lookup_join(
        stage(best_ids, "best-matches"), lookup, "_best", salt_on=["_number"]
    )
    match = F.when(_is_verified_match(text_col), F.col("_match")).otherwise(
        F.struct(text_col, count_col)
    )
    return numbered.join(matches, "_number", "left").select(
        *counts.columns,
        match[text_col].alias("match"),
        match[count_col].alias("match_count"),
    )


def _is_verified_match(text_col: str) -> Column:
    """Verify a hash match on the actual strings, avoiding Spark's quadratic ``levenshtein``."""
    prefix = f"left({text_col}, _gap div 2)"
    suffix = f"substr({text_col}, (_gap + 3) div 2)"
    return F.expr(
        f"""startswith(_match.{text_col}, {prefix}) and endswith(_match.{text_col}, {suffix})
        and length(_match.{text_col}) - length({prefix} || {suffix}) in (0, 1)"""
    )


def _edit_pattern_hashes(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Hash the prefix and suffix around each wildcard using cumulative character hashes.

    A ``_gap`` of ``2n`` inserts the wildcard before character ``n``, and ``2n + 1`` replaces it.
    """
    characters = df.select(
        "_number",
        F.xxhash64(F.lit(0), *group_cols).alias("group"),
        "_length",
        F.posexplode(F.array_append(F.split(text_col, ""), "")).alias(
            "place", "character"
        ),
    )
    text_window = Window.partitionBy("_number").orderBy("place")
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    insert_fields = [F.expr("2 * place as _gap")]
    replace_fields = [F.expr("2 * place + 1 as _gap")]
    for name in _PATTERN:
        forward_hash = F.xxhash64(F.lit(name), "place", "character")
        reverse_hash = F.xxhash64(F.lit(name), F.expr("_length - place"), "character")
        prefix_hash = F.bit_xor(forward_hash).over(prefix_window)
        reverse_prefix_hash = F.coalesce(
            F.bit_xor(reverse_hash).over(prefix_window), F.lit(0)
        )
        suffix_hash = (
            F.bit_xor(reverse_hash).over(full_window).bitwiseXOR(reverse_prefix_hash)
        )
        insert_fields.append(F.xxhash64("group", prefix_hash, suffix_hash).alias(name))
        replace_fields.append(
            F.xxhash64(
                "group", prefix_hash, suffix_hash.bitwiseXOR(reverse_hash)
            ).alias(name)
        )
    patterns = characters.withColumn(
        "gaps", F.array(F.struct(*insert_fields), F.struct(*replace_fields))
    )
    return patterns.select("_number", F.inline("gaps"))


def _filter_by_similar_length(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep strings whose length is within one character of another string in the group.

    The rest cannot match, so this avoids generating patterns for isolated, very long strings.
    """
    lengths = df.selectExpr(
        *group_cols, "explode(sequence(_length - 1, _length + 1)) as _length"
    )
    shared_lengths = lengths.groupBy(*group_cols, "_length").count().filter("count > 1")
    return lookup_join(
        df, shared_lengths, [*group_cols, "_length"], "left_semi", salt_on=["_number"]
    )
