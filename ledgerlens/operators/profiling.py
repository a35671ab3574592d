"""Data quality counts and column profiling for any table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import concat_matching_labels
from ledgerlens.functions.numbers import null_to_zero
from ledgerlens.functions.text import is_missing
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.staging import stage
from ledgerlens.schemas import SOURCE_SEQ


def count_issues(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Evaluate named aggregates in one scan, returning an ``(issue, issue_count)`` row for each."""
    wide = df.agg(*(agg.alias(issue) for issue, agg in aggregates.items()))
    return wide.unpivot([], list(aggregates), "issue", "issue_count")


def count_nulls(columns: Iterable[str]) -> dict[str, Column]:
    """Build ``count_issues`` aggregates for nulls and missing-value markers in string columns."""
    return {f"null_{column}": F.count_if(is_missing(column)) for column in columns}


def count_negatives(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Build ``count_issues`` aggregates for negative values in the named numeric columns."""
    return {
        f"negative_{name}": F.count_if(column < 0) for name, column in columns.items()
    }


def count_duplicates(keys: Sequence[str]) -> Column:
    """Build an aggregate counting rows beyond the first per key. Null keys compare as equal."""
    return F.count("*") - F.count_distinct(F.struct(*keys))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, missing, distinct and top-value counts and max string length."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    other_cols = [name for name in df.columns if name not in string_cols]

    def value_counts(
        columns: Sequence[str], missing: Column, length: Column
    ) -> DataFrame:
        unpivoted = df.unpivot([], list(columns), "column_name", "value")
        return (
            unpivoted.groupBy("column_name", "value")
            .count()
            .select(
                "column_name", "count", missing.alias("missing"), length.alias("length")
            )
        )

    # Add a placeholder row per column so that an empty table's profile still lists every column.
    parts = [
        df.sparkSession.range(1).select(
            F.explode(F.lit(df.columns)).alias("column_name")
        )
    ]
    if string_cols:
        parts.append(value_counts(string_cols, is_missing("value"), F.length("value")))
    if other_cols:
        parts.append(
            value_counts(other_cols, F.isnull("value"), F.lit(None).cast("int"))
        )
    is_present = ~F.col("missing")
    return (
        union_all(parts)
        .groupBy("column_name")
        .agg(
            null_to_zero(F.sum("count")).alias("row_count"),
            null_to_zero(F.sum(F.when(~is_present, F.col("count")))).alias(
                "missing_count"
            ),
            F.count_if(is_present).alias("distinct_count"),
            null_to_zero(F.max(F.when(is_present, F.col("count")))).alias(
                "top_value_count"
            ),
            F.max(F.when(is_present, F.col("length"))).alias("max_length"),
        )
    )


def find_duplicate_keys(raw: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once, each with its ``kept_source_seq``.

    Only two columns are shuffled. The result is staged so that downstream joins get an accurate
    size estimate.
    """
    key_counts = raw.groupBy(key).agg(
        F.count("*").alias("copies"), F.min(SOURCE_SEQ).alias("kept_source_seq")
    )
    return stage(key_counts.filter("copies > 1"), "repeated-keys")


def find_key_conflicts(raw: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key's row count, distinct version count and conflicting columns."""
    value_cols = sorted(set(raw.columns) - {key, SOURCE_SEQ})
    duplicates = lookup_join(raw, find_duplicate_keys(raw, key), key, "inner")
    versions = duplicates.drop(SOURCE_SEQ).distinct()
    conflict_flags = {
        name: F.expr(
            f"min({name}) != max({name}) or count({name}) not in (0, count(*))"
        )
        for name in value_cols
    }
    conflicts = versions.groupBy(key, "copies", "kept_source_seq").agg(
        F.count("*").alias("versions"),
        concat_matching_labels(conflict_flags, ",").alias("differing_columns"),
    )
    return conflicts.select(
        F.col(key).alias("record_id"),
        "copies",
        "versions",
        "kept_source_seq",
        "differing_columns",
    )
