"""Detect misspelled city names, which would appear as separate locations on the customer map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import UNKNOWN_LABEL
from ledgerlens.operators.near_matches import most_frequent_near_match


def city_typo_suggestions(
    addresses: DataFrame, min_frequency_ratio: int = 5
) -> DataFrame:
    """Match rare city names to much more frequent ones at edit distance 1 in the same country.

    Suggestions need manual review and are not applied: two real cities can differ by one letter.
    """
    city_counts = (
        addresses.filter(F.col("city") != UNKNOWN_LABEL)
        .groupBy("country", "city")
        .agg(F.count("*").alias("address_count"))
    )
    matched = most_frequent_near_match(
        city_counts, ["country"], "city", "address_count"
    )
    likely_typos = matched.filter(
        f"match != city and match_count >= {min_frequency_ratio:d} * address_count"
    )
    return likely_typos.withColumnsRenamed(
        {"match": "suggested_city", "match_count": "suggested_count"}
    )
