"""Map columns to their source-system names for compatibility with existing dashboards and SQL."""

import re

from pyspark.sql import DataFrame

from ledgerlens import schemas

# Derived flags and scores do not exist in the source systems, so they keep their underscores.
_DERIVED_PREFIXES = ("is_", "origin_", "destination_", "fraud_", "rule_")
_ABBREVIATIONS = ("id", "dow")

# Per-dataset overrides for names that do not follow the naming convention.
_COLUMN_NAME_OVERRIDES = {
    schemas.CALENDAR_TABLE: {"is_weekend": "IsWeekend"},
    schemas.QUALITY_REPORT_TABLE: {
        "table_name": "table",
        "issue": "issue",
        "issue_count": "count",
    },
}


def to_source_name(column: str, dataset: str = "") -> str:
    """Convert a column name to its source-system name.

    ``account_origin_id`` becomes ``AccountOriginID``, and ``annee_mois`` becomes ``AnneeMois``.
    """
    if override := _COLUMN_NAME_OVERRIDES.get(dataset, {}).get(column):
        return override
    if column.startswith(_DERIVED_PREFIXES):
        return re.sub("^rule_r", "rule_R", column)
    words = column.split("_")
    return "".join(
        word.upper() if word in _ABBREVIATIONS else word.title() for word in words
    )


def with_source_names(df: DataFrame, dataset: str = "") -> DataFrame:
    """Rename all columns of a table or view using ``to_source_name``."""
    return df.toDF(*(to_source_name(column, dataset) for column in df.columns))


def kpi_with_source_names(kpi_df: DataFrame) -> DataFrame:
    """Rename the KPI columns that come from a clean table, leaving metric columns unchanged."""
    columns = (column for schema in schemas.CLEAN_SCHEMAS.values() for column in schema)
    return kpi_df.withColumnsRenamed(
        {column: to_source_name(column) for column in columns}
    )
