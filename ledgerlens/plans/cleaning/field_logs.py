"""Field-level parsing audit logs, for tracing a cleaned value back to its source record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import RawBankTables
from ledgerlens.functions.columns import null_to_false
from ledgerlens.functions.dates import parse_date_candidates, parse_timestamp
from ledgerlens.functions.numbers import parse_number
from ledgerlens.functions.text import is_missing, normalize_text, standard_name
from ledgerlens.operators.joins import union_all
from ledgerlens.plans.cleaning.tables import NAME_COLUMNS
from ledgerlens.schemas import SOURCE_SEQ

_FIELD_KEY = ("table_name", "column_name", SOURCE_SEQ)

# Wide enough for both money and rates.
_COMMON_DECIMAL_TYPE = "decimal(22,6)"


def _unpivot_fields(bank: RawBankTables, declared_type: str) -> DataFrame:
    """Unpivot all columns of the declared type into one row per raw record and column."""
    dfs = []
    for table, schema in schemas.TYPED_SCHEMAS.items():
        columns = [
            name for name, data_type in schema.items() if data_type == declared_type
        ]
        if columns:
            fields_df = bank.raw(table).unpivot(
                SOURCE_SEQ, columns, "column_name", "raw_value"
            )
            dfs.append(fields_df.withColumn("table_name", F.lit(table)))
    return union_all(dfs)


def text_changes(bank: RawBankTables) -> DataFrame:
    """Return the raw and cleaned values of every free-text field that cleaning changes."""
    is_name = F.col("column_name").isin(*NAME_COLUMNS)
    cleaned = F.when(is_name, standard_name("raw_value")).otherwise(
        normalize_text("raw_value")
    )
    fields_df = _unpivot_fields(bank, schemas.TEXT)
    cleaned_df = fields_df.select(
        *_FIELD_KEY, "raw_value", cleaned.alias("clean_value")
    )
    return cleaned_df.filter("raw_value is distinct from clean_value")


def parsed_dates(bank: RawBankTables) -> DataFrame:
    """Return each parsed date, its field order, and whether day and month are ambiguous."""
    candidates = parse_date_candidates("raw_value")
    fields_df = _unpivot_fields(bank, schemas.TIMESTAMP).withColumns(
        {
            "parsed_value": parse_timestamp("raw_value"),
            "month_first": candidates.month_first,
            "day_first": candidates.day_first,
        }
    )
    date_order = (
        F.when(F.isnotnull("month_first"), "month_first")
        .when(F.isnotnull("day_first"), "day_first")
        .when(F.isnotnull("parsed_value"), "year_first")
    )
    is_ambiguous = null_to_false(F.col("month_first") != F.col("day_first"))
    return fields_df.select(
        *_FIELD_KEY,
        "parsed_value",
        date_order.alias("reading"),
        is_ambiguous.alias("is_ambiguous")
    )


def parsed_numbers(bank: RawBankTables) -> DataFrame:
    """Return each parsed amount and rate, distinguishing unparseable values from missing ones."""
    numbers_df = union_all(
        _unpivot_fields(bank, data_type).withColumn(
            "parsed_value",
            parse_number("raw_value", data_type).cast(_COMMON_DECIMAL_TYPE),
        )
        for data_type in (schemas.MONEY, schemas.RATE)
    )
    outcome = (
        F.when(F.isnotnull("parsed_value"), "ok")
        .when(is_missing("raw_value"), "missing")
        .otherwise("unreadable")
    )
    return numbers_df.select(*_FIELD_KEY, "parsed_value", outcome.alias("outcome"))
