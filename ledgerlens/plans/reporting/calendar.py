"""Date dimension for the dashboard's date slicer and time measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.functions.dates import flag_weekend, month_label


def calendar_fields(date_column: ColumnOrName = "date_key") -> dict[str, Column]:
    """Return date attribute expressions for ``withColumns``. ``day_of_week`` is 0 for Monday."""
    return {
        "year": F.year(date_column),
        "month": F.month(date_column),
        "month_name": F.date_format(date_column, "MMMM"),
        "day": F.dayofmonth(date_column),
        "day_of_week": F.weekday(date_column),
        "day_name": F.date_format(date_column, "EEEE"),
        "quarter": F.quarter(date_column),
        "is_weekend": flag_weekend(date_column),
        "annee_mois": month_label(date_column),
    }


def dim_date(
    transactions: DataFrame, time_column: str = "transaction_date"
) -> DataFrame:
    """Return one row per day from the first transaction to the last, including future dates."""
    date_range = transactions.agg(
        F.to_date(F.min(time_column)).alias("first_day"),
        F.to_date(F.max(time_column)).alias("last_day"),
    )
    dates = date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias("date_key")
    )
    return dates.withColumns(calendar_fields())
