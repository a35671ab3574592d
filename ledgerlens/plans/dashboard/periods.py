"""Period-based amounts: current period, previous month, previous year and year to date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import money_sum
from ledgerlens.operators.joins import join_group_metrics, union_all

_MONTHS_BACK = {"total_amount": 0, "previous_month_amount": 1, "last_year_amount": 12}


def period_amounts(
    daily: DataFrame,
    calendar: DataFrame,
    group_cols: Sequence[str],
    period_cols: Sequence[str],
    measures: Sequence[str],
    date_filter: Column | None = None,
    fill_periods: bool = True,
) -> DataFrame:
    """Compute the requested amount measures per group and period.

    Args:
        daily: The ``total_amount`` per group and ``date_key``, with no date filter applied.
        calendar: The unfiltered date dimension.
        period_cols: The calendar columns that define a period, such as ``annee_mois``.
        measures: Any of ``total_amount``, ``previous_month_amount``, ``last_year_amount`` and
            ``amount_ytd``, which runs from 1 January to the period's last day.
        date_filter: A predicate on the calendar that selects the days to report.
        fill_periods: Return every period for every group, not only those with transactions in
            the period or a comparison period. Without groups, all periods are returned.
    """
    month_window = Window.partitionBy(F.trunc("date_key", "month"))
    calendar = calendar.withColumn("_days_in_month", F.count("*").over(month_window))
    if date_filter is not None:
        calendar = calendar.filter(date_filter)

    def build_measure_rows(name: str) -> DataFrame:
        days = _shifted_days(calendar, period_cols, _MONTHS_BACK[name])
        renamed = daily.selectExpr(
            *group_cols, "date_key as _day", f"total_amount as {name}"
        )
        return renamed.join(days, "_day")

    measure_dfs = [
        build_measure_rows(name) for name in measures if name in _MONTHS_BACK
    ]
    grid = calendar.groupBy(*period_cols).agg(F.max("date_key").alias("_day"))
    if group_cols and period_cols and not fill_periods:
        observed_keys = union_all(
            [*measure_dfs, build_measure_rows("total_amount")]
        ).select(*group_cols, *period_cols)
        grid = observed_keys.distinct().join(grid, list(period_cols))
    elif group_cols:
        grid = _cross_join_groups(grid, daily.select(*group_cols).distinct())
    if "amount_ytd" in measures:
        grid = _with_year_to_date(grid, daily, group_cols)
    sum_exprs = (money_sum(name).alias(name) for name in measures)
    return (
        union_all([grid, *measure_dfs])
        .groupBy(*period_cols, *group_cols)
        .agg(*sum_exprs)
    )


def _cross_join_groups(periods: DataFrame, groups: DataFrame) -> DataFrame:
    """Cross join periods with groups. The collected array is bounded by the number of days."""
    period_array = periods.agg(
        F.collect_list(F.struct(*periods.columns)).alias("_periods")
    )
    return join_group_metrics(groups, period_array, []).select(
        *groups.columns, F.inline("_periods")
    )


def _with_year_to_date(
    grid: DataFrame, daily: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    amounts = daily.selectExpr(
        *group_cols, "date_key as _day", "total_amount as _amount"
    )
    ytd_window = Window.partitionBy(*group_cols, F.year("_day")).orderBy("_day")
    combined = union_all([grid.withColumn("_in_grid", F.lit(True)), amounts])
    return combined.withColumn("amount_ytd", F.sum("_amount").over(ytd_window)).filter(
        "_in_grid"
    )


def _shifted_days(
    calendar: DataFrame, period_cols: Sequence[str], months_back: int
) -> DataFrame:
    """Map each period to its comparison dates ``months_back`` months earlier.

    A period that includes all the calendar's dates for a month maps to the entire earlier month,
    even if their lengths differ. Partially selected months are shifted day by day.
    """
    month = F.trunc("date_key", "month").alias("_month")
    months = calendar.groupBy(*period_cols, month, "_days_in_month").agg(
        F.collect_list("date_key").alias("_days")
    )
    shifted_month = F.add_months("_month", -months_back)
    is_full_month = F.size("_days") == F.col("_days_in_month")
    shifted_dates = F.array_distinct(
        F.transform("_days", lambda day: F.add_months(day, -months_back))
    )
    days = F.when(
        is_full_month, F.sequence(shifted_month, F.last_day(shifted_month))
    ).otherwise(shifted_dates)
    return months.select(*period_cols, F.explode(days).alias("_day"))
