"""Monthly account activity: statement totals and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.fields import DESTINATION, ORIGIN, TIME
from ledgerlens.functions.dates import start_of_day, month_label, month_start
from ledgerlens.functions.numbers import safe_divide, money_sum, null_to_zero
from ledgerlens.operators.joins import join_group_metrics
from ledgerlens.operators.staging import stage
from ledgerlens.schemas import MONEY_TOTAL


def account_monthly_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow, net flow and counterparty count per account and active month.

    Transactions with a null date or amount are excluded, and a self-transfer counts as both
    inflow and outflow. Pre-aggregating by counterparty spreads skewed accounts across tasks.
    """
    legs = (
        transactions.dropna(subset=[TIME, "amount"])
        .withColumn("month", month_start(TIME))
        .selectExpr(
            "month",
            "amount",
            f"""stack(2, {ORIGIN}, {DESTINATION}, false, {DESTINATION}, {ORIGIN}, true)
                as (account_id, counterparty, enters)""",
        )
        .filter("account_id is not null")
    )
    counterparty_totals = legs.groupBy("account_id", "month", "counterparty").agg(
        F.expr("count_if(enters) as in_count"),
        F.expr("sum(if(enters, amount, 0)) as in_amount"),
        F.expr("count_if(not enters) as out_count"),
        F.expr("sum(if(enters, 0, amount)) as out_amount"),
    )
    monthly_totals = counterparty_totals.groupBy("account_id", "month").agg(
        *(F.sum(name).alias(name) for name in ("in_count", "out_count")),
        *(money_sum(name).alias(name) for name in ("in_amount", "out_amount")),
        F.expr("count_if(counterparty != account_id) as counterparty_count"),
    )
    net_amount = F.col("in_amount") - F.col("out_amount")
    cumulative_window = Window.partitionBy("account_id").orderBy("month")
    return monthly_totals.select(
        "account_id",
        month_label("month").alias("annee_mois"),
        "in_count",
        "in_amount",
        "out_count",
        "out_amount",
        net_amount.cast(MONEY_TOTAL).alias("net_amount"),
        F.sum(net_amount)
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("running_net"),
        "counterparty_count",
    )


def cohort_retention(
    accounts: DataFrame, transactions: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute monthly retention for each account cohort, starting from its opening month.

    An account is active in a month if it originates a transaction. Months are contiguous from
    the first transaction to the last one before the cutoff date.
    """
    activity = transactions.filter(F.col(TIME) < start_of_day(cutoff_date)).select(
        F.col(ORIGIN).alias("account_id"), month_start(TIME).alias("month")
    )
    active_months = stage(activity.distinct(), "active-months")
    account_cohorts = accounts.select(
        "account_id", month_start("opening_date").alias("opened")
    ).dropna()
    month_range = active_months.agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    )

    cohort_sizes = account_cohorts.groupBy("opened").agg(
        F.count("*").alias("cohort_size")
    )
    months = F.expr("sequence(greatest(opened, first), last, interval 1 month)")
    cohort_ranges = join_group_metrics(cohort_sizes, month_range, []).filter(
        "opened <= last"
    )
    active_counts = (
        active_months.join(account_cohorts, "account_id")
        .groupBy("opened", "month")
        .count()
    )
    return (
        cohort_ranges.withColumn("month", F.explode(months))
        .join(active_counts, ["opened", "month"], "left")
        .select(
            month_label("opened").alias("mois_ouverture"),
            month_label("month").alias("annee_mois"),
            F.months_between("month", "opened").cast("int").alias("months_open"),
            "cohort_size",
            null_to_zero("count").alias("active_count"),
            safe_divide(null_to_zero("count"), "cohort_size").alias("active_share"),
        )
    )
