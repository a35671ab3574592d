"""Account graph analysis: suspected fraud rings and risk propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import DESTINATION, ORIGIN
from ledgerlens.functions.numbers import money_sum, null_to_zero
from ledgerlens.operators.graphs import connected_components, personalized_pagerank
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.staging import stage
from ledgerlens.plans.risk.rules import is_suspect


def suspect_rings(scored: DataFrame) -> DataFrame:
    """Find rings: connected components of accounts linked by suspect transactions.

    Returns one row per account with its ring id (the lowest account id in the ring) and the
    ring's size, suspect transaction count and total suspect amount.
    """
    edges = (
        scored.filter(is_suspect() & (F.col(ORIGIN) != F.col(DESTINATION)))
        .groupBy(ORIGIN, DESTINATION)
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
    )
    edges = stage(edges, "suspect-links")
    rings = connected_components(edges.select(ORIGIN, DESTINATION)).toDF(
        "account_id", "ring_id"
    )
    outgoing_totals = edges.groupBy(F.col(ORIGIN).alias("account_id")).agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount")
    )
    members = stage(rings.join(outgoing_totals, "account_id", "left"), "ring-members")
    ring_totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("transactions").alias("ring_transactions"),
        null_to_zero(money_sum("amount")).alias("ring_amount"),
    )
    return lookup_join(
        members.select("account_id", "ring_id"), ring_totals, "ring_id"
    ).select("account_id", *ring_totals.columns)


def risk_propagation(
    scored: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score accounts by their direct and indirect exposure to funds from suspect accounts.

    ``base_risk`` is an account's share of the suspect transactions, or uniform if there are none.
    ``risk`` is its personalized PageRank, seeded by ``base_risk`` and weighted by payment totals.
    """
    pair_totals = scored.groupBy(ORIGIN, DESTINATION).agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("weight"),
        F.count_if(is_suspect()).alias("suspects"),
    )
    pair_totals = stage(pair_totals, "routes")
    endpoints = pair_totals.selectExpr(
        f"stack(2, {ORIGIN}, suspects, {DESTINATION}, 0L) as (node, suspects)"
    )
    accounts = (
        endpoints.dropna().groupBy("node").agg(F.sum("suspects").alias("suspects"))
    )
    accounts = stage(accounts, "accounts")

    account_count, suspect_count = accounts.agg(F.count("*"), F.sum("suspects")).first()
    base_risk = (
        F.col("suspects") / suspect_count
        if suspect_count
        else F.lit(1 / (account_count or 1))
    )
    edges = pair_totals.filter(f"weight > 0 and {ORIGIN} != {DESTINATION}").selectExpr(
        f"{ORIGIN} as node", f"{DESTINATION} as target", "weight"
    )
    seeds = accounts.select("node", base_risk.alias("seed"))
    return personalized_pagerank(edges, seeds, damping, iterations).toDF(
        "account_id", "base_risk", "risk"
    )
