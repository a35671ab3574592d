"""Point-in-time and iteratively trimmed variants of the amount-outlier rule.

The base rule compares an amount with its account's full history, including itself and later
amounts. This introduces look-ahead bias and lets one extreme amount mask other outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.fields import ID, ORIGIN, TIME
from ledgerlens.operators.dedup import top_n_per_group
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.moments import (
    MOMENTS,
    is_outlier,
    may_be_outlier,
    moment_sums,
    moment_terms,
    with_statistics,
)
from ledgerlens.operators.ordered import OrderedGroups, running_max, running_sum
from ledgerlens.operators.staging import stage
from ledgerlens.settings import DEFAULT_RULES, ScoringRules

# Maximum number of distinct amounts processed per account in one trimming pass.
AMOUNTS_PER_PASS = 1000

# Maximum number of tasks whose partial top-N results for an account are merged in one task.
_FAN_IN = 256


def prior_history_outliers(
    transactions: DataFrame, settings: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Find point-in-time outliers using only each account's strictly earlier transactions.

    Each transaction produces two events in its account's timeline: one evaluates it, and the
    other adds it to the history after all transactions with the same timestamp are evaluated.
    """
    rows = transactions.select(ID, ORIGIN, TIME, "amount").dropna()
    events = rows.withColumn("joins_history", F.explode(F.lit([False, True])))
    events = events.withColumn(
        "past_amount", F.when(F.col("joins_history"), F.col("amount"))
    )
    history = OrderedGroups.of(
        events, [ORIGIN], [TIME, "joins_history", ID]
    ).with_running(
        {name: running_sum(term) for name, term in moment_terms("past_amount").items()}
    )
    rule_args = settings.outlier_sigmas, settings.outlier_min_count
    is_candidate = ~F.col("joins_history") & may_be_outlier(
        "amount", settings.outlier_sigmas
    )
    outliers = stage(history.rows.filter(is_candidate), "candidates").filter(
        is_outlier("amount", *rule_args)
    )
    return with_statistics(outliers, *rule_args).select(
        ID,
        ORIGIN,
        "amount",
        F.col("amount_count").alias("history_count"),
        F.col("mean_amount").alias("history_mean"),
        F.col("std_amount").alias("history_std"),
    )


def trimmed_outliers(
    transactions: DataFrame,
    settings: ScoringRules = DEFAULT_RULES,
    amounts_per_pass: int = AMOUNTS_PER_PASS,
) -> DataFrame:
    """Find each account's outliers by trimming them and reapplying the rule until convergence.

    Trimming removes only the largest amounts, so the remainder is always a prefix of the
    account's sorted amounts. One running sum gives the threshold for every prefix. Each round
    then moves from the current maximum to the largest amount within its threshold, without
    rescanning the transactions.
    """
    rows = transactions.select(ID, ORIGIN, "amount").dropna()
    trims = _find_trims(_find_trim_candidates(rows, settings), amounts_per_pass)
    final_thresholds = trims.groupBy(ORIGIN).agg(
        F.min("usual_ceiling").alias("last_ceiling")
    )
    outliers = lookup_join(rows, final_thresholds, ORIGIN, "inner").filter(
        "amount > last_ceiling"
    )

    # As-of join on amount: match each outlier to the highest account threshold it exceeds.
    thresholds = trims.select(
        ORIGIN,
        F.col("usual_ceiling").alias("amount"),
        F.lit(True).alias("is_ceiling"),
        F.struct("usual_ceiling", "found_in_round", "outlier_limit").alias("trim"),
    )
    combined = union_all(
        [outliers.select(*rows.columns, F.lit(False).alias("is_ceiling")), thresholds]
    )
    ordered = OrderedGroups.of(
        stage(combined, "trimmed"), [ORIGIN], ["amount", "is_ceiling", ID]
    )
    return (
        ordered.with_running({"passed": running_max("trim")})
        .rows.filter("not is_ceiling")
        .select(ID, ORIGIN, "amount", "passed.found_in_round", "passed.outlier_limit")
    )


def _find_trim_candidates(rows: DataFrame, settings: ScoringRules) -> DataFrame:
    """Find the amounts that can be an account's maximum before trimming converges.

    Removing an outlier lowers the threshold, so trimming stops exactly at the largest amount
    that is within the threshold computed from all amounts up to and including it.
    """
    per_amount = stage(
        rows.groupBy(ORIGIN, "amount").agg(*moment_sums("amount")), "amounts"
    )
    cumulative = OrderedGroups.of(per_amount, [ORIGIN], ["amount"]).with_running(
        {name: running_sum(name) for name in MOMENTS}
    )
    rule_args = settings.outlier_sigmas, settings.outlier_min_count
    outlier_moments = F.when(
        is_outlier("amount", *rule_args), F.struct(*MOMENTS)
    ).alias("moments")
    prefixes = stage(cumulative.rows.select(ORIGIN, "amount", outlier_moments), "tops")
    cutoffs = (
        prefixes.filter("moments is null")
        .groupBy(ORIGIN)
        .agg(F.max("amount").alias("stop"))
    )
    outliers = prefixes.filter("moments is not null").select(
        ORIGIN, "amount", "moments.*"
    )
    above_cutoff = lookup_join(outliers, cutoffs, ORIGIN).filter("amount > stop")
    candidate = F.struct("amount", "usual_ceiling", "outlier_limit").alias("top")
    return with_statistics(above_cutoff, *rule_args).select(
        ORIGIN, candidate, F.lit(0).alias("trims_done")
    )


def _find_trims(candidates: DataFrame, amounts_per_pass: int) -> DataFrame:
    """Return one row per account and trimming round, with the threshold applied in that round.

    Each pass processes at most ``amounts_per_pass`` amounts per account, in descending order.
    Accounts with more continue in another pass, which bounds the size of the collected arrays.
    """
    passes = []
    while True:
        salted = candidates.repartition(
            ORIGIN, F.pmod(F.xxhash64("top.amount"), _FAN_IN)
        )
        top_candidates = top_n_per_group(
            salted, [ORIGIN], [F.desc("top.amount")], amounts_per_pass
        )
        collected = top_candidates.groupBy(ORIGIN, "trims_done").agg(
            F.sort_array(F.collect_list("top"), asc=False).alias("tops")
        )
        pass_result = collected.select(
            ORIGIN,
            "trims_done",
            F.aggregate("tops", F.slice("tops", 1, 1), _advance_trim_state).alias(
                "trims"
            ),
            (F.size("tops") == amounts_per_pass).alias("may_go_on"),
        )
        passes.append(stage(pass_result, "trims"))
        unfinished = passes[-1].filter("may_go_on")
        if unfinished.isEmpty():
            break
        progress = unfinished.selectExpr(
            ORIGIN,
            "trims_done + size(trims) as trims_done",
            "element_at(trims, -1).usual_ceiling as reached",
        )
        remaining = lookup_join(
            candidates.drop("trims_done"), progress, ORIGIN, "inner"
        )
        candidates = stage(
            remaining.filter("top.amount <= reached").drop("reached"), "tops"
        )

    trims = union_all(passes).select(ORIGIN, "trims_done", F.posexplode("trims"))
    return trims.selectExpr(
        ORIGIN,
        "trims_done + pos + 1 as found_in_round",
        "col.usual_ceiling",
        "col.outlier_limit",
    )


def _advance_trim_state(trims: Column, top: Column) -> Column:
    """Append ``top`` as the next round's maximum if it is within the latest threshold."""
    within_threshold = top["amount"] <= F.element_at(trims, -1)["usual_ceiling"]
    return F.when(within_threshold, F.array_append(trims, top)).otherwise(trims)
