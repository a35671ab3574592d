"""Behavioural customer segmentation, independent of the declared customer types."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.bank import BankTables
from ledgerlens.functions.numbers import log_scale, money_sum, null_to_zero
from ledgerlens.operators.staging import stage

BEHAVIOUR_FEATURES = ("total_balance", "transaction_count", "loan_principal")

# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-12


def customer_behaviour(bank: BankTables) -> DataFrame:
    """Aggregate balance, payment count and loan principal for each customer with an account."""
    payments = bank.table("transactions").groupBy(
        F.col("account_origin_id").alias("account_id")
    )
    loans = bank.table("loans").groupBy("account_id")
    customer_totals = (
        bank.table("accounts")
        .join(payments.count(), "account_id", "left")
        .join(
            loans.agg(F.sum("principal_amount").alias("principal")),
            "account_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            null_to_zero(money_sum("balance")).alias("total_balance"),
            null_to_zero(F.sum("count")).alias("transaction_count"),
            null_to_zero(money_sum("principal")).alias("loan_principal"),
        )
    )
    return customer_totals.join(
        bank.table("customers").select("customer_id"), "customer_id"
    )


def with_segments(
    behaviour: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on standardised, log-scaled behavioural features.

    Segments are numbered by ascending centroid balance to keep ids comparable across runs.
    """
    behaviour = stage(behaviour, "behaviour")
    log_features = [log_scale(name) for name in BEHAVIOUR_FEATURES]
    stats = behaviour.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    z_scores = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, stats)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not z_scores:
        return behaviour.withColumn("segment", F.lit(0))

    features_df = behaviour.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    segment = F.get(F.lit(segment_ids), "prediction")
    return model.transform(features_df).select(
        *behaviour.columns, segment.alias("segment")
    )
