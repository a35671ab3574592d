"""Size checks that decide when to broadcast and when to look for skew. None runs a Spark job."""

from pyspark.sql import DataFrame, SparkSession

HOT_GROUP_SETTING = "spark.ledgerlens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 40_000

_TYPICAL_STORED_ROW_BYTES = 32

# Spark reports exabytes when a plan's size is unknown.
_UNKNOWN_BYTES = 1 << 53


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, capped at the total size of its inputs.

    Spark estimates a join as the product of its sides, which greatly overstates even a simple
    lookup join. Do not use this for results that multiply their input rows.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        _plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return min(_plan_bytes(plan), input_bytes)


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when it is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def split_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``: the most that one task reads of a file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(df: DataFrame, max_bytes: int) -> int:
    """Return the shuffle partition count, increased if partitions would exceed ``max_bytes``."""
    return max(shuffle_partitions(df.sparkSession), min_partitions_for(df, max_bytes))


def min_partitions_for(df: DataFrame, max_bytes: int) -> int:
    """Return the partition count for at most ``max_bytes`` each, or 1 if the size is unknown."""
    size = estimated_bytes(df)
    return size // max_bytes + 1 if size < _UNKNOWN_BYTES else 1


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count threshold below which a group is never split for skew."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def too_small_for_skew(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the skew threshold for one group."""
    return (
        estimated_bytes(df)
        <= hot_group_rows(df.sparkSession) * _TYPICAL_STORED_ROW_BYTES
    )
