"""Join and cluster rows for a partitioned table write in a single shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import partitions_for
from ledgerlens.operators.staging import stage

_STORED_BYTES_PER_TASK = 8 << 20


def join_and_cluster_by_group(
    left: DataFrame, right: DataFrame, key: str, group: Column
) -> DataFrame:
    """Join the extra columns of ``right`` onto ``left`` and cluster the result by ``group``.

    Groups are laid out contiguously across equal-sized partitions, so a large group spans several.

    Args:
        left: One row per ``key``. Should be stored or staged.
        right: One row per row of ``left``, with the join key and the columns ``group`` depends on.
        group: A low-cardinality, non-null expression, such as a month.
    """
    num_partitions = partitions_for(left, _STORED_BYTES_PER_TASK)
    group_sizes = left.groupBy(group.alias("_group")).agg(F.count("*").alias("_size"))
    start = F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")
    total = F.sum("_size").over(Window.partitionBy())
    group_offsets = stage(
        group_sizes.withColumns({"_start": start, "_total": total}), "groups"
    )
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64({key}), _size)) * {num_partitions} div _total)"
    )

    def repartition_by_group(df: DataFrame, columns: list[str]) -> DataFrame:
        with_offsets = df.withColumn("_group", group).join(
            F.broadcast(group_offsets), "_group", "left"
        )
        return with_offsets.select(
            partition_id.alias("_part"), *columns
        ).repartitionById(num_partitions, "_part")

    extra_columns = [name for name in right.columns if name not in left.columns]
    lookup = repartition_by_group(right, [key, *extra_columns]).toDF(
        "_its_part", "_its_key", *extra_columns
    )
    join_condition = (F.col("_part") == F.col("_its_part")) & F.col(key).eqNullSafe(
        F.col("_its_key")
    )
    joined = repartition_by_group(left, left.columns).join(
        lookup.hint("shuffle_hash"), join_condition, "left"
    )
    return joined.select(*left.columns, *extra_columns)
