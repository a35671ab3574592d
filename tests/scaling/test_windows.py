from pyspark.sql import functions as F

from ledgerlens.operators.ordered import OrderedGroups
from ledgerlens.operators.staging import stage


def test_large_table_sort_uses_more_partitions_than_configured(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(800_000).selectExpr(
        "id", "id % 1000 as key", "xxhash64(id) as value"
    )
    lagged_df = OrderedGroups.of(
        stage(df, "rows"), ["key"], ["id"], {"before": ("value", 1)}
    ).rows
    is_correct = F.expr("before <=> if(id >= 1000, xxhash64(id - 1000), null)")
    checks_df = lagged_df.select(
        F.spark_partition_id().alias("part"), is_correct.alias("is_right")
    )
    sizes = [
        size
        for _, size in checks_df.groupBy("part").agg(F.count_if("is_right")).collect()
    ]
    assert sum(sizes) == 800_000 and max(sizes) < 400_000


def test_large_table_splits_hot_key_into_more_slices_than_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(800_000).selectExpr("id", "0 as key", "xxhash64(id) as value")
    slice_sizes_df = OrderedGroups.of(stage(df, "rows"), ["key"], ["id"]).slice_sizes()
    sizes = [row["count"] for row in slice_sizes_df.collect()]
    assert sum(sizes) == 800_000 and max(sizes) < 150_000
