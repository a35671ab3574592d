import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.dedup import dedup_by_key, dedup_exact
from ledgerlens.operators.joins import join_group_metrics, flag_orphans, lookup_join
from tests.builders import column
from tests.comparison import assert_same_rows

FACT_ROWS = [(number, [7, None, number][number % 3]) for number in range(3000)]
DIMENSION_ROWS = [(7, "one"), (7, "two"), *((key, "cold") for key in range(1000, 2000))]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(any_spark, make_frame, how):
    facts = make_frame(any_spark, FACT_ROWS, "id long, key long")
    dimension = make_frame(any_spark, DIMENSION_ROWS, "key long, label string")
    expected = facts.join(dimension, "key", how)
    assert_same_rows(
        lookup_join(facts, dimension, "key", how).collect(), expected.collect()
    )


def test_large_table_is_not_broadcast_and_hot_keys_are_salted(
    spark_at_scale, make_frame
):
    session = spark_at_scale.newSession()
    for conf_key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.ledgerlens.hotGroupRows",
    ):
        session.conf.set(conf_key, spark_at_scale.conf.get(conf_key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = make_frame(session, FACT_ROWS, "id long, key long")
    joined = lookup_join(
        facts, make_frame(session, DIMENSION_ROWS[1:], "key long, label string"), "key"
    )
    assert "Broadcast" not in get_physical_plan(joined)
    partition_sizes = joined.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < len(FACT_ROWS) / 4


@pytest.mark.parametrize("salt_on", [(), ["name"]])
def test_salting_distributes_hot_key_when_count_column_is_constant(
    spark_at_scale, make_frame, salt_on
):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.ledgerlens.hotGroupRows", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [(7, 1, str(number)) for number in range(5000)]
    facts = make_frame(session, rows, "key long, n long, name string")
    joined = lookup_join(
        facts, make_frame(session, [(7,)], "key long"), "key", salt_on=salt_on
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000 / 3
    )


def test_salting_preserves_existing_salt_column(spark_at_scale, make_frame):
    facts = make_frame(spark_at_scale, FACT_ROWS, "_salt long, key long")
    dimension = make_frame(spark_at_scale, DIMENSION_ROWS, "key long, label string")
    expected = facts.join(dimension, "key", "left")
    assert_same_rows(lookup_join(facts, dimension, "key").collect(), expected.collect())


def test_null_and_unmatched_foreign_keys_are_orphans(any_spark, make_frame):
    child = make_frame(
        any_spark, [(1, 10), (2, 11), (3, None)], "id long, parent_id long"
    )
    parent = make_frame(any_spark, [(10,), (10,), (None,)], "key long")
    flagged = flag_orphans(child, parent, "key", {"is_orphan": "parent_id"})
    assert column(flagged, "is_orphan", "id") == [False, True, True]


def test_join_group_metrics_is_null_safe(spark, make_frame):
    df = make_frame(spark, [(1, None), (2, "a"), (3, "b")], "id int, key string")
    group_metrics = make_frame(spark, [(None, 5), ("a", 6)], "key string, figure int")
    assert column(join_group_metrics(df, group_metrics, ["key"]), "figure", "id") == [
        5,
        6,
        None,
    ]
    global_metrics = group_metrics.agg(F.sum("figure").alias("figure"))
    assert column(join_group_metrics(df, global_metrics, []), "figure", "id") == [
        11,
        11,
        11,
    ]


def test_dedup_keeps_entire_first_row_and_prunes_duplicates_before_shuffle(
    spark, make_frame
):
    duplicate_rows = [(9, 1, "later"), (3, 1, None), (5, 2, "x"), (6, 2, "x")]
    df = make_frame(spark, duplicate_rows, "source_seq long, id long, value string")
    deduplicated = dedup_by_key(df, ["id"])
    assert_same_rows(deduplicated.collect(), [(3, 1, None), (5, 2, "x")])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated)
    assert dedup_exact(df).count() == 3
