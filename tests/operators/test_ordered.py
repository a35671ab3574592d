import random

import pytest
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from tests.comparison import assert_same_rows

NUM_ROWS = 3000


def apply_reference_window(window_function: Column) -> Column:
    return window_function.over(Window.partitionBy("key").orderBy("time", "id"))


@pytest.fixture
def rows(any_spark, make_frame):
    """Return skewed data: a third of the rows share one key and time, and null is also a hot key."""
    rng = random.Random(1)

    def make_row(row_id: int) -> tuple:
        key = rng.choice([7, 7, None, rng.randrange(200)])
        time = rng.choice([5, 5, 5, 5, None, rng.randrange(50)])
        return row_id, key, time, rng.choice([None, rng.randrange(-9, 99)])

    return make_frame(
        any_spark,
        list(map(make_row, range(NUM_ROWS))),
        "id long, key long, time int, v int",
    )


def test_running_aggregates_match_native_window(rows):
    aggregates = {
        "sum": running_sum("v"),
        "min": running_min("v"),
        "max": running_max("v"),
    }
    actual = (
        OrderedGroups.of(rows, ["key"], ["time", "id"]).with_running(aggregates).rows
    )
    expected = rows.select(
        "*",
        *(apply_reference_window(agg_func("v")) for agg_func in (F.sum, F.min, F.max)),
    )
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("far", [5, 300])
def test_lags_match_native_window(rows, far):
    groups = OrderedGroups.of(
        rows, ["key"], ["time", "id"], {"near": ("v", 1), "far": ("id", far)}
    )
    actual = groups.with_running({"total": running_sum("far")}).rows
    expected = (
        rows.withColumn("near", apply_reference_window(F.lag("v")))
        .withColumn("far", apply_reference_window(F.lag("id", far)))
        .withColumn("total", apply_reference_window(F.sum("far")))
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_with_group_columns_matches_left_join(rows, any_spark, make_frame):
    labels = make_frame(
        any_spark, [(n, f"k{n}") for n in range(100)], "key long, label string"
    )
    actual = (
        OrderedGroups.of(rows, ["key"], ["time", "id"]).with_group_columns(labels).rows
    )
    assert_same_rows(actual.collect(), rows.join(labels, "key", "left").collect())


def test_slice_sizes_are_bounded_with_hot_key_and_tied_times(
    spark_at_scale, make_frame
):
    values = [(row_id, 0 if row_id % 3 == 0 else row_id, 0) for row_id in range(30_000)]
    df = make_frame(spark_at_scale, values, "id long, key long, time int")
    sizes = OrderedGroups.of(df, ["key"], ["time", "id"]).slice_sizes()
    assert sizes.agg(F.max("count")).first()[0] < len(values) / 20


def test_window_and_join_share_one_input_shuffle(spark_at_scale, make_frame):
    df = make_frame(
        spark_at_scale, [(n, n % 2) for n in range(500)], "id long, key long"
    )
    labels = make_frame(spark_at_scale, [(0, "even")], "key long, label string")
    groups = OrderedGroups.of(df, ["key"], ["id"], {"before": ("id", 1)})
    plan = (
        groups.with_group_columns(labels)
        .rows._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 2
