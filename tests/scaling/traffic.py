"""Measure shuffle and output row counts using Spark's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    shuffled: int
    written: int


def _iter_stages(spark: SparkSession) -> Iterator:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_newest_first = context.statusStore().stageList(
        None, False, False, no_quantiles, None
    )
    return iter(
        spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages_newest_first)
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    metrics = []
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        metrics.append(StageMetrics(stage.shuffleWriteRecords(), stage.outputRecords()))
