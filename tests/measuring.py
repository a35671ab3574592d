"""Test helpers for reading Spark task metrics."""

from pyspark.sql import SparkSession


def get_input_rows_by_stage(spark: SparkSession) -> dict[int, int]:
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .take(200)
    )
    recent_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
    return {stage.stageId(): stage.inputRecords() for stage in recent_stages}
