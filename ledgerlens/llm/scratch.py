"""Eager cleanup of intermediate data, limiting a job's disk usage to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.staging import restage

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each write in the block as soon as it commits.

    Otherwise, shuffle files stay on disk until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(df: DataFrame, label: str, *to_release: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, then free its shuffle files and the ``to_release`` tables."""
    with short_lived_shuffles(df.sparkSession):
        return restage(df, label, *to_release)
