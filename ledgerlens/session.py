"""SparkSession setup for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    # Joins already salt their most skewed keys; this lets AQE handle the remaining skew.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # One refresh generates more classes than the default cache size of 100, and many are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, the master passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("ledgerlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
