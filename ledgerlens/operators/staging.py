"""Staging of intermediate results in the cluster's shared checkpoint directory.

A result that several passes read is written once as Parquet. Unlike a cache it survives the
loss of any executor, and unlike ``checkpoint()`` it supports column pruning and gives Spark
accurate size statistics.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, files.TemporaryFolder] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path that is cleaned up when the application or ``scratch_scope`` ends."""
    return scratch_folder(spark, label).path


def scratch_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    """Like ``scratch_path``, but return a handle that allows earlier cleanup."""
    return files.TemporaryFolder(
        spark, _scope_folder.get() or application_folder(spark), label
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = files.TemporaryFolder(
                spark, get_checkpoint_folder(spark), "ledgerlens"
            )
            folder.remove_on_exit()
            _application_folders[app_id] = folder
    return _application_folders[app_id].path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running jobs do not accumulate files.

    Results needed after the block must be written elsewhere before it exits.
    """
    folder = files.TemporaryFolder(spark, application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def stage(df: DataFrame, label: str, has_text: bool = False) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back, truncating its lineage.

    Args:
        has_text: Whether the data is text-heavy and should use stronger compression.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, label)
    # Dictionary encoding takes a third of the write time and only pays off for long-lived files.
    writer = df.write.option("parquet.enable.dictionary", "false")
    writer.parquet(folder.path, compression=files.TEXT_CODEC if has_text else None)
    staged_df = spark.read.schema(df.schema).parquet(folder.path)
    _staged_folders[staged_df] = folder
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. They must not be read again."""
    for df in staged_dfs:
        _staged_folders.pop(df).remove()


def restage(df: DataFrame, label: str, *previous_dfs: DataFrame) -> DataFrame:
    """Stage the next state of an iteration, and release the DataFrames it was computed from."""
    staged_df = stage(df, label)
    release(*previous_dfs)
    return staged_df
