"""Run NumPy and Arrow code on executors in batches of bounded byte size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerlens.operators.staging import application_folder
from ledgerlens.sources import files

# Kernels allocate several arrays of eight bytes per input byte, which should roughly fit in CPU cache.
BATCH_BYTES = 1 << 20

# Spark's default batch size is 64 MB, and the JVM and Python hold several copies off-heap.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.RecordBatch], Sequence[Any]]

_shipped_application_ids: set[str] = set()


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of ``df``. It must return the columns of ``schema`` in order.

    A batch is at most ``BATCH_BYTES`` in size, unless it consists of a single row.
    """
    return _map_in_arrow(df, _split_large_batches, func, schema)


def map_groups(df: DataFrame, key: str, func: BatchFunction, schema: str) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete groups, sorted by integer ``key``.

    Many small groups are processed in one call. The caller must split potentially large groups.
    """
    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return _map_in_arrow(
        partitioned_df, lambda batches: _rebatch_by_group(batches, key), func, schema
    )


def batch_udf(func: Callable[..., Any], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps small Arrow arrays to one value per row."""
    prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            pa.array(func(*chunk.columns), arrow_type)
            for chunk in _split_large_batches([batch])
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply, result_type)


def _map_in_arrow(
    df: DataFrame,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    func: BatchFunction,
    schema: str,
) -> DataFrame:
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
            middle = len(batch) // 2
            yield from _split_large_batches([batch[:middle], batch[middle:]])
        elif len(batch):
            yield batch


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Buffer each batch's last group until it is complete, so that no group spans batches."""
    pending: list[pa.RecordBatch] = []
    for batch in _split_large_batches(batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def prepare_session(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless it is already set, and ship this library to executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{application_folder(spark)}/library-{uuid.uuid4().hex}.zip"
    sc.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
    _shipped_application_ids.add(sc.applicationId)
