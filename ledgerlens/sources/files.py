"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark reads."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Compresses free text in Parquet much better than Spark's default codec.
TEXT_CODEC = "zstd"

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\.?_|\.spark-staging-|\w+=")

_LINE_PATTERN = r"[^\r\n]*\r?\n?"
_MAX_LINE_LENGTH = 1_000_000
_RENAME_THREADS = 16


class InputError(ValueError):
    """Raised when input data is malformed or is missing a file or column."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    jvm = spark._jvm
    matches = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    # Fetch all paths as one string; a JVM round trip per path is slow for large directories.
    listing = (
        jvm.scala.Predef.genericWrapArray(matches).mkString("\n") if matches else ""
    )
    return sorted(listing.splitlines())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an optionally compressed UTF-8 file, including its line ending."""
    jvm = spark._jvm
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return jvm.java.util.Scanner(stream, "UTF-8").findWithinHorizon(
            _LINE_PATTERN, _MAX_LINE_LENGTH
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toUri().toString()


def change_suffix(spark: SparkSession, directory: str, old: str, new: str) -> None:
    """Rename the part files in ``directory`` so that their suffix matches their actual format."""

    def rename(path: str) -> None:
        file_system, source = _resolve_hadoop_path(spark, path)
        if not file_system.rename(
            source, _resolve_hadoop_path(spark, path.removesuffix(old) + new)[1]
        ):
            raise OSError(f"{path} could not be given the suffix {new}")

    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(
            pool.map(rename, glob_paths(spark, f"{escape_glob(directory)}/part-*{old}"))
        )


class TemporaryFolder:
    """A uniquely named temporary directory, so that cleanup never deletes unrelated files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)


def create_overwrite_writer(df: DataFrame, directory: str) -> DataFrameWriter:
    """Return a writer that overwrites ``directory`` and adds a ``_SUCCESS`` marker on commit.

    Only previous Spark output, complete or partial, is ever overwritten.

    Raises:
        FileExistsError: The path is a file or contains something that Spark did not write.
    """
    for path in glob_paths(df.sparkSession, f"{escape_glob(directory)}/*"):
        if not _SPARK_OUTPUT_PATTERN.match(path.rpartition("/")[2]):
            raise FileExistsError(
                f"{directory} is not replaced, because it holds {path}"
            )
    if is_file(df.sparkSession, directory):
        raise FileExistsError(f"{directory} is not replaced, because it is a file")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")
