"""Read raw inputs and write exports as CSV files with headers.

The dialect is RFC 4180 in UTF-8. Values with commas, quotes or line breaks are enclosed in double
quotes, embedded quotes are doubled, and a backslash is a literal character.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.concurrency import map_concurrently
from ledgerlens.functions.text import MISSING_MARKERS, null_if_missing
from ledgerlens.operators.joins import lookup_join, union_all
from ledgerlens.operators.sizing import split_bytes
from ledgerlens.operators.staging import stage
from ledgerlens.schemas import SOURCE_SEQ, ColumnTypes
from ledgerlens.sources import csv_lines, files
from ledgerlens.sources.files import InputError

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_HEADER_READ_THREADS = 16
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")
_ROWS_PER_TASK = 1 << 33
# With dynamic allocation, the cluster may not have acquired all its cores yet.
_MIN_CORES = 8
_SEQ_FROM_FILES_KEY = "numbered_in_files"


class _CsvHeader(NamedTuple):
    """A file's header line and line ending."""

    text: str
    line_ending: str

    @property
    def names(self) -> list[str]:
        return [_normalize_column_name(name) for name in next(csv.reader([self.text]))]


class _CsvFile(NamedTuple):
    """File metadata. Row positions start at ``first_place`` and stay below the next file's."""

    uri: str
    header: _CsvHeader
    is_worth_splitting: bool
    first_place: int


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with one CSV file per task, including headers by default."""
    files.create_overwrite_writer(df, path).options(**_CSV_OPTIONS).csv(
        path, header=header
    )


def read_export(spark: SparkSession, path: str, schema: ColumnTypes) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match the schema."""
    if not files.is_write_complete(spark, path):
        raise InputError(f"The export {path} is absent or was not written to its end")
    reader = spark.read.schema(schemas.to_ddl(schema)).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def read_export_header(spark: SparkSession, path: str) -> str:
    """Return the raw header line of an export's first file."""
    return files.read_first_line(
        spark, unquote(min(spark.read.text(path).inputFiles()))
    ).rstrip()


def find_input_path(spark: SparkSession, raw_dir: str, table: str) -> str:
    """Find a table's input: ``<table>.csv``, optionally compressed, or a directory of such files.

    The name may have a ``raw_`` prefix, and the ``.csv`` suffix is optional for a directory.
    """
    matches = files.glob_paths(
        spark, f"{raw_dir}/{{raw_,}}{table}{{,.csv,.csv.gz,.csv.bz2}}"
    )
    if not matches:
        raise InputError(f"The input file {table}.csv is absent from {raw_dir}")
    if len(matches) > 1:
        raise InputError(
            f"More than one input could be the table {table}: {', '.join(matches)}"
        )
    return matches[0]


def read_input(
    spark: SparkSession, raw_dir: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Read one of the eleven input tables from the raw data directory.

    Names in lookup tables are preserved, even if they match a missing-value marker.
    """
    path = find_input_path(spark, raw_dir, table)
    schema = schemas.INPUT_SCHEMAS[table]
    return read_csv(
        spark, path, schema, multi_line, keep_markers=table in schemas.LOOKUP_SCHEMAS
    )


def read_input_tables(
    spark: SparkSession, raw_dir: str, tables: Iterable[str], multi_line: bool = True
) -> dict[str, DataFrame]:
    """Parse and stage each table once, so that input errors surface before it is used."""

    def read_and_stage(table: str) -> DataFrame:
        try:
            df = read_input(spark, raw_dir, table, multi_line)
            return stage(df, f"raw-{table}", has_text=True)
        except SparkRuntimeException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            raise InputError(error.getMessageParameters()["errorMessage"]) from error

    return map_concurrently(spark, tables, read_and_stage)


def has_source_seq_in_files(df: DataFrame) -> bool:
    """Return whether ``read_csv`` read ``source_seq`` from the files instead of generating it."""
    return df.schema[SOURCE_SEQ].metadata[_SEQ_FROM_FILES_KEY]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: ColumnTypes,
    multi_line: bool = True,
    keep_markers: bool = False,
) -> DataFrame:
    """Read a raw CSV file or directory, resolving columns by header name.

    Each file may have its own column order and extra columns. Header matching ignores case and
    underscores, so ``AccountID`` matches ``account_id``. Missing-value markers become null and all
    other text is preserved exactly. If the schema has ``source_seq`` and no file does, it is
    generated in order of file name and then row position within the file.

    A large uncompressed file is split across tasks, unless the other files provide enough
    parallelism. A record with the wrong field count fails the job with an error naming its file.

    Args:
        multi_line: Whether values may span lines. If False, a large file is read in one pass.
        keep_markers: Preserve missing-value markers in string columns.

    Raises:
        InputError: No file is found, or a file has a missing column or an unclosed quote.
    """
    if not files.exists(spark, path):
        raise InputError(f"The input {path} is absent")
    csv_files = _inspect_data_files(spark, path)
    has_seq = any(
        _normalize_column_name(SOURCE_SEQ) in file.header.names for file in csv_files
    )
    columns = [name for name in schema if has_seq or name != SOURCE_SEQ]
    groups = defaultdict(list)
    for file in csv_files:
        groups[file.header, file.is_worth_splitting].append(file)
    add_position = len(columns) < len(schema)
    if multi_line:
        _validate_quotes(spark, csv_files)
    raw_df = union_all(
        _read_as_text(spark, group, columns, multi_line, add_position)
        for group in groups.values()
    )

    def parse_column(name: str, dtype: str) -> Column:
        if name == SOURCE_SEQ:
            source_seq = _parse_id(name) if has_seq else F.col("_position")
            return source_seq.alias(name, metadata={_SEQ_FROM_FILES_KEY: has_seq})
        if dtype == schemas.TEXT:
            return (F.col(name) if keep_markers else null_if_missing(name)).alias(name)
        return _parse_id(name).alias(name)

    return raw_df.select(*(parse_column(name, dtype) for name, dtype in schema.items()))


def _parse_id(column: str) -> Column:
    """Parse an integer ID, accepting ``17.0`` as some tools write it. Invalid values raise."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(
        f"""case when {column} not in ({markers}) then coalesce(
            try_cast({column} as bigint),
            try_cast(regexp_replace({column}, '[.]0*$', '') as bigint),
            raise_error('The column {column} holds no whole number: ' || {column})) end"""
    )


def _normalize_column_name(name: str) -> str:
    return name.strip().replace("_", "").lower()


def _inspect_data_files(spark: SparkSession, path: str) -> list[_CsvFile]:
    """Read each file's header and size. Spark would otherwise apply one header to all files."""

    def read_header_and_size(uri: str) -> tuple[str, int]:
        return files.read_first_line(spark, unquote(uri)), files.size(
            spark, unquote(uri)
        )

    uris = sorted(spark.read.text(path, recursiveFileLookup=True).inputFiles())
    with ThreadPoolExecutor(_HEADER_READ_THREADS) as pool:
        info = list(pool.map(read_header_and_size, uris))
    csv_files = []
    offset = 0
    limit = _get_max_bytes_per_task(spark, sum(size for _, size in info))
    for uri, (line, size) in zip(uris, info):
        if line:
            text = line.rstrip("\r\n")
            header = _CsvHeader(
                text.removeprefix(_BYTE_ORDER_MARK), line[len(text) :] or "\n"
            )
            should_split = size > limit and not uri.endswith(_COMPRESSION_SUFFIXES)
            csv_files.append(_CsvFile(uri, header, should_split, offset))
            offset += size + _ROWS_PER_TASK
    if not csv_files:
        raise InputError(f"The input {path} has no file with a header")
    return csv_files


def _get_max_bytes_per_task(spark: SparkSession, total_bytes: int) -> int:
    """Return the size above which a file is split across tasks.

    Splitting requires a copy of the file, so it only pays off above twice the mean bytes per core.
    """
    cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    return max(split_bytes(spark), 2 * total_bytes // cores)


def _get_escaped_paths(csv_files: Sequence[_CsvFile]) -> list[str]:
    return [files.escape_glob(unquote(file.uri)) for file in csv_files]


def _validate_quotes(spark: SparkSession, csv_files: Sequence[_CsvFile]) -> None:
    """Reject files with an unclosed quote, which would merge later records into one value."""
    odd_df = spark.read.text(_get_escaped_paths(csv_files)).filter(
        csv_lines.has_odd_quotes("value")
    )
    counts_df = odd_df.groupBy(F.col("_metadata.file_path").alias("file")).count()
    if unclosed := counts_df.filter("count % 2 = 1").first():
        raise InputError(f"The file {unquote(unclosed.file)} has an unclosed quote")


def _read_as_text(
    spark: SparkSession,
    group: Sequence[_CsvFile],
    columns: Sequence[str],
    multi_line: bool,
    add_position: bool,
) -> DataFrame:
    """Read a group of files that share a header into string columns.

    Spark's CSV reader is used for multiline files that a single task would read anyway.
    """
    header = group[0].header
    if missing := [
        name for name in columns if _normalize_column_name(name) not in header.names
    ]:
        raise InputError(
            f"The file {unquote(group[0].uri)} lacks the columns {', '.join(missing)}"
        )
    name_by_index = {
        header.names.index(_normalize_column_name(name)): name for name in columns
    }
    names = [
        name_by_index.get(index, f"_unused_{index}")
        for index in range(len(header.names))
    ]
    file_path = F.col("_metadata.file_path").alias("_file")
    message = f" has a record with an unclosed quote, or more or fewer than {len(names)} fields: "
    # Spark disallows queries on only the corrupt record column, so reference a data column too.
    snippet = f"left(coalesce(_text, {names[0]}), 200)"
    error = F.expr(f"raise_error('The file ' || _file || '{message}' || {snippet})")

    if multi_line and not group[0].is_worth_splitting:
        reader = spark.read.schema(
            schemas.to_ddl(dict.fromkeys([*names, "_text"], schemas.TEXT))
        )
        reader = reader.options(
            **_CSV_OPTIONS, columnPruning=False, columnNameOfCorruptRecord="_text"
        )
        # Without an explicit lineSep, the reader also normalizes line endings in quoted values.
        df = reader.csv(
            _get_escaped_paths(group), multiLine=True, lineSep=header.line_ending
        )
        df = df.select("*", file_path)
        df = _add_row_position(df, group) if add_position else df
        return df.filter(F.when(F.isnull("_text"), True).otherwise(error.isNull()))

    lines = spark.read.text(_get_escaped_paths(group), lineSep=header.line_ending)
    records = _add_row_position(
        lines.select(F.col("value").alias("_text"), file_path), group
    )
    if multi_line:
        records = csv_lines.join_broken_records(records, header.line_ending)
    return csv_lines.with_fields(
        records.filter(~F.col("_text").isin("", header.text)), names, error
    )


def _add_row_position(df: DataFrame, group: Sequence[_CsvFile]) -> DataFrame:
    """Add a ``_position`` column that increases by file, then split, then row.

    A split has fewer rows than bytes, so numbering from its byte offset never overlaps the next.
    """
    row_pos = (
        F.col("_metadata.file_block_start")
        + F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    if len(group) == 1:
        return df.withColumn("_position", row_pos + group[0].first_place)
    offsets = F.lit(
        "\n".join(f"{urlsplit(file.uri).path} {file.first_place}" for file in group)
    )
    offsets_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.str_to_map(offsets, F.lit("\n"), F.lit(" "))).alias(
            "_path", "_first"
        )
    )
    pos_df = df.withColumns(
        {"_position": row_pos, "_path": F.parse_url("_file", F.lit("PATH"))}
    )
    pos_df = lookup_join(pos_df, offsets_df, "_path", salt_on=["_position"])
    return pos_df.select(*df.columns, F.expr("bigint(_first) + _position as _position"))
