"""A content-addressed archive of WARC records.

``payloads`` stores each distinct payload once, keyed by its SHA-256. ``headers`` stores the exact
header bytes and the payload digest of every record. Joining the two restores the original records.

Archives are immutable. Each new crawl is written incrementally to its own folder, which stores only
the payloads that are missing from its base archives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import materialize, short_lived_shuffles
from ledgerlens.llm.warc import header_field
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.staging import release
from ledgerlens.sources import files

_TABLE_SCHEMAS = {
    "payloads": "payload_digest string, content binary",
    "headers": "warc_header binary, http_header binary, payload_digest string, is_revisit boolean",
}


def store_records(
    records: DataFrame, folder: str, base_archives: Sequence[str] = ()
) -> None:
    """Write a DataFrame of WARC records as an archive in a new ``folder``.

    Digests are always computed from the payload bytes rather than copied from the headers. A
    revisit record has no payload, so it resolves to the payload of the records that declare the
    same payload digest.

    Null headers and payloads are treated as empty. Duplicate records keep one header row each.
    Headers are written last, so a complete headers table implies that all payloads were written.

    Args:
        base_archives: Earlier archives to deduplicate payloads and resolve revisits against.

    Raises:
        InputError: One of the base archives is incomplete.
    """
    spark = records.sparkSession
    declared_digest = F.lower(header_field("WARC-Payload-Digest"))
    normalized_df = records.select(
        F.coalesce("warc_header", F.lit(b"")).alias("warc_header"),
        F.coalesce("http_header", F.lit(b"")).alias("http_header"),
        F.coalesce("payload", F.lit(b"")).alias("content"),
    )
    record_type = F.lower(header_field("WARC-Type"))
    is_revisit = record_type.eqNullSafe("revisit") & (F.col("content") == b"")
    computed_digest = F.when(~F.col("is_revisit"), F.sha2("content", 256))
    normalized_df = normalized_df.withColumn("is_revisit", is_revisit)
    normalized_df = normalized_df.withColumns(
        {"payload_digest": computed_digest, "declared": declared_digest}
    )
    payloads_df = (
        normalized_df.filter("not is_revisit")
        .select("payload_digest", "content")
        .distinct()
    )
    if base_archives:
        # An anti join would be pushed below the distinct that reduces a hot payload to one row.
        known_digests_df = _read(spark, base_archives, "payloads").selectExpr(
            "payload_digest", "true as is_known"
        )
        payloads_df = payloads_df.join(known_digests_df, "payload_digest", "left")
        payloads_df = payloads_df.filter("is_known is null").drop("is_known")
    _write_parquet(payloads_df, f"{folder}/payloads")

    headers_df = materialize(normalized_df.drop("content"), "headers")
    non_revisits_df = headers_df.filter("not is_revisit")
    revisits_df = headers_df.filter("is_revisit")
    originals_df = non_revisits_df
    if base_archives:
        base_headers_df = _read(spark, base_archives, "headers").filter(
            "not is_revisit"
        )
        originals_df = non_revisits_df.unionByName(
            base_headers_df.withColumn("declared", declared_digest)
        )
    digest_lookup_df = originals_df.groupBy("declared").agg(
        F.min("payload_digest").alias("payload_digest")
    )
    resolved_df = lookup_join(
        revisits_df.drop("payload_digest"), digest_lookup_df, "declared"
    )
    _write_parquet(
        non_revisits_df.unionByName(resolved_df).drop("declared"), f"{folder}/headers"
    )
    release(headers_df)


def restore_records(
    spark: SparkSession, folder: str, base_archives: Sequence[str] = ()
) -> DataFrame:
    """Restore an archive's records byte for byte, verifying every payload against its digest.

    A corrupt or missing payload fails the job.

    Args:
        base_archives: The earlier archives that this one builds on.

    Returns:
        The records, each with its full ``content`` and ``payload_digest``. For a revisit these come
        from the original record, or are null if none of the archives contains the original.

    Raises:
        InputError: An archive is incomplete.
    """
    headers_df = _read(spark, [folder], "headers")
    payloads_df = _read(spark, [folder, *base_archives], "payloads")
    verified_df = payloads_df.filter(F.sha2("content", 256) == F.col("payload_digest"))
    if base_archives:
        verified_df = verified_df.dropDuplicates(["payload_digest"])
    joined_df = lookup_join(
        headers_df, verified_df, "payload_digest", salt_on=["warc_header"]
    )

    payload_error = F.raise_error(
        F.concat(F.lit("Damaged or missing payload "), "payload_digest")
    )
    content = F.when(
        F.isnotnull("payload_digest"), F.coalesce("content", payload_error)
    )
    return joined_df.withColumn("content", content).selectExpr(
        "warc_header",
        "http_header",
        "if(is_revisit, X'', content) as payload",
        "content",
        "payload_digest",
    )


def _read(spark: SparkSession, folders: Sequence[str], table: str) -> DataFrame:
    for folder in folders:
        if not files.is_write_complete(spark, f"{folder}/headers"):
            raise files.InputError(f"{folder} holds no complete archive")
    return spark.read.schema(_TABLE_SCHEMAS[table]).parquet(
        *(f"{folder}/{table}" for folder in folders)
    )


def _write_parquet(df: DataFrame, folder: str) -> None:
    with short_lived_shuffles(df.sparkSession):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, compression="zstd")
