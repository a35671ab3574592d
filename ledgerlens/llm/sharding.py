"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

Every document has a hash address, and a bucket holds the addresses with a common prefix. A bucket
is split on its next bit only when it exceeds the byte limit. Adding documents can therefore split
a shard, but never moves a document to an unrelated shard.

A bucket's id is its prefix with a leading 1 bit: the root bucket is 1, and bucket ``n`` splits into
``2n`` and ``2n + 1``. The directory is paged so that a few deep buckets do not double its size. The
first page is indexed by enough bits for the corpus size, and each subsequent page adds a few more
bits for the buckets that are still too large.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.scratch import materialize
from ledgerlens.operators.joins import lookup_join, union_all

HALF_ADDRESS_BITS = 31
ADDRESS_BITS = 2 * HALF_ADDRESS_BITS
PAGE_BITS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """Extendible hashing directory that maps hash addresses to shards.

    Attributes:
        key: The column hashed into the high bits of each address.
        pages: Maps each page's prefix length in bits to its shards, with columns ``shard_id``,
            ``depth``, ``shard_rows``, ``shard_bytes`` and ``is_oversized``.
    """

    key: str
    pages: dict[int, DataFrame]

    @property
    def shards(self) -> DataFrame:
        """One row per shard, excluding empty buckets."""
        return union_all(self.pages.values())

    def assign(
        self,
        documents: DataFrame,
        column: str = "shard",
        keep: Sequence[str | Column] = ("*",),
    ) -> DataFrame:
        """Add or replace ``column`` with a struct holding the row's entry in ``shards``.

        Args:
            keep: Columns to return alongside ``column``. If the directory is too large to
                broadcast, only these columns are carried through the shuffle join.
        """
        address_col, slot_col, entry_col, match_col = (
            f"_{uuid.uuid4().hex}" for _ in range(4)
        )
        with_address = documents.select(
            *keep, _hash_address(self.key).alias(address_col)
        )
        assigned = with_address.withColumn(match_col, F.lit(None))
        for bits, shards in self.pages.items():
            start_slot, end_slot = (
                f"shiftleft(shard_id + {offset}, {bits} - depth)" for offset in (0, 1)
            )
            page = shards.select(
                F.explode(F.expr(f"sequence({start_slot}, {end_slot} - 1)")).alias(
                    slot_col
                ),
                F.struct(*shards.columns).alias(entry_col),
            )
            prefix = _bucket_at_depth(F.col(address_col), bits).alias(slot_col)
            assigned = lookup_join(
                assigned.select("*", prefix),
                materialize(page, "directory"),
                slot_col,
                skewed_like=with_address.select(prefix),
                salt_on=[address_col],
            )
            assigned = assigned.withColumn(
                match_col, F.coalesce(match_col, entry_col)
            ).drop(slot_col, entry_col)
        return assigned.withColumn(column, F.col(match_col)).drop(
            match_col, address_col
        )


def build_directory(
    documents: DataFrame, max_shard_bytes: int, key: str = "doc_id"
) -> ShardDirectory:
    """Split buckets until each shard's UTF-8 text fits within ``max_shard_bytes``.

    The high half of an address hashes ``key``, and the low half hashes the id and text. Rows with
    the same key, including null, are therefore co-located unless they alone exceed the limit.

    Null and empty texts count as zero bytes. A document that exceeds the limit, alone or with
    duplicate rows of the same id and text, cannot be split: it gets its own shard, flagged
    ``is_oversized``. Empty input produces no shards.
    """
    if max_shard_bytes < 1:
        raise ValueError("max_shard_bytes must be at least 1")
    pending = documents.select(
        _hash_address(key).alias("address"), F.length(utf8_bytes()).alias("n_bytes")
    )
    pending = materialize(pending, "addresses")
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0

    pages = {}
    min_depth = 0
    max_depth = (total_bytes // max_shard_bytes).bit_length() + 1
    while True:
        buckets = materialize(
            _compute_bucket_sizes(pending, min_depth, max_depth, max_shard_bytes),
            "buckets",
        )
        unsplit_buckets = buckets.filter("not splits").drop("splits")
        children = unsplit_buckets.selectExpr(
            "explode(array(0, 1)) as bit", "shard_id as parent"
        )
        children = children.selectExpr("shiftleft(parent, 1) + bit as shard_id")
        pages[max_depth] = unsplit_buckets.join(children, "shard_id", "left_anti")

        buckets_to_split = buckets.filter(f"splits and depth = {max_depth}").select(
            "shard_id"
        )
        if buckets_to_split.isEmpty():
            return ShardDirectory(key, pages)
        bucketed = pending.withColumn(
            "shard_id", _bucket_at_depth(F.col("address"), max_depth)
        )
        bucketed = lookup_join(
            bucketed, buckets_to_split, "shard_id", "left_semi", salt_on=["address"]
        )
        pending = materialize(bucketed.drop("shard_id"), "addresses", pending)
        min_depth = max_depth + 1
        max_depth = min(max_depth + PAGE_BITS, ADDRESS_BITS)


def write_shards(
    documents: DataFrame, directory: ShardDirectory, output_path: str
) -> None:
    """Write one Parquet file per shard to a new ``output_path``, partitioned by ``shard_id``.

    An existing ``shard_id`` column is replaced; all other columns are preserved.
    """
    entry_col = f"_{uuid.uuid4().hex}"
    assigned = directory.assign(documents, entry_col)
    sharded = assigned.withColumn("shard_id", F.col(entry_col)["shard_id"]).drop(
        entry_col
    )
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(output_path)


def _hash_address(key: str) -> Column:
    """Build a hash address of ``ADDRESS_BITS`` bits, prefixed with a sentinel 1 bit."""
    high = F.shiftrightunsigned(F.xxhash64(key), 64 - HALF_ADDRESS_BITS)
    low = F.shiftrightunsigned(
        F.xxhash64("doc_id", utf8_bytes()), 64 - HALF_ADDRESS_BITS
    )
    return F.shiftleft(high, HALF_ADDRESS_BITS) + low + (1 << ADDRESS_BITS)


def _bucket_at_depth(address: Column, depth: int) -> Column:
    return F.shiftright(address, ADDRESS_BITS - depth)


def _compute_bucket_sizes(
    df: DataFrame, min_depth: int, max_depth: int, max_shard_bytes: int
) -> DataFrame:
    """Compute bucket sizes from ``min_depth`` through ``max_depth`` in one pass over ``df``."""
    slot_stats = df.groupBy(
        _bucket_at_depth(F.col("address"), max_depth).alias("slot")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    is_oversized = F.sum("n_bytes") > max_shard_bytes
    return (
        slot_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(F.expr(f"shiftright(slot, {max_depth} - depth) as shard_id"), "depth")
        .agg(
            F.sum("n_rows").alias("shard_rows"),
            F.sum("n_bytes").alias("shard_bytes"),
            is_oversized.alias("is_oversized"),
            (is_oversized & (F.min("lowest") < F.max("highest"))).alias("splits"),
        )
    )
