"""Pairwise comparison within hash buckets, with tiling to handle skew."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import materialize
from ledgerlens.operators.joins import lookup_join


def find_skewed_buckets(entries: DataFrame, max_rows: int) -> DataFrame:
    """Return each ``bucket`` with more than ``max_rows`` entries, along with its ``n_entries``."""
    sizes_df = entries.groupBy("bucket").agg(F.count("*").alias("n_entries"))
    return materialize(
        sizes_df.filter(F.col("n_entries") > max_rows), "crowded-buckets"
    )


def plan_tiles(entries: DataFrame, slice_rows: int) -> DataFrame:
    """Plan how ``assign_tiles`` splits each ``bucket`` with more than ``slice_rows`` entries.

    Entries with the same non-null ``clique`` do not need to be compared. A bucket's largest clique
    is split into ``clique_slices`` dedicated slices, and the remaining entries into ``slices``.
    """
    clique_sizes_df = entries.groupBy("bucket", "clique").agg(F.count("*").alias("n"))
    clique_sizes_df = clique_sizes_df.withColumn(
        "members", F.expr("if(clique is null, 0, n)")
    )
    bucket_sizes_df = clique_sizes_df.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.max(F.struct("members", "clique")).alias("largest")
    )
    tile_plan = bucket_sizes_df.filter(F.col("n") > slice_rows).selectExpr(
        "bucket",
        "largest.clique as largest_clique",
        f"ceil(largest.members / {slice_rows}) as clique_slices",
        f"ceil((n - largest.members) / {slice_rows}) as slices",
    )
    return materialize(tile_plan, "tile-plan")


def assign_tiles(
    entries: DataFrame, tile_plan: DataFrame, member_column: str
) -> DataFrame:
    """Replace ``bucket`` with a bounded-size ``tile`` and the entry's ``side`` within that tile.

    A non-skewed bucket becomes one tile. A skewed bucket is sliced by the hash of
    ``member_column`` and gets a tile for each pair of slices, unless both belong to its largest
    clique. Except for pairs within that clique, any two entries of a bucket appear together in
    exactly one tile with sides that sum to zero.
    """
    slices = F.coalesce("slices", F.lit(1))
    clique_slices = F.coalesce("clique_slices", F.lit(0))
    in_clique = F.col("clique") == F.col("largest_clique")
    member_hash = F.xxhash64(member_column)
    clique_slice = slices + F.pmod(member_hash, clique_slices)
    num_tiles = F.when(in_clique, slices).otherwise(slices + clique_slices)
    sliced_df = lookup_join(
        entries, tile_plan, "bucket", salt_on=[member_column]
    ).select(
        *entries.columns,
        F.when(in_clique, clique_slice)
        .otherwise(F.pmod(member_hash, slices))
        .alias("own"),
        F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))).alias(
            "other"
        ),
    )
    return sliced_df.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "tile"
        ),
        F.signum(F.col("own") - F.col("other")).cast("byte").alias("side"),
        *(name for name in entries.columns if name != "bucket"),
    )


class UnionFind:
    """Disjoint sets over ``0..size - 1``, used to reduce any number of edges to one per node."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair. ``roots`` then maps each node to the smallest in its set."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
