"""Pack pieces into as few sequences as possible using hierarchical best-fit bin packing.

Each partition packs its own pieces with best-fit decreasing. Nearly full bins are finalized
locally, so most pieces are never shuffled. Underfull bins become the items of the next level, which
combines bins from many partitions and packs them the same way. This repeats until the remaining
bins fit in a single task.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.llm.batches import prepare_session
from ledgerlens.llm.scratch import materialize

# Limit on the bytes of row data that a task buffers for packing.
MAX_POOL_BYTES = 48 << 20

_PLACEMENT_COLUMNS = ["bin", "shift", "load"]


def pack_sequences(
    pieces: DataFrame, capacity: int, min_fill: float = 0.99, pool_items: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Every row, including duplicates, is placed exactly once. Existing ``sequence_id`` and
    ``offset`` columns are replaced and all others are preserved. Pieces of equal length are placed
    in input order.

    Args:
        pieces: Rows with a ``length`` of at most ``capacity``. A null length is treated as 0.
        min_fill: Fraction of the capacity at which a bin is finalized.
        pool_items: Maximum number of items that a task packs at once.
    """
    if capacity < 1 or pool_items < 2 or not 0 < min_fill <= 1:
        raise ValueError("capacity, pool_items or min_fill is out of range")
    items = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size"),
        F.struct("*").alias("piece"),
    )
    placements = _pack_level(items, capacity, pool_items)
    is_underfull = F.col("load") < math.ceil(capacity * min_fill)

    finalized = placements.filter(~is_underfull)
    underfull = placements.filter(is_underfull)
    moves = _merge_bins(underfull, is_underfull, capacity, pool_items)
    return (
        finalized.unionByName(
            underfull if moves is None else _apply_bin_moves(underfull, moves)
        )
        .withColumnsRenamed({"bin": "sequence_id", "shift": "offset"})
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed token pieces into one row per ``sequence_id``.

    Returns:
        Each sequence's ``length`` and ``ids``, plus the ordered ``doc_ids`` and ``offsets`` of its
        pieces for building attention masks.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing and return each item's bin id and offset.

    A bin's id is the index of its first item.
    """
    if len(sizes) and not 0 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Every length must be from 0 to the capacity of {capacity}")
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = {}
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_capacity = item, capacity
        if (best_fit_index := bisect_left(free_capacities, size)) < len(
            free_capacities
        ):
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del (
                    bins_by_free_capacity[free_capacity],
                    free_capacities[best_fit_index],
                )
        bin_ids[item], offsets[item] = bin_id, capacity - free_capacity
        if free_capacity - size not in bins_by_free_capacity:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity.setdefault(free_capacity - size, []).append(bin_id)
    return bin_ids, offsets


def _merge_bins(
    placements: DataFrame,
    is_underfull: Column,
    capacity: int,
    pool_items: int,
    level: int = 1,
) -> DataFrame | None:
    """Recursively pack the bins in ``placements`` as items and return their final placements.

    Only bins with enough free capacity for the smallest bin are considered. The smallest can then
    merge with any other, so the item count decreases at every level. Returns None if no two bins
    fit together.
    """
    bins = placements.filter("item = bin").selectExpr("bin as item", "load as size")
    size_counts = dict(bins.groupBy("size").count().collect())
    max_mergeable_size = capacity - min(size_counts, default=0)
    num_mergeable = sum(
        count for size, count in size_counts.items() if size <= max_mergeable_size
    )
    if num_mergeable < 2:
        return None
    num_pools = math.ceil(num_mergeable / pool_items)
    items = bins.filter(F.col("size") <= max_mergeable_size)
    items = items.repartition(
        num_pools, F.pmod(F.xxhash64("item", F.lit(level)), F.lit(num_pools))
    )
    moves = _pack_level(items, capacity, pool_items)
    if num_pools == 1:
        return moves
    parent_moves = _merge_bins(
        moves.filter(is_underfull), is_underfull, capacity, pool_items, level + 1
    )
    return moves if parent_moves is None else _apply_bin_moves(moves, parent_moves)


def _apply_bin_moves(placements: DataFrame, moves: DataFrame) -> DataFrame:
    """Reassign rows in merged bins to their parent bin and adjust their offsets."""
    parents = moves.selectExpr("item as bin", "bin as parent", "shift as parent_shift")
    reassigned = placements.join(parents, "bin", "left").withColumns(
        {
            "bin": F.coalesce("parent", "bin"),
            "shift": F.expr("shift + coalesce(parent_shift, 0)"),
        }
    )
    return reassigned.select(*placements.columns)


def _pack_level(items: DataFrame, capacity: int, pool_items: int) -> DataFrame:
    """Pack items within each partition and add the placement columns.

    ``bin`` is the id of the bin's first item, ``shift`` is the item's offset in the bin, and
    ``load`` is the bin's total size.
    """
    prepare_session(items.sparkSession)
    schema = StructType(
        [*items.schema, *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS)]
    )
    pack_partition = partial(_pack_partition, capacity=capacity, pool_items=pool_items)
    return materialize(items.mapInArrow(pack_partition, schema), "bins")


def _pack_partition(
    batches: Iterable[pa.RecordBatch], capacity: int, pool_items: int
) -> Iterator[pa.RecordBatch]:
    for pool in _iter_pools(batches, pool_items):
        sizes = pool["size"].to_numpy()
        bin_ids, offsets = best_fit_decreasing(sizes, capacity)
        loads = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
        for name, values in zip(
            _PLACEMENT_COLUMNS, (pool["item"].to_numpy()[bin_ids], offsets, loads)
        ):
            pool = pool.append_column(name, pa.array(values))
        yield from pool.to_batches(max_chunksize=1000)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_items: int
) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch[: pool_items - num_rows]
            batch = batch[pool_items - num_rows :]
            buffer = [*buffer, chunk]
            num_rows = num_rows + len(chunk)
            num_bytes = num_bytes + chunk.nbytes
            if num_rows == pool_items or num_bytes >= MAX_POOL_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
