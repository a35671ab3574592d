"""Many-to-one joins that handle skewed join keys."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import all_of
from ledgerlens.operators import sizing
from ledgerlens.operators.sieves import flag_candidates

# Keys beyond this rank each hold under 0.1% of the rows. They are joined unsalted, and
# adaptive query execution splits any partition that is still too large.
MAX_SALTED_KEYS = 1000

_SAMPLED_ROWS_PER_HOT_KEY = 50

# On-disk bytes. A task's partitions take many times this size in memory.
_FACT_BYTES_PER_TASK = 16 << 20
_TABLE_BYTES_PER_TASK = 2 << 20
_RETAINED_BYTES_PER_TASK = 32 << 20


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    salt_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one or a few rows per key.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise this uses a
    shuffle join and salts the hot keys of ``facts``.

    Args:
        on: Join key columns present on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        skewed_like: A DataFrame with the same keys as ``facts`` that is cheaper to sample.
        salt_on: Fact columns that vary within a key. Defaults to the other id columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if sizing.fits_broadcast(table):
        return facts.join(F.broadcast(table), keys, how)
    hot_hashes = find_hot_keys(facts if skewed_like is None else skewed_like, keys)
    return salted_join(facts, table, keys, how, hot_hashes, salt_on)


def lookup_join_all(
    facts: DataFrame,
    key: str,
    row_id: str,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join several tables whose join keys include ``key``, shuffling ``facts`` at most once.

    Tables too large to broadcast are co-partitioned with the facts by ``key`` and hash-joined
    without a sort. Facts with a hot key are partitioned by ``row_id`` instead. The matching
    lookup rows are too if they join on that id, and are otherwise replicated to every partition.

    Args:
        tables: Stored or staged tables, each paired with its additional join keys.
        skewed_like: A DataFrame with the same keys as ``facts`` that is cheaper to sample.
    """
    small_tables, large_tables = [], []
    for table, extra_keys in tables:
        (small_tables if sizing.fits_broadcast(table) else large_tables).append(
            (table, [key, *extra_keys])
        )
    if large_tables:
        num_partitions = max(
            sizing.partitions_for(facts, _FACT_BYTES_PER_TASK),
            *(
                sizing.partitions_for(table, _TABLE_BYTES_PER_TASK)
                for table, _ in large_tables
            ),
        )
        hot_hashes = find_hot_keys(facts if skewed_like is None else skewed_like, [key])
        is_hot = key_hash_in([key], hot_hashes) if hot_hashes else F.lit(False)
        by_key, by_row = (
            F.pmod(F.hash(name), num_partitions) for name in (key, row_id)
        )
        partition_id = F.when(is_hot, by_row).otherwise(by_key)
        replica_ids = F.when(
            is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
        ).otherwise(F.array(by_key))
        partition_col = f"_part_{uuid.uuid4().hex}"

        def repartition_by_id(df: DataFrame, target_id: Column) -> DataFrame:
            return df.withColumn(partition_col, target_id).repartitionById(
                num_partitions, partition_col
            )

        facts = repartition_by_id(facts, partition_id)
        for table, keys in large_tables:
            lookup = repartition_by_id(
                table, partition_id if row_id in keys else F.explode(replica_ids)
            )
            facts = facts.join(
                lookup.hint("shuffle_hash"), [partition_col, *keys], "left"
            )
        facts = facts.drop(partition_col)
    for table, keys in small_tables:
        facts = facts.join(F.broadcast(table), keys, "left")
    return facts


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample ``df`` and return the hashes of its hot keys, which may include null."""
    if sizing.too_small_for_skew(df):
        return []
    threshold = sizing.hot_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(F.xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    hot_keys = (
        sample.groupBy("key_hash")
        .count()
        .filter(F.col("count") >= threshold * fraction)
    )
    return [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_SALTED_KEYS)
    ]


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hashes``."""
    key_list = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({key_list}) in ({', '.join(f'{value}L' for value in hashes)})"
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
    salt_on: Sequence[str] = (),
) -> DataFrame:
    """Join with hot keys salted across all partitions and their lookup rows replicated.

    The salt does not affect the result. It is a hash rather than a random number, so a task
    retried after executor loss sends each row to the same partition. To allow column pruning, it
    hashes only ``salt_on``, defaulting to the non-key ``_id`` and ``_seq`` columns. If there are
    none, the whole row is hashed.
    """
    if not hot_hashes:
        return facts.join(table, list(keys), how)
    num_partitions = sizing.shuffle_partitions(facts.sparkSession)
    num_salts = F.when(key_hash_in(keys, hot_hashes), num_partitions * 4).otherwise(1)
    other_ids = [
        c for c in facts.columns if c.endswith(("_id", "_seq")) and c not in keys
    ]
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted = facts.withColumn(
        salt_col, F.pmod(F.hash(*(salt_on or other_ids or ["*"])), num_salts)
    )
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


@contextmanager
def repeated_join(
    facts: DataFrame, keys: Sequence[str], sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` to a table with one row per key.

    The facts are salted and shuffled once, then cached until the context exits, so each join
    shuffles only its lookup table and needs no sort. Lost partitions are recomputed from files.

    Args:
        facts: A stored or staged DataFrame.
        sized_like: A stored or staged DataFrame about the size of the largest lookup table.
    """
    spark = facts.sparkSession
    # Fewer partitions make map-side aggregation after the join more effective.
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, sizing.shuffle_partitions(spark)),
        sizing.min_partitions_for(facts, _RETAINED_BYTES_PER_TASK),
        sizing.min_partitions_for(sized_like, _TABLE_BYTES_PER_TASK),
    )
    hot_hashes = find_hot_keys(facts, keys)
    num_salts = (
        F.when(key_hash_in(keys, hot_hashes), num_partitions * 4).otherwise(1)
        if hot_hashes
        else F.lit(1)
    )
    on = [*keys, "_salt"] if hot_hashes else list(keys)
    cached = (
        facts.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
        .repartition(num_partitions, *on)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return cached.join(replicated.hint("shuffle_hash"), on).drop("_salt")

    try:
        # Materialize the cache first, or the planner will not use its partitioning.
        cached.count()
        yield join
    finally:
        cached.unpersist()


def flag_orphans(
    child: DataFrame,
    parent: DataFrame,
    parent_key: str,
    flags: Mapping[str, str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Flag rows whose foreign key is null or missing from ``parent``, without dropping them.

    Args:
        flags: Maps each new flag column to the foreign key column of ``child`` that it checks.
    """
    skewed_like = child if skewed_like is None else skewed_like
    parent_ids = parent.select(parent_key).distinct()
    for flag, column in flags.items():
        lookup = parent_ids.select(
            F.col(parent_key).alias(column), F.lit(True).alias(flag)
        )
        joined = lookup_join(child, lookup, column, skewed_like=skewed_like)
        child = joined.select(*child.columns, F.isnull(flag).alias(flag))
    return child


def find_missing_ids(referenced: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct ids in single-column ``referenced`` that are missing from ``known``.

    Both must use the same column name. An anti-join is avoided because Spark would push it below
    the deduplication and shuffle every row.
    """
    combined = union_all([referenced, known.withColumn("_known", F.lit(True))])
    ids = combined.groupBy(*referenced.columns).agg(F.max("_known").alias("_known"))
    return ids.filter("_known is null").drop("_known")


def flag_ids_broadcast(
    df: DataFrame, ids: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Add ``flags``, true where their column is null or in a small set of distinct ``ids``."""
    for flag, column in flags.items():
        lookup = F.broadcast(ids.toDF(column).withColumn(flag, F.lit(True)))
        is_flagged = F.isnull(column) | F.isnotnull(flag)
        df = df.join(lookup, column, "left").select(*df.columns, is_flagged.alias(flag))
    return df


def flag_ids_shuffled(
    df: DataFrame, ids: DataFrame, flags: Mapping[str, str], skewed_like: DataFrame
) -> DataFrame:
    """Add the same flags as ``flag_ids_broadcast`` for staged ``ids`` too large to broadcast.

    Only candidate matches are shuffled.
    """
    marked = df
    for flag, column in flags.items():
        marked = flag_candidates(marked, ids.toDF(column), flag)
    is_unmatched = all_of(~F.col(flag) for flag in flags)
    unmatched = marked.filter(is_unmatched).withColumns(
        {flag: F.isnull(flags[flag]) for flag in flags}
    )
    candidates = marked.filter(~is_unmatched).drop(*flags)
    for flag, column in flags.items():
        lookup = ids.toDF(column).withColumn(flag, F.lit(True))
        candidates = lookup_join(candidates, lookup, column, skewed_like=skewed_like)
        candidates = candidates.withColumn(flag, F.isnull(column) | F.isnotnull(flag))
    return unmatched.unionByName(candidates)


def join_group_metrics(
    df: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``metrics``, which has one row per group, using null-safe key equality.

    If ``keys`` is empty, ``metrics`` must be a single row, whose columns are added to every row.
    """
    if not keys:
        global_metrics = metrics.select(F.struct(*metrics.columns)).scalar()
        return df.withColumn("_figures", global_metrics).select(
            *df.columns, "_figures.*"
        )
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    joined = df.join(metrics.withColumnsRenamed(aliases), join_condition, "left")
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
