"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, each with its offset in the window. A
document span that contains all but ``k`` of them must contain at least one of any ``k + 1``. So
only a window's rarest shingles, its prefix, need to be joined; exact matching needs just one.

1. The first pass counts the corpus frequency of each benchmark shingle to rank them by rarity.
2. The second pass emits the document shingles that may be in a prefix, with their context words.
3. These are joined with the prefixes. Length and position filters prune windows that would not fit
   in the document, and containment is verified against the actual words.

Only a fixed-size Bloom filter is broadcast, so the benchmark can be of any size, and the document
texts are never shuffled.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import enumerate_segments, build_struct_lists
from ledgerlens.llm.batches import map_batches
from ledgerlens.llm.bloom import BloomFilter
from ledgerlens.llm.documents import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    build_identity_columns,
    utf8_bytes,
    without,
)
from ledgerlens.llm.scratch import materialize
from ledgerlens.llm.words import WordBatch
from ledgerlens.operators.joins import lookup_join

_PROBES_SCHEMA = "probes array<struct<token long, position long, context_start long, context string>>"

_COVERED_WORDS_SQL = """aggregate(
    hits,
    named_struct('words', 0L, 'reach', 0L),
    (seen, hit) -> named_struct(
        'words', seen.words + greatest(hit.end - greatest(hit.start, seen.reach), 0),
        'reach', greatest(hit.end, seen.reach)),
    seen -> seen.words)"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find where windows of the ``benchmark`` items (``item_id``, ``text``) occur in documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Text is tokenized by ``words.WordBatch``, so case and punctuation are ignored.

    Null and empty texts on either side have no words and match nothing. Long texts are not
    truncated. Each document row is evaluated independently, regardless of its id. Duplicate items
    count once; an item with a null id produces hits but is omitted from ``item_ids``.

    Args:
        min_containment: The fraction of a window's shingles that must match at their offsets. 1
            finds exact copies; lower values also find copies with some words replaced.

    Returns:
        One row per input row, with its identity columns, ``n_words``, ``hits`` (sorted word
        ranges), ``n_hit`` (the number of words they cover) and ``item_ids`` (sorted strings).
    """
    if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
        raise ValueError(
            "Shingles must fit into windows, and containment must lie in (0, 1]"
        )
    windows_df = map_batches(
        benchmark.select(F.col("item_id").cast("string"), utf8_bytes().alias("data")),
        partial(
            _extract_windows_batch,
            window_words=window_words,
            shingle_words=shingle_words,
        ),
        "item_id string, window string, size int, tokens array<long>",
    )
    windows_df = materialize(windows_df, "benchmark-windows")
    sizes = (
        windows_df.select(F.least("size", F.lit(shingle_words))).distinct().collect()
    )
    context_radii = {
        size: window_words - size if size == shingle_words else 0 for (size,) in sizes
    }

    texts_df = documents.select(*build_identity_columns(), utf8_bytes().alias("data"))
    prefixes_df = _build_prefix_index(
        windows_df, texts_df, list(context_radii), min_containment
    )
    build_probes = partial(
        _build_probes_batch,
        known=BloomFilter(prefixes_df, "token"),
        reaches=context_radii,
    )
    scanned_df = map_batches(
        texts_df, build_probes, f"{IDENTITY_SCHEMA}, n_words long, {_PROBES_SCHEMA}"
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id()), "probes"
    )
    matches_df = materialize(
        _verify_matches(scanned_df, prefixes_df, shingle_words), "matches"
    )

    hits_df = matches_df.select("row", F.struct("start", "end").alias("hit"))
    matched_items_df = lookup_join(
        matches_df.select("row", "window").distinct(),
        windows_df.select("window", "item_id"),
        "window",
        "inner",
        skewed_like=matches_df,
        salt_on=["row"],
    )
    aggregated_df = (
        hits_df.unionByName(matched_items_df.drop("window"), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.collect_set("hit").alias("hits"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    sorted_arrays = [
        F.array_sort(F.coalesce(name, F.array())).alias(name)
        for name in ("hits", "item_ids")
    ]
    result_df = scanned_df.join(aggregated_df, "row", "left").select(
        *IDENTITY_COLUMNS, "n_words", *sorted_arrays
    )
    return result_df.withColumn("n_hit", F.expr(_COVERED_WORDS_SQL))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a hit, leaving the rest unchanged."""
    contaminated_df = find_contamination(documents, benchmark, **options).filter(
        "n_hit > 0"
    )
    return without(
        documents,
        materialize(contaminated_df.select(*IDENTITY_COLUMNS), "contaminated"),
    )


def _build_prefix_index(
    windows_df: DataFrame,
    texts: DataFrame,
    sizes: Sequence[int],
    min_containment: float,
) -> DataFrame:
    """Return the rarest shingles of each distinct window. Any match must contain at least one."""
    shingles_df = windows_df.dropDuplicates(["window"]).select(
        "window",
        "size",
        F.floor(F.size("tokens") * (1 - min_containment) + 1e-9).alias("may_miss"),
        F.posexplode("tokens").alias("offset", "token"),
    )
    bloom_filter = BloomFilter(
        windows_df.select(F.explode("tokens").alias("token")), "token"
    )
    counts_df = map_batches(
        texts.select("data"),
        partial(_count_shingles_batch, known=bloom_filter, sizes=sizes),
        "token long, n long",
    )
    counts_df = materialize(
        counts_df.groupBy("token").agg(F.sum("n").alias("n")), "shingle-counts"
    )
    rarity_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("n"), "token", "offset"
    )
    ranked_df = lookup_join(
        shingles_df, counts_df, "token", salt_on=["window"]
    ).withColumn("rarer", F.row_number().over(rarity_window) - 1)
    prefixes_df = ranked_df.filter("rarer <= may_miss and n is not null").drop(
        "rarer", "n"
    )
    return materialize(prefixes_df, "prefixes", counts_df)


def _verify_matches(
    scanned_df: DataFrame, prefixes_df: DataFrame, shingle_words: int
) -> DataFrame:
    probes_df = scanned_df.select("row", "n_words", F.inline("probes"))
    candidates_df = (
        lookup_join(
            probes_df, prefixes_df, "token", "inner", salt_on=["row", "position"]
        )
        .selectExpr(
            "*", "position - offset as start", "position - offset + size as end"
        )
        .filter("size <= n_words and start >= context_start and end <= n_words")
        .selectExpr(
            "*",
            "slice(split(context, ' '), int(greatest(start - context_start, 0)) + 1, size) as seen",
            "split(window, ' ') as wanted",
            f"least(size, {shingle_words}) as width",
        )
    )
    is_mismatch_sql = "at -> slice(seen, at, width) != slice(wanted, at, width)"
    mismatch_count_sql = (
        f"size(filter(sequence(1, size - width + 1), {is_mismatch_sql}))"
    )
    verified_df = candidates_df.filter(
        f"if(may_miss = 0, seen = wanted, {mismatch_count_sql} <= may_miss)"
    )
    return verified_df.select("row", "window", "start", "end")


def _extract_windows_batch(
    items: pa.RecordBatch, window_words: int, shingle_words: int
) -> list:
    words = WordBatch(items["data"])
    lengths = np.diff(words.bounds)
    item_idx, offsets = enumerate_segments(
        np.maximum(lengths - window_words + 1, lengths > 0)
    )
    starts = words.bounds[item_idx] + offsets
    sizes = np.minimum(lengths[item_idx], window_words)
    hashes = words.shingle_hashes(shingle_words)
    tokens = [
        hashes[width][start : start + size - width + 1].view(np.int64)
        for start, size, width in zip(starts, sizes, np.minimum(sizes, shingle_words))
    ]
    return [
        items["item_id"].take(item_idx),
        _decode_word_ranges(words, starts, starts + sizes),
        sizes,
        tokens,
    ]


def _count_shingles_batch(
    texts: pa.RecordBatch, known: BloomFilter, sizes: Sequence[int]
) -> tuple:
    _, _, tokens = _find_candidate_shingles(WordBatch(texts["data"]), known, sizes)
    return np.unique(tokens, return_counts=True)


def _build_probes_batch(
    texts: pa.RecordBatch, known: BloomFilter, reaches: dict[int, int]
) -> list:
    """Emit each candidate shingle with enough context to cover any window that contains it.

    ``reaches`` maps each shingle size to the number of context words on either side.
    """
    words = WordBatch(texts["data"])
    positions, sizes, tokens = _find_candidate_shingles(words, known, list(reaches))
    radii = np.array([reaches[size] for size in sizes.tolist()], np.int64)
    text_idx = words.text_of(positions)
    context_starts = np.maximum(positions - radii, words.bounds[text_idx])
    context_ends = np.minimum(positions + sizes + radii, words.bounds[text_idx + 1])
    probes = build_struct_lists(
        text_idx,
        len(texts),
        token=tokens,
        position=positions - words.bounds[text_idx],
        context_start=context_starts - words.bounds[text_idx],
        context=_decode_word_ranges(words, context_starts, context_ends),
    )
    return [*texts.select(IDENTITY_COLUMNS).columns, np.diff(words.bounds), probes]


def _find_candidate_shingles(
    words: WordBatch, known: BloomFilter, sizes: Sequence[int]
) -> np.ndarray:
    """Return the position, size and hash of each shingle passing the Bloom filter, in text order."""
    hashes = words.shingle_hashes(max(sizes, default=1))
    candidates = [np.empty((3, 0), np.int64)]
    for size in sizes:
        positions = words.within_texts(known.passing(hashes[size]), size)
        candidates.append(
            [
                positions,
                np.full(len(positions), size),
                hashes[size][positions].view(np.int64),
            ]
        )
    shingles = np.hstack(candidates)
    return shingles[:, np.argsort(shingles[0], kind="stable")]


def _decode_word_ranges(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Decode word ranges as Latin-1, one character per byte, so invalid UTF-8 is still comparable."""
    phrases = words.phrases(starts, ends)
    return pa.array([phrase.decode("latin-1") for phrase in phrases], pa.string())
