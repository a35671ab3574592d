"""License scanning: an exact set-similarity join of text blocks with license templates.

A block matches a template if it contains enough of the template's distinct words, regardless of
order or additional words. Words are ranked by corpus frequency, rarest first, and the join uses
the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). None of these filters causes false negatives.
"""

import math
import re
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import license_templates
from ledgerlens.llm.arrays import changes, build_struct_lists, find_segment_bounds
from ledgerlens.llm.batches import map_batches
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.scratch import materialize
from ledgerlens.llm.words import WordBatch, split_words
from ledgerlens.operators.joins import lookup_join

# A block ends after a line that ends a sentence, or before a line without words. This keeps a
# line-wrapped notice in one block, even when its lines start with comment markers.
BLOCK_END_PATTERN = re.compile(
    rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\x80-\xff\n]*+\n))"
)

_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<word long, label string>>, "
    "blocks array<struct<first_word long, ranks array<long>, places array<int>, words array<int>>>"
)
_INDEX_SCHEMA = (
    "rank long, template_place int, label string, template array<long>, needed int, size int, "
    "wording array<long>"
)
_BEST_MATCHES_SCHEMA = (
    "row long, first_word long, matches array<struct<label string, containment double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = license_templates.TEMPLATES,
    phrases: Mapping[str, str] = license_templates.PHRASES,
    min_containment: float = 0.9,
) -> DataFrame:
    """Find text blocks that match a license template, and explicit mentions of a license.

    When a block matches several templates, a match is dropped only if a better one covers the same
    words and has any additional words within the notice itself. Null and empty texts have no words
    and no labels. Long texts are scanned in full. Each row is processed independently, regardless
    of its id.

    Args:
        templates: License notices, keyed by label.
        phrases: Word sequences that name a license, mapped to its label.
        min_containment: Minimum fraction of a template's distinct words that a block must contain.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, phrase ``mentions`` (``word``,
        ``label``), template ``matches`` (``first_word``, ``label``, ``containment``) and the
        ``labels`` from both. Arrays are sorted, and word positions are zero-based.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must lie in (0, 1]")
    texts = documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("data"))
    license_texts = [
        *phrases,
        *(notice for notices in templates.values() for notice in notices),
    ]
    vocabulary = _sort_words_by_frequency(
        texts, sorted(set(split_words(" ".join(license_texts))))
    )
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary)}
    prefix_index = _build_prefix_index(templates, rank_by_word, min_containment)

    scan = partial(
        _scan_batch,
        vocabulary=vocabulary,
        phrases=[
            ([rank_by_word[w] for w in split_words(text)], label)
            for text, label in phrases.items()
        ],
        prefix_ranks=[entry[0] for entry in prefix_index],
    )
    scanned_df = map_batches(texts, scan, _SCAN_SCHEMA)
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id()), "blocks"
    )
    prefixes_df = documents.sparkSession.createDataFrame(
        prefix_index, _INDEX_SCHEMA
    ).coalesce(1)
    matches_df = _match_templates(
        scanned_df, materialize(prefixes_df, "template-prefixes")
    )
    results_df = scanned_df.join(matches_df, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "array_sort(coalesce(matches, array())) as matches",
    )
    labels = F.array_sort(F.array_union("mentions.label", "matches.label"))
    return results_df.withColumn("labels", labels)


def _sort_words_by_frequency(texts: DataFrame, vocabulary: list[bytes]) -> list[bytes]:
    """Sort the vocabulary by corpus frequency, rarest first."""
    count_words = partial(_count_words_batch, vocabulary=vocabulary)
    counts_df = map_batches(texts.select("data"), count_words, "word int, n long")
    frequencies = {
        vocabulary[word_index]: n
        for word_index, n in counts_df.groupBy("word").sum("n").collect()
    }
    return sorted(vocabulary, key=lambda word: frequencies.get(word, 0))


def _build_prefix_index(
    templates: Mapping[str, Sequence[str]],
    rank_by_word: Mapping[bytes, int],
    min_containment: float,
) -> list[tuple]:
    """Index each template by its rarest words, at least one of which must appear in any match."""
    entries = []
    for label, notices in templates.items():
        for notice in notices:
            template_words = [rank_by_word[word] for word in split_words(notice)]
            ranks = sorted(set(template_words))
            min_overlap = math.ceil(len(ranks) * min_containment - 1e-9)
            for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
                entries.append(
                    (
                        rank,
                        position,
                        label,
                        ranks,
                        min_overlap,
                        len(ranks),
                        template_words,
                    )
                )
    return entries


def _match_templates(scanned_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    blocks_df = scanned_df.select("row", F.inline("blocks"))
    word_sets_df = blocks_df.drop("places", "words")
    tokens_df = word_sets_df.select(
        "*", F.posexplode("ranks").alias("block_place", "rank")
    )
    verified_df = (
        lookup_join(
            tokens_df, prefixes_df, "rank", "inner", salt_on=["row", "first_word"]
        )
        .filter("size(ranks) >= needed")
        .filter("least(size(ranks) - block_place, size - template_place) >= needed")
        .withColumn("shared", F.array_intersect("template", "ranks"))
        .filter("size(shared) >= needed and array_min(shared) = rank")
        .selectExpr("*", "size(shared) / size as containment")
    )
    matched_blocks_df = (
        verified_df.groupBy("row", "first_word")
        .agg(
            F.expr(
                "collect_list(struct(label, containment, shared, wording)) as matches"
            )
        )
        .join(blocks_df.drop("ranks"), ["row", "first_word"])
    )
    return (
        map_batches(matched_blocks_df, _select_best_matches_batch, _BEST_MATCHES_SCHEMA)
        .select("row", "first_word", F.inline("matches"))
        .groupBy("row")
        .agg(F.expr("collect_set(struct(first_word, label, containment)) as matches"))
    )


def _select_best_matches_batch(blocks: pa.RecordBatch) -> list:
    best_matches = []
    for block in blocks.to_pylist():
        matches, word_by_position = block["matches"], dict(
            zip(block["places"], block["words"])
        )
        selected = (
            match
            for match in matches
            if not _is_superseded(match, matches, word_by_position)
        )
        best_matches.append(
            [(match["label"], match["containment"]) for match in selected]
        )
    return [blocks["row"], blocks["first_word"], best_matches]


def _is_superseded(
    match: dict, matches: list[dict], word_by_position: dict[int, int]
) -> bool:
    """Check whether every span of ``match`` belongs to a better match, e.g. GPL within LGPL."""
    shared_words = set(match["shared"])
    score = (len(match["shared"]), match["containment"])
    better_matches = [
        other
        for other in matches
        if shared_words.issubset(other["shared"])
        and (len(other["shared"]), other["containment"]) > score
    ]
    return bool(better_matches) and all(
        any(
            _matches_at_span(other, first, last, word_by_position)
            for other in better_matches
        )
        for first, last in _find_notice_spans(shared_words, word_by_position)
    )


def _find_notice_spans(
    shared_words: set[int], word_by_position: dict[int, int]
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of the shortest spans that contain all ``shared_words``."""
    last_seen, spans = {}, []
    for position, word in word_by_position.items():
        if word in shared_words:
            last_seen[word] = position
            if len(last_seen) == len(shared_words):
                spans.append((min(last_seen.values()), position))
    min_width = min(last - first for first, last in spans)
    return [(first, last) for first, last in spans if last - first == min_width]


def _matches_at_span(
    match: dict, first: int, last: int, word_by_position: dict[int, int]
) -> bool:
    """Check whether a span, extended by adjacent words in template order, covers the match."""
    template_words = match["wording"]
    for word in reversed(
        template_words[: template_words.index(word_by_position[first])]
    ):
        first -= word_by_position.get(first - 1) == word
    for word in template_words[template_words.index(word_by_position[last]) + 1 :]:
        last += word_by_position.get(last + 1) == word
    return set(map(word_by_position.get, range(first, last + 1))).issuperset(
        match["shared"]
    )


def _count_words_batch(texts: pa.RecordBatch, vocabulary: list[bytes]) -> tuple:
    indices = WordBatch(texts["data"]).indices_in(vocabulary)
    return np.unique(indices[indices >= 0], return_counts=True)


def _scan_batch(
    texts: pa.RecordBatch,
    vocabulary: list[bytes],
    phrases: list[tuple[list[int], str]],
    prefix_ranks: list[int],
) -> list:
    words = WordBatch(texts["data"])
    ranks = words.indices_in(vocabulary)
    return [
        texts["doc_id"],
        np.diff(words.bounds),
        _find_license_mentions(words, ranks, phrases),
        _extract_candidate_blocks(words, ranks, prefix_ranks),
    ]


def _find_license_mentions(
    words: WordBatch, ranks: np.ndarray, phrases: list[tuple[list[int], str]]
) -> pa.Array:
    mentions = []
    for phrase, label in phrases:
        if phrase:
            positions = words.within_texts(
                np.flatnonzero(ranks == phrase[0]), len(phrase)
            )
            for offset, rank in enumerate(phrase):
                positions = positions[ranks[positions + offset] == rank]
            mentions += [(position, label) for position in positions.tolist()]
    mentions.sort()
    positions = np.array([position for position, _ in mentions], np.int64)
    labels = pa.array([label for _, label in mentions], pa.string())
    text_indices = words.text_of(positions)
    return build_struct_lists(
        text_indices,
        len(words.bounds) - 1,
        word=positions - words.bounds[text_indices],
        label=labels,
    )


def _extract_candidate_blocks(
    words: WordBatch, ranks: np.ndarray, prefix_ranks: list[int]
) -> pa.Array:
    """Extract the vocabulary words of each block that contains a word from the prefix index.

    In the result, ``ranks`` is sorted and deduplicated, ``words`` is in document order, and
    ``places`` holds each word's offset within the block.
    """
    breaks = np.searchsorted(
        words.starts, [end.start() for end in BLOCK_END_PATTERN.finditer(words.data)]
    )
    block_starts = np.union1d(words.bounds, breaks)
    vocab_positions = np.flatnonzero(ranks >= 0)
    block_ids = block_starts[
        np.searchsorted(block_starts, vocab_positions, side="right") - 1
    ]
    is_candidate = np.isin(
        block_ids, block_ids[np.isin(ranks[vocab_positions], prefix_ranks)]
    )
    vocab_positions = vocab_positions[is_candidate]
    block_ids = block_ids[is_candidate]
    bounds = np.append(np.flatnonzero(changes(block_ids)), len(block_ids)).astype(
        np.int32
    )
    word_offsets = (vocab_positions - block_ids).astype(np.int32)
    block_ids, block_ranks = np.divmod(
        np.unique(block_ids << 32 | ranks[vocab_positions]), 1 << 32
    )

    starts, _ = find_segment_bounds(changes(block_ids))
    text_indices = words.text_of(block_ids[starts])
    return build_struct_lists(
        text_indices,
        len(words.bounds) - 1,
        first_word=block_ids[starts] - words.bounds[text_indices],
        ranks=pa.ListArray.from_arrays(
            np.append(starts, len(block_ids)).astype(np.int32), block_ranks
        ),
        places=pa.ListArray.from_arrays(bounds, word_offsets),
        words=pa.ListArray.from_arrays(bounds, ranks[vocab_positions]),
    )
