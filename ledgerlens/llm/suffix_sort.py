"""Blockwise suffix sorting with a difference cover.

This follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of
the suffixes is ranked first. It is chosen so that any two positions reach sampled positions after
the same shift of less than ``PERIOD`` bytes. The other suffixes are then sorted one bucket at a
time by their first ``PERIOD`` bytes. Ties are broken with a single lookup of sample ranks,
regardless of the common prefix length. Only the sample and one bucket need to fit in memory.
"""

from collections.abc import Iterator

import numpy as np

from ledgerlens.llm.arrays import sliding_byte_view, changes, find_segment_bounds

PERIOD = 32
# A minimal set of residues whose differences cover every residue modulo the period.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 16

_WORD_BYTES = 8
_IN_COVER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COVER_SHIFTS = (_IN_COVER[:, None, :] & _IN_COVER[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


def iter_sorted_buckets(
    data: bytes,
    positions: np.ndarray,
    depth: int,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> Iterator[np.ndarray]:
    """Yield the suffix array of ``positions`` in consecutive buckets.

    Suffixes are sorted lexicographically on their first ``depth`` bytes, zero-padded past the end
    of ``data``. Suffixes with the same eight-byte prefix are in the same bucket.
    """
    words = sliding_byte_view(data, ">u8", padding=3 * PERIOD)
    ranks = _rank_sampled_suffixes(words, len(data), depth)
    prefixes = words[positions].astype(np.uint64)
    splitters = np.unique(np.sort(prefixes)[bucket_suffixes::bucket_suffixes])
    buckets = np.searchsorted(splitters, prefixes, side="right")
    for bucket in range(len(splitters) + 1):
        suffixes, is_group_start = _sort_by_prefix(words, positions[buckets == bucket])
        _resolve_ties(suffixes, is_group_start, ranks)
        if len(suffixes):
            yield suffixes


def _rank_sampled_suffixes(words: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, in steps that stay within the sample."""
    sample = np.add.outer(
        np.arange(0, length + PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    suffixes, is_group_start = _sort_by_prefix(words, sample)
    indices = _sample_index(suffixes)
    # The extra element is a sentinel for positions past the end and has the lowest rank.
    ranks = np.zeros(len(sample) + 1, np.int32)
    periods = 1
    while True:
        ranks[indices] = np.cumsum(is_group_start)
        if periods * PERIOD >= depth or is_group_start.all():
            return ranks
        _split_ties(
            indices,
            is_group_start,
            ranks[np.minimum(indices + periods * len(DIFFERENCE_COVER), len(sample))],
        )
        periods *= 2


def _sample_index(positions: np.ndarray) -> np.ndarray:
    """Return the index of each sampled position within the sample."""
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )


def _sort_by_prefix(
    words: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``PERIOD`` bytes and flag the start of each group of ties."""
    keys = words[positions].astype(np.uint64)
    order = np.argsort(keys)
    suffixes = positions[order]
    is_group_start = changes(keys[order])
    for offset in range(_WORD_BYTES, PERIOD, _WORD_BYTES):
        _split_ties(
            suffixes, is_group_start, words[suffixes + offset].astype(np.uint64)
        )
    return suffixes, is_group_start


def _split_ties(
    items: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort and split, in place, the groups of ties whose members differ in ``keys``."""
    group_ids = np.cumsum(is_group_start)
    needs_split = np.zeros(len(items) + 1, bool)
    needs_split[group_ids[changes(keys) & ~is_group_start]] = True
    split_indices = np.flatnonzero(needs_split[group_ids])
    order = split_indices[np.lexsort((keys[split_indices], group_ids[split_indices]))]
    items[split_indices] = items[order]
    is_group_start[split_indices] |= changes(keys[order])


def _resolve_ties(
    suffixes: np.ndarray, is_group_start: np.ndarray, ranks: np.ndarray
) -> None:
    """Quicksort all groups of ties at once, in place.

    The sample ranks to compare depend on both suffixes, so a key-based sort cannot be used.
    """
    rng = np.random.default_rng(0)
    indices = np.arange(len(suffixes))
    is_unresolved = np.ones(len(suffixes), bool)
    while True:
        is_unresolved &= ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[is_unresolved]
        is_group_start = is_group_start[is_unresolved]
        if not len(indices):
            return
        tied = suffixes[indices]
        group_ids = np.cumsum(is_group_start) - 1
        pivots = tied[rng.integers(*find_segment_bounds(is_group_start))][group_ids]
        shift = _COVER_SHIFTS[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
        comparison = np.sign(
            ranks[_sample_index(tied + shift)] - ranks[_sample_index(pivots + shift)]
        )
        partition_ids = 3 * group_ids + comparison
        order = np.argsort(partition_ids, kind="stable")
        suffixes[indices] = tied[order]
        is_group_start = changes(partition_ids[order])
        is_unresolved = comparison[order] != 0
