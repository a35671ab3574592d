"""Fuzzy keys for 64-bit fingerprints, based on the perfect binary Golay code.

Each 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords, and within
distance 4 of either one or six. Two words that differ in at most 2 bits share one of these nearby
codewords: the one that their midpoint decodes to.

A fingerprint is split into three segments, and keys are built from each segment and the next. With
at most 2 differing bits, one segment matches exactly and can be used in the key directly. With at
most 5, two segments differ by no more than 2 bits each, and both are keyed by nearby codewords.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
MAX_DISTANCE = 5

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_CHECK_BITS = 11

# The bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_EMPTY_SLOT = -1


def generate_fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, key) pairs such that fingerprints within ``max_distance`` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments] if max_distance <= 2 else codewords
    )
    rows, keys = [], []
    for segment_id, (prefix, suffix) in enumerate(
        zip(prefixes, codewords[1:] + codewords[:1])
    ):
        row, prefix_slot, suffix_slot = np.nonzero(
            (prefix != _EMPTY_SLOT)[:, :, None] & (suffix != _EMPTY_SLOT)[:, None, :]
        )
        rows.append(row)
        keys.append(
            (segment_id << WORD_BITS | prefix[row, prefix_slot]) << WORD_BITS
            | suffix[row, suffix_slot]
        )
    return np.concatenate(rows), np.concatenate(keys)


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within 4 bits of each word, padded to six with -1."""
    errors = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(
        errors == _EMPTY_SLOT, _EMPTY_SLOT, (words[:, None] ^ errors) >> _CHECK_BITS
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero exactly for codewords."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table of all error patterns of at most 4 bits, indexed by syndrome."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(flipped) for weight in range(5) for flipped in combinations(bits, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), _EMPTY_SLOT)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table
