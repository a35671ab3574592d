"""Split UTF-8 text into words with minimal Python object allocation."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_byte_view,
    lengths_to_offsets,
    mix_hashes,
)

CHUNK_BYTES = 1 << 20

_WHITESPACE_PATTERN = re.compile(rb"\s")
_SPACE = ord(" ")
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_FOLD_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(0x100)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace, yielding the words of about ``CHUNK_BYTES`` of text at a time."""
    start = 0
    while start < len(data):
        separator = _WHITESPACE_PATTERN.search(data, start + CHUNK_BYTES)
        end = separator.start() if separator else len(data)
        yield data[start:end].split()
        start = end


def split_words(text: str) -> list[bytes]:
    """Split a short text into words using the same rules as ``WordBatch``."""
    return text.encode().translate(_FOLD_TABLE).split()


class WordBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Attributes:
        data: The original texts concatenated, each followed by a space.
        starts, ends: Byte offsets of each word in ``data``.
        bounds: Text ``i`` has the word indices from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        raw_texts = texts.to_pylist()
        self.data = b" ".join([*raw_texts, b""])
        self._folded = self.data.translate(_FOLD_TABLE)
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
        )

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def within_texts(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Return the ``start_indices`` whose ``size``-word shingle fits within a single text."""
        return start_indices[
            start_indices + size <= self.bounds[self.text_of(start_indices) + 1]
        ]

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the words in each half-open index range, joined by single spaces."""
        ranges = zip(
            self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
        )
        return [b" ".join(self._folded[start:end].split()) for start, end in ranges]

    def indices_in(self, vocabulary: list[bytes]) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 if it is not found."""
        buffers = [
            lengths_to_offsets(self.ends - self.starts),
            self._folded.translate(None, b" "),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )
        return (
            pc.index_in(words, pa.array(vocabulary, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )

    def shingle_hashes(self, max_size: int) -> dict[int, np.ndarray]:
        """Hash the shingle starting at each word, for every shingle size up to ``max_size``.

        Only a word's length and its first and last eight bytes are hashed, so callers must verify
        matches to rule out collisions.
        """
        lengths = self.ends - self.starts
        uint64_view = sliding_byte_view(self._folded, "<u8")
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        word_hashes = mix_hashes(lengths.view(np.uint64) * GOLDEN_RATIO_64, prefixes)
        long_words = np.flatnonzero(lengths > 8)
        word_hashes[long_words] = mix_hashes(
            word_hashes[long_words], uint64_view[self.ends[long_words] - 8]
        )
        hashes = {1: word_hashes}
        for size in range(2, max_size + 1):
            hashes[size] = mix_hashes(
                hashes[size - 1][:-1] * GOLDEN_RATIO_64, word_hashes[size - 1 :]
            )
        return hashes
