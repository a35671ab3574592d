"""Tokenize documents into pieces that fit in a training sequence."""

import re
import string
import struct
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.batches import map_batches
from ledgerlens.llm.documents import utf8_bytes
from ledgerlens.llm.words import iter_word_chunks

# Token ids are stored as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

# The word cache typically uses about 100 MB per Python worker. Longer words rarely recur.
MAX_REMEMBERED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 48

_WHITESPACE_PROBE = b" One  two,\tthree\nfour\r\n5 6\x0bit's\x0c. "

# Non-combining Latin and Cyrillic letters, and trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x130), *range(0x400, 0x460)]))
)
_TRAILING_PUNCTUATION = ("", *".,;:!?")
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LETTERS}]+)([{''.join(_TRAILING_PUNCTUATION)}]?)"
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it if it exceeds ``max_tokens``.

    A null or empty text produces only the end id. Rows are processed independently, so duplicate
    rows and rows with a null id are tokenized like any other.

    Args:
        tokenizer_file: A ``tokenizers`` JSON file, read on the driver and broadcast to executors.

    Returns:
        ``doc_id``, a zero-based ``piece`` index, ``start`` (token offset in the document),
        ``length``, and the ``ids`` as bytes of ``ID_TYPE``.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )
    return map_batches(
        documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("data")),
        partial(_tokenize_batch, definition=definition, end_id=end_id, size=max_tokens),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingTokenizer(dict[bytes, bytes]):
    """A tokenizer with two fast paths, each enabled only if it gives the same ids on probe inputs.

    If tokenization never crosses whitespace, token ids are cached per word. If letters are
    preprocessed independently of each other, an uncached plain word is passed directly to the
    model, which is about twice as fast.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._stops = {
            punct: self._encode_whole(punct) for punct in _TRAILING_PUNCTUATION
        }

        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = [
            *added_tokens,
            *(
                word + punct
                for word in (_LETTERS, "Letters")
                for punct in _TRAILING_PUNCTUATION
            ),
        ]
        self._goes_by_letter = all(
            self._encode_word(p) == self._encode_whole(p) for p in probes
        )
        per_word_ids = self._encode_words(_WHITESPACE_PROBE.split())
        self._goes_by_word = per_word_ids == self._encode_whole(
            _WHITESPACE_PROBE.decode()
        )

    def encode(self, data: bytes) -> bytes:
        """Encode UTF-8 text as serialized token ids, without adding special tokens."""
        if not self._goes_by_word:
            return self._encode_whole(data.decode(errors="replace"))
        return b"".join(map(self._encode_words, iter_word_chunks(data)))

    def __missing__(self, word: bytes) -> bytes:
        encode = self._encode_word if self._goes_by_letter else self._encode_whole
        ids = encode(word.decode(errors="replace"))
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _encode_words(self, words: list[bytes]) -> bytes:
        # Frequent words tend to be cached early, so evict the newest entries first.
        if len(self) > MAX_REMEMBERED_WORDS:
            for _ in range(len(self) - MAX_REMEMBERED_WORDS * 3 // 4):
                self.popitem()
        return b"".join(map(self.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        if not (word_match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._encode_whole(word)
        tokens = self._tokenize(word_match[1].translate(self._spellings))
        return (
            _serialize_ids([token.id for token in tokens]) + self._stops[word_match[2]]
        )

    def _encode_whole(self, text: str) -> bytes:
        return _serialize_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to the text."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _serialize_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


# A cached tokenizer lives as long as its broadcast, which a reused Python worker keeps until it
# runs a task without that broadcast.
_tokenizer_cache: WeakKeyDictionary[Broadcast, CachingTokenizer] = WeakKeyDictionary()


def _tokenize_batch(
    documents: pa.RecordBatch, definition: Broadcast, end_id: int, size: int
) -> list:
    if definition not in _tokenizer_cache:
        _tokenizer_cache[definition] = CachingTokenizer(definition.value)
    end_token = _serialize_ids([end_id])
    bytes_per_id = ID_TYPE.itemsize
    pieces = []
    for doc_id, data in zip(
        documents["doc_id"].to_pylist(), documents["data"].to_pylist()
    ):
        ids = _tokenizer_cache[definition].encode(data) + end_token
        for piece_idx, start in enumerate(range(0, len(ids) // bytes_per_id, size)):
            piece_bytes = ids[start * bytes_per_id : (start + size) * bytes_per_id]
            pieces.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(piece_bytes) // bytes_per_id,
                    piece_bytes,
                )
            )
    return [list(column) for column in zip(*pieces)]
