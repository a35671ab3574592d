"""A fixed-size Bloom filter over 64-bit hashes, built with Spark and probed with NumPy."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^20 64-bit words (8 MiB), suitable for up to about ten million hashes.
INDEX_BITS = 20

# Each of these six-bit fields of a hash selects one bit to set, all within the same word.
_BIT_FIELD_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """A membership filter with no false negatives. More hashes only raise the false positive rate."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        bit_exprs = [
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _BIT_FIELD_SHIFTS
        ]
        nonzero_words = (
            rows.groupBy(F.shiftrightunsigned(column, 64 - INDEX_BITS).alias("index"))
            .agg(F.bit_or(F.expr(" | ".join(bit_exprs))).alias("bits"))
            .toArrow()
        )
        words = np.zeros(1 << INDEX_BITS, np.int64)
        words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be in the filter."""
        words = self._words.value.take((hashes >> 64 - INDEX_BITS).view(np.int64))
        indices = np.flatnonzero(words != 0)
        for shift in _BIT_FIELD_SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
