"""Small array helpers shared by the kernels that run on executors."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate binary values. Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    parts = values.to_pylist()
    return b"".join(parts), lengths_to_offsets(
        np.fromiter(map(len, parts), np.int64, len(parts))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths)])


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - lengths_to_offsets(lengths)[segment_idx],
    )


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_segment_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the segments that begin where ``is_start`` is True."""
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    return bounds[:-1], bounds[1:]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def sliding_byte_view(data: bytes, dtype: str, padding: int = 0) -> np.ndarray:
    """Return a view of the overlapping values at each byte of ``data``, zero-padded at the end."""
    padded = data + bytes(padding + np.dtype(dtype).itemsize)
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit ``values`` into running hashes."""
    mixed = (hashes ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def build_struct_lists(
    parent_idx: np.ndarray, num_lists: int, **fields
) -> pa.ListArray:
    """Build ``num_lists`` lists of structs from flat ``fields`` sorted by parent list index."""
    offsets = np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), fields)
    )


def group_embeddings_by_dimension(
    embeddings: pa.ListArray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and float64 vectors for each distinct embedding dimension.

    Each vector is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    dimensions = embeddings.value_lengths().to_numpy()
    groups = []
    for dimension in np.unique(dimensions):
        row_idx = np.flatnonzero(dimensions == dimension)
        vectors = (
            embeddings.take(row_idx)
            .flatten()
            .to_numpy()
            .reshape(-1, dimension)
            .astype(np.float64)
        )
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        groups.append((row_idx, np.ldexp(vectors, -exponents)))
    return groups
