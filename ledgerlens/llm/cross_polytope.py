"""Cross-polytope locality-sensitive hashing (LSH) for angular distance.

See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). A vector is rotated
pseudo-randomly, by three rounds of sign flips and Hadamard transforms, and hashed to the nearest
signed axis. A table's bucket id combines several such hashes. Multi-probing uses the next nearest
axes to find the other buckets most likely to contain a similar vector.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_MIN_DIMENSIONS = 64
_TRIAL_PAIRS = 4000
_TRIAL_DIMENSIONS = 1 << 19


@dataclass(frozen=True)
class HashFamily:
    """LSH index parameters: the number of tables, hashes per bucket id, and buckets to probe."""

    tables: int
    polytopes: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary bucket in ``table``, followed by its best probe buckets.

        Only exactly rounded arithmetic is used, so the result is identical across machines.
        """
        codes = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for polytope in range(self.polytopes):
            rotated = rotate(vectors, (self.seed, table, polytope))
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, : self.probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            gaps = np.abs(projections[:, :1]) - np.abs(projections)
            codes = _outer_sum(
                codes * 2 * rotated.shape[1], 2 * axes + (projections < 0)
            )
            costs = _outer_sum(costs, gaps)
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(values, best_idx, axis=1)
                for values in (codes, costs)
            )
        return codes


def plan_family(
    num_rows: int,
    dimensions: int,
    min_cosine: float,
    recall: float,
    probes: int,
    bucket_rows: int,
) -> HashFamily:
    """Choose index parameters that keep buckets small and achieve ``recall`` at ``min_cosine``.

    More rows require more hashes per bucket id, which lowers per-table recall. The number of tables
    compensates, based on a single table's estimated recall for random pairs exactly at the threshold.
    """
    num_vertices = 2 * padded_dimensions(dimensions)
    polytopes = max(
        1, math.ceil(math.log(max(num_rows, 1) / bucket_rows, num_vertices))
    )
    family = HashFamily(tables=1, polytopes=polytopes, probes=probes)
    table_recall = _estimate_recall(family, padded_dimensions(dimensions), min_cosine)
    return replace(
        family,
        tables=max(1, math.ceil(math.log(1 - recall) / math.log(1 - table_recall))),
    )


def padded_dimensions(dimensions: int) -> int:
    """Return the power-of-two length to which vectors are zero-padded."""
    return max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())


def rotate(vectors: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Rotate each row in O(d log d), preserving angles and scaling all norms by the same factor."""
    size = padded_dimensions(vectors.shape[1])
    columns = np.zeros((size, len(vectors)))
    columns[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size, 1)):
        columns *= signs
        for level in range(size.bit_length() - 1):
            pairs = columns.reshape(1 << level, 2, size >> level + 1, len(vectors))
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
    return np.ascontiguousarray(columns.T)


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[:, None, :]).reshape(
        -1, left.shape[1] * right.shape[1]
    )


def _estimate_recall(family: HashFamily, dimensions: int, cosine: float) -> float:
    rng = np.random.default_rng(family.seed)
    batch_size = min(_TRIAL_PAIRS, max(1, _TRIAL_DIMENSIONS // dimensions))
    num_collisions = num_trials = 0
    while num_trials < _TRIAL_PAIRS:
        vectors, orthogonal = rng.normal(size=(2, batch_size, dimensions))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        orthogonal -= vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        queries = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        num_collisions += (
            family.buckets(vectors, 0)[:, :1] == family.buckets(queries, 0)
        ).sum()
        num_trials += batch_size
    return (num_collisions + 1) / (num_trials + 2)
