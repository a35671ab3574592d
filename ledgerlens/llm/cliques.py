"""Tight vector clusters whose members can all be linked without pairwise comparison.

Two vectors within half the threshold angle of the same centre are within the threshold angle of
each other. A large group of near-duplicates therefore costs one cosine per member. The centres come
from a bounded sample and are only an optimization: uncovered vectors are compared as usual.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.arrays import group_embeddings_by_dimension

# A centre must cover this many sampled vectors, so the sample size bounds the number of centres.
MIN_SAMPLED_MEMBERS = 4

# Well above the rounding error of a cosine, so that no pair below the threshold is ever linked.
_EPSILON = 1e-9


class ClusterCentres:
    """The centres of the tight clusters in a sample. A cluster never spans multiple scopes."""

    def __init__(
        self, scopes: pa.Array, embeddings: pa.ListArray, min_cosine: float
    ) -> None:
        self._reach = math.sqrt((1 + min_cosine) / 2) + _EPSILON
        self._by_scope: dict[int, tuple[int, np.ndarray]] = {}
        self.count = 0
        for scope, _, unit_vectors in _iter_unit_vectors_by_scope(
            scopes, embeddings, np.unique(scopes)
        ):
            if centres := list(self._cover(unit_vectors, min_cosine)):
                self._by_scope[scope] = self.count, np.array(centres)
                self.count += len(centres)

    def cliques(self, scopes: pa.Array, embeddings: pa.ListArray) -> np.ma.MaskedArray:
        """Return the id of the first centre that covers each vector, masked if there is none."""
        clique_ids = np.full(len(scopes), -1, np.int32)
        selected_scopes = np.intersect1d(scopes, np.fromiter(self._by_scope, np.int64))
        for scope, row_idx, unit_vectors in _iter_unit_vectors_by_scope(
            scopes, embeddings, selected_scopes
        ):
            first_id, centres = self._by_scope[scope]
            is_covered = unit_vectors @ centres.T >= self._reach
            clique_ids[row_idx] = np.where(
                is_covered.any(axis=1), first_id + is_covered.argmax(axis=1), -1
            )
        return np.ma.masked_less(clique_ids, 0)

    def _cover(
        self, unit_vectors: np.ndarray, min_cosine: float
    ) -> Iterator[np.ndarray]:
        """Greedily pick centres from the mean of each vector's uncovered neighbours, densest first."""
        is_neighbour = unit_vectors @ unit_vectors.T >= min_cosine
        is_uncovered = np.ones(len(unit_vectors), bool)
        for seed in np.argsort(-is_neighbour.sum(axis=1), kind="stable"):
            neighbours = is_neighbour[seed] & is_uncovered
            if is_uncovered[seed] and neighbours.sum() >= MIN_SAMPLED_MEMBERS:
                centre = neighbours @ unit_vectors
                centre /= np.linalg.norm(centre)
                newly_covered = is_uncovered & (unit_vectors @ centre >= self._reach)
                if newly_covered.sum() >= MIN_SAMPLED_MEMBERS:
                    is_uncovered &= ~newly_covered
                    yield centre


def _iter_unit_vectors_by_scope(
    scopes: pa.Array, embeddings: pa.ListArray, selected_scopes: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each selected scope with its row indices and L2-normalized vectors."""
    for scope in selected_scopes.tolist():
        row_idx = np.flatnonzero(scopes.to_numpy() == scope)
        ((_, vectors),) = group_embeddings_by_dimension(embeddings.take(row_idx))
        yield scope, row_idx, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
