"""Locality-sensitive hashing with p-stable projections (Datar et al., 2004) and multi-probe search (Lv et al., 2007).

These tables find nearest neighbours by Euclidean distance. To support maximum inner product search, rows are
scaled into the unit ball and augmented with one component that gives them unit norm; for queries it is zero.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

MAX_HASHES = 32
SLOT_WIDTHS = (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)


@dataclass(frozen=True)
class LshTables:
    """LSH tables that each quantize ``hashes`` Gaussian projections into slots of size ``width``.

    A bucket is identified by one slot per projection, and a query probes ``probes`` buckets per table. With zero
    hashes, each table is a single bucket and the search is exhaustive.
    """

    dimensions: int
    largest_norm: float
    tables: int = 1
    probes: int = 1
    hashes: int = 0
    width: float = 1.0
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self.largest_norm
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._keys(self._project(scaled, extra_component))

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query and table, most likely to contain neighbours first.

        Perturbing to an adjacent slot costs the squared distance to its boundary, and the lowest-cost perturbation
        sets are probed. Costs are additive, so pruning after each projection does not change the result.
        """
        projections = self._project(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
        )
        keys = self._keys(projections)[:, :, None]
        costs = np.zeros(keys.shape)
        slot_offsets = projections % 1
        for hash_idx in range(self.hashes):
            offset = slot_offsets[:, :, hash_idx, None]
            stride = self._strides[:, hash_idx, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - stride, keys + stride], axis=2)
            best_idx = np.argsort(costs, axis=2, kind="stable")[:, :, : self.probes]
            costs = np.take_along_axis(costs, best_idx, 2)
            keys = np.take_along_axis(keys, best_idx, 2)
        return keys

    def exhaustive(self) -> LshTables:
        """Return a single-bucket configuration that compares every query with every row."""
        return LshTables(self.dimensions, self.largest_norm)

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> LshTables:
        """Grid-search for the width and number of hashes that reach ``recall`` on a sample with the fewest candidates.

        ``neighbours`` holds the ground-truth vectors, and ``query_idx`` maps each to its query. For the other
        queries they act as arbitrary rows, so they also estimate the size of the probed buckets.
        """
        best, min_candidates = self.exhaustive(), np.inf
        for width in SLOT_WIDTHS:
            for num_hashes in range(1, MAX_HASHES + 1):
                trial = replace(self, width=width, hashes=num_hashes)
                probe_keys = trial.probe_sequence(queries)
                bucket_keys = trial.buckets(neighbours)
                if (probe_keys[query_idx] == bucket_keys[:, :, None]).any(
                    axis=(1, 2)
                ).mean() < recall:
                    break
                sorted_keys = np.sort(bucket_keys, axis=None)
                num_candidates = (
                    np.searchsorted(sorted_keys, probe_keys, "right")
                    - np.searchsorted(sorted_keys, probe_keys)
                ).sum()
                if num_candidates < min_candidates:
                    best, min_candidates = trial, num_candidates
        return best

    @cached_property
    def _directions(self) -> np.ndarray:
        return (
            self._random(0)
            .standard_normal((self.hashes, self.tables, self.dimensions + 1))
            .T
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        return self._random(1).random((self.hashes, self.tables)).T

    @cached_property
    def _strides(self) -> np.ndarray:
        """Random multipliers for bucket keys: a key is ``sum(slot * stride)`` modulo 2^64, plus the table index."""
        return self._random(2).integers(-(2**63), 2**63, (self.hashes, self.tables)).T

    def _random(self, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, stream_id])

    def _project(self, vectors: np.ndarray, extra_component: np.ndarray) -> np.ndarray:
        return (
            np.tensordot(
                np.column_stack([vectors, extra_component]), self._directions, 1
            )
            / self.width
            + self._shifts
        )

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self._strides).sum(
            axis=2
        ) + np.arange(self.tables)
