"""BK-trees over 64-bit fingerprints, with construction and search vectorized by tree level.

Each edge is labelled with the Hamming distance from the parent to every node in the child's subtree. By the
triangle inequality, a query at distance ``d`` from a node only needs to follow edges within its radius of ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vitrine.llm.batches import enumerate_runs

VISITS_PER_STEP = 200_000

# Edges are encoded as parent * _EDGE_SPAN + distance. The span leaves room for a distance plus or minus any radius.
_EDGE_SPAN = 256


class BKForest(NamedTuple):
    """One BK-tree per bucket, with nodes numbered in level order across all trees.

    The roots come first, in the order of the sorted ``buckets``. The sorted ``edges`` point to the remaining nodes.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build the forest by inserting each fingerprint into its bucket's tree."""
        keys = buckets
        pending = fingerprints
        levels = []
        node_count = 0
        while True:
            # The first pending fingerprint for each key becomes a node, and the rest go into its subtree.
            node_keys, first, parents = np.unique(
                keys, return_index=True, return_inverse=True
            )
            levels.append((node_keys, pending[first]))
            keys = (node_count + parents) * _EDGE_SPAN + hamming_distance(
                pending, pending[first][parents]
            )
            keys = np.delete(keys, first)
            pending = np.delete(pending, first)
            node_count = node_count + len(node_keys)
            if not len(pending):
                break
        all_keys, nodes = map(np.concatenate, zip(*levels))
        root_count = len(levels[0][0])
        return cls(all_keys[:root_count], nodes, all_keys[root_count:])

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (fingerprint indices, node indices) for matches within ``radius`` in the same bucket."""
        probes = np.flatnonzero(np.isin(buckets, self.buckets))
        stack = [(probes, np.searchsorted(self.buckets, buckets[probes]))]
        while stack:
            probes, nodes = stack.pop()
            distances = hamming_distance(fingerprints[probes], self.fingerprints[nodes])
            is_match = distances <= radius
            yield probes[is_match], nodes[is_match]
            edge_keys = nodes * _EDGE_SPAN + distances
            first_edges = np.searchsorted(self.edges, edge_keys - radius)
            visit_ids, offsets = enumerate_runs(
                np.searchsorted(self.edges, edge_keys + radius, "right") - first_edges
            )
            probes = probes[visit_ids]
            nodes = len(self.buckets) + first_edges[visit_ids] + offsets
            for start in range(0, len(probes), VISITS_PER_STEP):
                stack.append(
                    (
                        probes[start : start + VISITS_PER_STEP],
                        nodes[start : start + VISITS_PER_STEP],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between signed 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64))
