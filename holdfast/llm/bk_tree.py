"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A node's children are keyed by their Hamming distance to it. For a query at distance ``d`` from a
node, the triangle inequality limits the search to edges from ``d - radius`` to ``d + radius``.
Trees are stored as flat arrays, and are built and searched one level at a time.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import expand_ranges

_N_DISTANCES = 65


class Forest(NamedTuple):
    """One BK-tree per bucket. ``buckets`` is sorted, and ``roots[i]`` is the root for ``buckets[i]``.

    Nodes are indices into ``fingerprints``. ``edges`` is sorted and encoded as ``parent * 65 + distance``,
    with ``edges[i]`` pointing to node ``children[i]``.
    """

    buckets: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build the forest by inserting each fingerprint into its bucket's tree."""
        unique_buckets, roots, tree_indices = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        pending = np.setdiff1d(np.arange(len(buckets)), roots)
        parents = roots[tree_indices[pending]]
        edge_to = np.full(len(buckets), -1)
        while len(pending):
            candidate_edges = parents * _N_DISTANCES + _hamming_distances(
                fingerprints[pending], fingerprints[parents]
            )
            edges, first_indices, edge_indices = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edge_to[pending[first_indices]] = edges
            parents = pending[first_indices][edge_indices]
            pending, parents = pending[pending != parents], parents[pending != parents]
        children = np.argsort(edge_to)[len(roots) :]
        return cls(unique_buckets, roots, fingerprints, edge_to[children], children)

    def search(
        self, buckets: np.ndarray, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, fingerprint) pairs within ``radius``, searching each query's bucket, which must exist."""
        nodes = self.roots[np.searchsorted(self.buckets, buckets)]
        matches = [np.empty((2, 0), np.int64)]
        while len(nodes):
            distances = _hamming_distances(queries, self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append(
                np.stack([queries[is_match], self.fingerprints[nodes[is_match]]])
            )
            min_edges = nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
            max_edges = nodes * _N_DISTANCES + np.minimum(
                distances + radius, _N_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edges)
            query_indices, edge_indices = expand_ranges(
                starts, np.searchsorted(self.edges, max_edges, "right") - starts
            )
            queries = queries[query_indices]
            nodes = self.children[edge_indices]
        return tuple(np.concatenate(matches, axis=1))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
