"""Batched BK-trees over 64-bit fingerprints.

A forest is stored as two flat arrays: `nodes` concatenates the trees, each root first, and
`parents` holds each node's parent index within its tree. A child's key is its Hamming distance to
its parent.
"""

import numpy as np

from shoptrail.llm.kernels.words import concat_ranges, run_starts

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_trees(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the trees level by level and return each node's parent index within its tree.

    Equivalent to inserting the nodes in order. Nodes must be distinct within each tree.
    """
    roots = np.repeat(run_starts(sizes), sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        edges = parents[pending] * _NUM_DISTANCES + hamming_distance(
            nodes[pending], nodes[parents[pending]]
        )
        _, first_idx, inverse = np.unique(edges, return_index=True, return_inverse=True)
        children = pending[first_idx][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents - roots


class BKForest:
    """A collection of BK-trees indexed for radius search."""

    def __init__(self, nodes: np.ndarray, parents: np.ndarray, sizes: np.ndarray):
        self._nodes = nodes
        self._roots = run_starts(sizes)
        parents = parents + np.repeat(self._roots, sizes)
        edges = parents * _NUM_DISTANCES + hamming_distance(nodes, nodes[parents])
        self._children = np.argsort(edges)
        self._edges = edges[self._children]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> np.ndarray:
        """Return (query, node) pairs within `radius` in each query's tree, excluding exact matches.

        By the triangle inequality, only children whose key is within `radius` of the query's
        distance to their parent can lead to a match.
        """
        matches = [np.zeros((0, 2), np.int64)]
        frontier = self._roots[tree_ids]
        while len(frontier):
            distance = hamming_distance(queries, self._nodes[frontier])
            is_match = (distance > 0) & (distance <= radius)
            matches.append(
                np.column_stack([queries[is_match], self._nodes[frontier[is_match]]])
            )
            lower = frontier * _NUM_DISTANCES + np.maximum(distance - radius, 1)
            upper = frontier * _NUM_DISTANCES + np.minimum(
                distance + radius + 1, _NUM_DISTANCES
            )
            starts = np.searchsorted(self._edges, lower)
            n_children = np.searchsorted(self._edges, upper) - starts
            frontier = self._children[concat_ranges(starts, n_children)]
            queries = np.repeat(queries, n_children)
        return np.concatenate(matches)


def compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` to a forest linking each value to the minimum of its connected component."""
    values, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(values))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([values, values[parents]])[parents != np.arange(len(values))]
