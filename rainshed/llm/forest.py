"""A forest of balanced random-projection trees (Dasgupta and Freund, 2008), fitted to a sample of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

# Number of sample vectors used as queries to estimate how many leaves a search must probe.
TRIAL_QUERIES = 200


@dataclass(frozen=True)
class Forest:
    """The splitting hyperplanes of all trees. Node 1 is a root; node n has children 2n (below) and 2n + 1 (above)."""

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> Forest:
        """Split each node at the median projection onto the line between two of its vectors, chosen at random."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((n_trees, 1 << depth, sample.shape[1]))
        offsets = np.zeros((n_trees, 1 << depth))
        for tree in range(n_trees):
            rows_by_node = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                rows = rows_by_node.pop(node)
                direction = np.subtract(*sample[rng.choice(rows, 2, replace=False)])
                normals[tree, node] = direction / (np.linalg.norm(direction) or 1)
                projections = sample[rows] @ normals[tree, node]
                offsets[tree, node] = np.median(projections)
                rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.array_split(
                    rows[np.argsort(projections)], 2
                )
        return cls(normals, offsets)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are unique across the forest."""
        n_trees, n_leaves = self.offsets.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.vecdot(vectors, self.normals[tree, nodes])
                    > self.offsets[tree, nodes]
                )
            leaves[:, tree] = (tree - 1) * n_leaves + nodes
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances from the query to the hyperplanes that separate the two.
        """
        n_trees, n_leaves = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def leaves_needed(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Estimate how many leaves to probe to reach ``recall`` for the ``k`` nearest neighbours within the sample."""
        leaves = self.leaves_of(sample)
        squared_norms = np.vecdot(sample, sample)
        probe_counts = [1]
        for row, query in enumerate(sample[:TRIAL_QUERIES]):
            nearest = np.argsort(squared_norms - 2 * (sample @ query))[: k + 1]
            missing = [
                set(leaves[neighbour].tolist())
                for neighbour in nearest
                if neighbour != row
            ]
            for n_probes, leaf in enumerate(self.nearest_leaves(query), 1):
                probe_counts += (n_probes for leaf_ids in missing if leaf in leaf_ids)
                if not (
                    missing := [
                        leaf_ids for leaf_ids in missing if leaf not in leaf_ids
                    ]
                ):
                    break
        return max(
            int(np.quantile(probe_counts, recall, method="higher")), len(self.offsets)
        )
