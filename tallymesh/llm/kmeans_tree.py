"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np

_SPLIT_STEPS, _JOINT_STEPS = 8, 5
_MAX_DEPTH = 32


@dataclass(frozen=True)
class KMeansTree:
    """A tree of nested clusters. Node 0 is the root, and leaves are numbered from left to right.

    Node ``i`` has centroid ``centres[i]`` and children ``range(*children[i])``, and the centroids
    of its leaves lie within ``radii[i]`` of its own. Leaf ``j`` is node ``leaves[j]`` and contains
    ``sizes[j]`` of the training vectors.
    """

    centres: np.ndarray
    children: np.ndarray
    radii: np.ndarray
    leaves: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Recursively split the distinct vectors into clusters of at most ``leaf_size``.

        A final k-means pass over all leaves repairs clusters that an earlier split divided.
        """
        rng = np.random.default_rng(0)
        distinct = np.unique(vectors, axis=0)
        centres = [distinct.mean(axis=0)]
        children = {}
        subtree_leaves = {}

        def build_subtree(node: int, members: np.ndarray, depth: int) -> list[int]:
            k, clusters = min(branching, math.ceil(len(members) / leaf_size)), []
            if k > 1 and depth < _MAX_DEPTH:
                labels, _ = _run_lloyd(
                    members, rng.choice(members, k, replace=False), _SPLIT_STEPS
                )
                clusters = [members[labels == cluster] for cluster in np.unique(labels)]
            subtree_leaves[node] = [node]
            if len(clusters) > 1:
                children[node] = len(centres), len(centres) + len(clusters)
                centres.extend(cluster.mean(axis=0) for cluster in clusters)
                splits = zip(range(*children[node]), clusters)
                subtree_leaves[node] = [
                    leaf
                    for child, cluster in splits
                    for leaf in build_subtree(child, cluster, depth + 1)
                ]
            return subtree_leaves[node]

        leaves = np.array(build_subtree(0, distinct, 0))
        nodes = range(len(centres))
        refined = np.array(centres)
        _, refined[leaves] = _run_lloyd(distinct, refined[leaves], _JOINT_STEPS)
        child_ranges = np.array([children.get(node, (0, 0)) for node in nodes])
        radii = [
            np.linalg.norm(refined[subtree_leaves[node]] - refined[node], axis=1).max()
            for node in nodes
        ]
        tree = cls(refined, child_ranges, np.array(radii), leaves, np.ones(len(leaves)))
        return replace(
            tree, sizes=np.bincount(tree.assign(vectors), minlength=len(leaves))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "KMeansTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to its nearest non-empty leaf, which a search for it visits first."""
        non_empty = np.flatnonzero(self.sizes)
        return non_empty[
            self._distances(vectors, self.leaves[non_empty]).argmin(axis=1)
        ]

    def best_bins(self, queries: np.ndarray) -> Iterator[Iterator[tuple[int, float]]]:
        """Return a lazy iterator of ``(leaf, distance)`` over the non-empty leaves for each query.

        Each branch is prioritized by a lower bound on the distance to its leaf centroids. Leaves
        are therefore yielded nearest first, and results from several trees can merge by distance.
        """
        priorities = self._distances(queries, slice(None)) - self.radii
        return (self._traverse(row.tolist()) for row in priorities)

    def _traverse(self, priorities: list[float]) -> Iterator[tuple[int, float]]:
        child_ranges, leaf_by_node = self._links
        queue = [(priorities[0], 0)]
        while queue:
            priority, node = heapq.heappop(queue)
            if node in leaf_by_node:
                yield leaf_by_node[node], priority
            for child in child_ranges[node]:
                heapq.heappush(queue, (priorities[child], child))

    @cached_property
    def _links(self) -> tuple[list[range], dict[int, int]]:
        non_empty = np.flatnonzero(self.sizes)
        leaf_by_node = dict(zip(self.leaves[non_empty].tolist(), non_empty.tolist()))
        return [range(*bounds) for bounds in self.children.tolist()], leaf_by_node

    def _distances(self, vectors: np.ndarray, nodes: np.ndarray | slice) -> np.ndarray:
        origin = self.centres[0]
        return np.sqrt(
            squared_distances(vectors - origin, self.centres[nodes] - origin).clip(0)
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared row distances with one matrix product, exact up to rounding."""
    distances = -2 * left @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def _run_lloyd(
    vectors: np.ndarray, centres: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``steps`` iterations of Lloyd's algorithm and return the labels and updated centroids."""
    origin = vectors.mean(axis=0)
    vectors = vectors - origin
    centres = centres - origin
    for _ in range(steps):
        labels = (np.square(centres).sum(axis=1) / 2 - vectors @ centres.T).argmin(
            axis=1
        )
        non_empty = np.flatnonzero(np.bincount(labels))
        membership = non_empty[:, None] == labels
        centres[non_empty] = (
            membership @ vectors / membership.sum(axis=1, keepdims=True)
        )
    return labels, centres + origin
