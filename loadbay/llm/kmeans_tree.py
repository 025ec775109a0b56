"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, "Fast Approximate Nearest Neighbors", 2009).

The tree supports maximum inner product search. Vectors get an extra dimension that equalises their norms, and
queries are padded with a zero, so the largest inner product corresponds to the smallest Euclidean distance.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``children`` holds each node's range of child ids, which is empty for a leaf."""

    longest: float
    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        longest: float,
        branching: int,
        leaf_rows: int,
        seed: int,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Split the sample until no leaf has more than ``leaf_rows`` distinct rows. ``longest`` bounds all norms.

        The tree is built breadth-first and never grows beyond ``max_nodes``.
        """
        rng = np.random.default_rng(seed)
        points = np.unique(_lift_to_unit_sphere(sample, longest), axis=0)
        members = [np.arange(len(points))]
        centres = [points.mean(axis=0)]
        children = []
        for indices in members:
            first_child = len(members)
            n_children = min(
                branching, math.ceil(len(indices) / leaf_rows), max_nodes - len(members)
            )
            if n_children > 1:
                child_centres, labels = _k_means(points[indices], n_children, rng)
                if len(child_centres) > 1:
                    members.extend(
                        indices[labels == child] for child in range(len(child_centres))
                    )
                    centres.extend(child_centres)
            children.append(range(first_child, len(members)))
        return cls(longest, np.array(centres), children)

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy with the given leaves replaced by ``subtrees``. Existing nodes keep their ids and centres."""
        centres = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            children[leaf], *descendant_ranges = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children.extend(descendant_ranges)
            centres.append(subtree.centres[1:])
        return KMeansTree(self.longest, np.concatenate(centres), children)

    def leaves(self) -> list[int]:
        """Return all leaves in depth-first order, so that adjacent entries are spatially close."""
        leaf_ids, stack = [], [0]
        while stack:
            node = stack.pop()
            stack.extend(self.children[node])
            if not self.children[node]:
                leaf_ids.append(node)
        return leaf_ids

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        points = _lift_to_unit_sphere(vectors, self.longest)
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaf_ids[indices] = node
            if children := self.children[node]:
                labels = _nearest_centres(points[indices], self.centres[children])
                stack.extend(
                    (children[child], indices[labels == child])
                    for child in np.unique(labels)
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-bin-first order, using a priority queue to expand the branch nearest to the query."""
        point = np.append(query / np.linalg.norm(query), 0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - point
                ).sum(axis=1)
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _lift_to_unit_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    return np.column_stack(
        [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(min=0))]
    )


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return at most ``n_clusters`` centres and each point's cluster label."""
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        nonempty_clusters, labels = np.unique(
            _nearest_centres(points, centres), return_inverse=True
        )
        membership = (labels == np.arange(len(nonempty_clusters))[:, None]).astype(
            np.float64
        )
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres, labels
