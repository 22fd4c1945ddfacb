"""Random-projection trees: a routing tree that partitions vectors into regions, and a forest over one bounded shard."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import islice
from typing import Self

import numpy as np

from feedforge.llm.arrays import lengths_to_bounds, row_indices, positions_in_row
from feedforge.session import register_modules_by_value

register_modules_by_value(__name__)

# Cap the routing tree's depth so each region has at least this many sampled vectors, keeping the medians reliable.
_MIN_SAMPLE_PER_REGION = 8


def _equal_split_bounds(n_vectors: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n_vectors >> level


def _augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Add a dimension that gives all vectors unit norm, so distance ranks by inner product (Bachrach et al., 2014)."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled * scaled).sum(axis=1)
    return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / math.sqrt(
        sq_norms.max()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _build_trees(
    points: np.ndarray, n_trees: int, depth: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``directions`` and ``splits`` for ``ProjectionTrees``, and each tree's point indices in leaf order."""
    n_points, n_dimensions = points.shape
    # Weight the random directions by the covariance so that few splits pass through a cluster.
    covariance = (np.cov(points.T, bias=True) if depth else 0) + 1e-9 * np.eye(
        n_dimensions
    )
    directions = covariance @ np.random.default_rng(seed).normal(
        size=(n_trees, n_dimensions, depth)
    )
    # With orthogonal directions, the squared margins along a path sum to a lower bound on the squared distance.
    directions = np.linalg.qr(directions).Q if 0 < depth <= n_dimensions else directions
    directions = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).transpose(0, 2, 1)

    splits = np.zeros((n_trees, 1 << depth))
    members = np.tile(np.arange(n_points, dtype=np.int32), (n_trees, 1))
    for tree, level in np.ndindex(n_trees, depth):
        projections = (points @ directions[tree, level])[members[tree]]
        order = np.lexsort(
            (projections, row_indices(_equal_split_bounds(n_points, level)))
        )
        midpoints = _equal_split_bounds(n_points, level + 1)[1::2]
        splits[tree, 1 << level : 2 << level] = (
            projections[order[midpoints - 1]] + projections[order[midpoints]]
        ) / 2
        members[tree] = members[tree, order]
    return directions, splits, members


@dataclass(frozen=True)
class ProjectionTrees:
    """Balanced trees, each of which splits at the median along one random direction per level.

    Attributes:
        directions: Projection directions, indexed by tree and level.
        splits: Split thresholds, indexed by tree and node. The root is node 1, and the children of ``n``
            are ``2 n`` and ``2 n + 1``.
    """

    directions: np.ndarray
    splits: np.ndarray

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def _walks(self, points: np.ndarray) -> Iterator[Iterator[tuple[float, int, int]]]:
        """Return a best-first traversal per point, yielding ``(distance, tree, leaf)`` in order of distance.

        One priority queue holds the unexplored branches of all trees. A leaf's distance is the sum of the
        squared margins of the splits that separate it from the point.
        """
        splits = self.splits.tolist()
        n_leaves = self.splits.shape[1]

        def traverse(
            projections: list[list[float]],
        ) -> Iterator[tuple[float, int, int]]:
            queue = [(0.0, tree, 1) for tree in range(len(splits))]
            while queue:
                distance, tree, node = heappop(queue)
                for projection in projections[tree][node.bit_length() - 1 :]:
                    margin = projection - splits[tree][node]
                    node = 2 * node + (margin > 0)
                    heappush(queue, (distance + margin * margin, tree, node ^ 1))
                yield distance, tree, node - n_leaves

        return (traverse((self.directions @ point).tolist()) for point in points)


@dataclass(frozen=True)
class RoutingTree(ProjectionTrees):
    """A single tree that partitions L2-normalized vectors into regions, one per leaf."""

    @classmethod
    def grow(cls, sample: np.ndarray, n_regions: int, seed: int) -> RoutingTree:
        """Build a tree with at least ``n_regions`` regions, or as many as the distinct vectors in ``sample`` allow."""
        points = np.unique(_l2_normalize(sample), axis=0)
        depth = min(
            n_regions - 1, len(points) // (2 * _MIN_SAMPLE_PER_REGION)
        ).bit_length()
        return cls(*_build_trees(points, 1, depth, seed)[:2])

    @property
    def n_regions(self) -> int:
        return self.splits.shape[1]

    def region_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.ones(len(vectors), np.int64)
        for projections in self.directions[0] @ _l2_normalize(vectors).T:
            node = 2 * node + (projections > self.splits[0, node])
        return node - self.n_regions

    def regions_near(
        self, queries: np.ndarray
    ) -> Iterator[Iterator[tuple[float, int]]]:
        """Return an iterator of ``(distance, region)`` pairs for each query, nearest first."""
        return (
            ((distance, region) for distance, _, region in walk)
            for walk in self._walks(_l2_normalize(queries))
        )

    def route(
        self, queries: np.ndarray, radius: float, row_counts: np.ndarray, min_rows: int
    ) -> Iterator[list[int]]:
        """Yield each query's non-empty regions within ``radius``, adding more until they hold ``min_rows`` rows."""
        for nearest_regions in self.regions_near(queries):
            regions, total_rows = [], 0
            for distance, region in nearest_regions:
                if distance > radius and total_rows >= min_rows:
                    break
                if row_counts[region]:
                    regions.append(region)
                    total_rows += row_counts[region]
            yield regions


@dataclass(frozen=True)
class Forest(ProjectionTrees):
    """Projection trees over one shard's vectors, used for maximum inner product search.

    Attributes:
        members: Each tree's vector indices, in left-to-right leaf order.
        vectors: The distinct vectors, in double precision.
        ids: Row ids, grouped by vector and ascending within each group.
        id_bounds: Each vector's offsets into ``ids``.
    """

    members: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_trees: int,
        leaf_size: int,
        seed: int,
    ) -> Forest:
        """Build a forest over the given rows. The result does not depend on row order."""
        vectors, inverse, id_counts = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        trees = _build_trees(
            _augment_to_unit_sphere(vectors),
            n_trees,
            (len(vectors) // leaf_size).bit_length(),
            seed,
        )
        return cls(
            *trees,
            vectors,
            ids[np.lexsort((ids, inverse.ravel()))],
            lengths_to_bounds(id_counts),
        )

    def to_bytes(self) -> bytes:
        fp32 = self.vectors.astype(np.float32)
        return ProjectionTrees.to_bytes(
            replace(self, vectors=fp32) if np.array_equal(fp32, self.vectors) else self
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        forest = super().from_bytes(data)
        return replace(forest, vectors=forest.vectors.astype(np.float64))

    def _leaves_near(self, queries: np.ndarray) -> Iterator[Iterator[np.ndarray]]:
        leaf_bounds = _equal_split_bounds(
            len(self.vectors), self.directions.shape[1]
        ).tolist()
        for walk in self._walks(np.pad(_l2_normalize(queries), ((0, 0), (0, 1)))):
            yield (
                self.members[tree, leaf_bounds[leaf] : leaf_bounds[leaf + 1]]
                for _, tree, leaf in walk
            )

    def leaves_needed(
        self, queries: np.ndarray, query_indices: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Count the leaves that query ``query_indices[i]`` visits to find ``ids[i]``, which must be in this forest."""
        id_order = np.argsort(self.ids)
        targets = row_indices(self.id_bounds)[
            id_order[np.searchsorted(self.ids, ids, sorter=id_order)]
        ]
        leaf_counts = np.zeros(len(ids), np.int64)
        unique_query_indices = np.unique(query_indices)
        for query_idx, leaves in zip(
            unique_query_indices, self._leaves_near(queries[unique_query_indices])
        ):
            query_mask = query_indices == query_idx
            missing, found_at = set(targets[query_mask].tolist()), {}
            for n_leaves, leaf in enumerate(leaves, 1):
                found_at |= dict.fromkeys(missing.intersection(leaf.tolist()), n_leaves)
                missing.difference_update(found_at)
                if not missing:
                    break
            leaf_counts[query_mask] = [
                found_at[vector_idx] for vector_idx in targets[query_mask].tolist()
            ]
        return leaf_counts

    def candidates(
        self, queries: np.ndarray, n_leaves: int | None, min_candidates: int
    ) -> Iterator[np.ndarray]:
        """Yield the vector indices in each query's nearest ``n_leaves`` leaves, or all indices if it is None.

        More leaves are searched until ``min_candidates`` vectors are found or none remain.
        """
        for leaves in self._leaves_near(queries):
            seen = np.full(len(self.vectors), n_leaves is None)
            while np.count_nonzero(seen) < min(min_candidates, len(seen)):
                seen[np.concatenate(list(islice(leaves, n_leaves)))] = True
            yield np.flatnonzero(seen)

    def rerank(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the top ``k`` rows in ``candidates``, excluding ``query_id``."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        is_top = (
            scores >= np.partition(scores, max(len(scores) - k - 1, 0))[-k - 1 :].min()
        )
        starts = self.id_bounds[candidates[is_top]]
        scores = scores[is_top]
        bounds = lengths_to_bounds(
            np.minimum(self.id_bounds[candidates[is_top] + 1] - starts, k + 1)
        )
        ids = self.ids[starts[row_indices(bounds)] + positions_in_row(bounds)]
        scores = scores[row_indices(bounds)]
        ranked = np.lexsort((ids, -scores))
        ranked = ranked[ids[ranked] != query_id][:k]
        return ids[ranked], scores[ranked]
