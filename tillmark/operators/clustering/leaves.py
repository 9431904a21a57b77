"""Index a block's points with k-d tree bounding boxes to prune most distance computations (Kanungo et al., 2002).

A box entirely inside one center's Voronoi cell contributes its precomputed sums to that center. Only the remaining
boxes are expanded: branches into leaves, and leaves into points. The results are exact: up to rounding, they match
running `kernels` on every point.
"""

import math
from typing import NamedTuple

import numpy as np

from tillmark.functions.hashing import mix64
from tillmark.operators.clustering import kernels

POINTS_PER_LEAF = 32
LEAVES_PER_BRANCH = 16

# Bounds must hold by this margin, which is well above floating-point rounding error.
_SAFETY_FACTOR = 1 - 1e-9

# The highest sampling priority falls below this fraction of the total weight about once in nine million samples.
_UNLIKELY = 1 / 16
_LEAVES_PER_CHUNK = 400


def leaf_order(points: np.ndarray) -> np.ndarray:
    """Return indices that group points into compact, full leaves and branches by bisecting along the widest feature."""
    node_size = POINTS_PER_LEAF * (
        LEAVES_PER_BRANCH
        if points.shape[1] > POINTS_PER_LEAF * LEAVES_PER_BRANCH
        else 1
    )
    split_index = math.ceil(points.shape[1] / node_size) // 2 * node_size
    if not split_index:
        return np.arange(points.shape[1])
    order = np.argpartition(points[np.ptp(points, axis=1).argmax()], split_index)
    return np.concatenate(
        [
            half[leaf_order(points.take(half, axis=1))]
            for half in (order[:split_index], order[split_index:])
        ]
    )


def summarize_leaves(points: np.ndarray) -> np.ndarray:
    """Compute each leaf's midpoint, half-width, mean and scatter for `Boxes`. Points must be in `leaf_order`."""
    leaves = points.reshape(len(points), -1, POINTS_PER_LEAF)
    low, high = leaves.min(axis=2), leaves.max(axis=2)
    # Use offsets from the lower corner so identical points keep their exact coordinates.
    midpoint = low + (high - low) / 2
    mean = low + (leaves - low[..., None]).mean(axis=2)
    scatter = np.square(leaves - mean[..., None]).sum(axis=2)
    return np.array(
        [midpoint, np.maximum(high - midpoint, midpoint - low), mean, scatter]
    )


class Boxes(NamedTuple):
    """Bounding boxes, each with a point count (`size`) and a per-feature `middle`, `half` width, `mean` and `scatter`."""

    size: np.ndarray
    middle: np.ndarray
    half: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    def take(self, indices: np.ndarray) -> "Boxes":
        return Boxes(*(values.take(indices, axis=-1) for values in self))

    def merged(self, group_size: int) -> "Boxes":
        """Merge every `group_size` consecutive boxes into a parent bounding box."""
        starts = np.arange(0, len(self.size), group_size)
        parents = np.arange(len(self.size)) // group_size
        size = np.add.reduceat(self.size, starts)
        origin = self.mean[:, starts]
        mean = (
            origin
            + np.add.reduceat(
                self.size * (self.mean - origin[:, parents]), starts, axis=1
            )
            / size
        )
        scatter = np.add.reduceat(
            self.scatter + self.size * np.square(self.mean - mean[:, parents]),
            starts,
            axis=1,
        )
        low = np.minimum.reduceat(self.middle - self.half, starts, axis=1)
        midpoint = (
            low
            + (np.maximum.reduceat(self.middle + self.half, starts, axis=1) - low) / 2
        )
        half_width = np.maximum.reduceat(
            np.abs(self.middle - midpoint[:, parents]) + self.half, starts, axis=1
        )
        return Boxes(size, midpoint, half_width, mean, scatter)

    def assigned(self, centers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return, per box, the label of the center nearest its midpoint, whether that center is nearest for the entire
        box, the inertia about that center, and an upper bound on any single point's squared distance to it.
        """
        distances = kernels.squared_distances(self.middle, centers)
        labels = distances.argmin(axis=0)
        margin = _SAFETY_FACTOR * distances - distances.min(axis=0)
        nearest_centers = centers.T.take(labels, axis=1)
        for coords, half_width in zip(centers.T, self.half):
            margin -= (2 * np.abs(coords[:, None] - coords)).take(
                labels, axis=1
            ) * half_width
        inertias = (
            self.scatter + self.size * np.square(self.mean - nearest_centers)
        ).sum(axis=0)
        upper_bounds = (
            np.square(np.abs(self.middle - nearest_centers) + self.half).sum(axis=0)
            / _SAFETY_FACTOR
        )
        return (
            labels,
            (margin > 0).sum(axis=0) == len(centers) - 1,
            inertias,
            upper_bounds,
        )


class Leaves:
    """Points in `leaf_order`, with bounding boxes for their leaves (from `summarize_leaves`) and branches."""

    def __init__(self, points: np.ndarray, *leaf_stats: np.ndarray) -> None:
        self.points = points
        self._leaves = Boxes(
            np.full(points.shape[1] // POINTS_PER_LEAF, float(POINTS_PER_LEAF)),
            *leaf_stats
        )
        self._branches = self._leaves.merged(LEAVES_PER_BRANCH)

    def _per_leaf(self, branch_values: np.ndarray) -> np.ndarray:
        return branch_values.repeat(LEAVES_PER_BRANCH)[: len(self._leaves.size)]

    def _opened(self, leaf_ids: np.ndarray) -> np.ndarray:
        num_features = len(self.points)
        return (
            self.points.reshape(num_features, -1, POINTS_PER_LEAF)
            .take(leaf_ids, axis=1)
            .reshape(num_features, -1)
        )

    def cluster_sums(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute `kernels.cluster_sums` with pruning, treating `centers` as a batch of one model."""

        def aggregate_boxes(boxes: Boxes) -> tuple[np.ndarray, np.ndarray]:
            labels, prunable, inertias, upper_bounds = boxes.assigned(centers)
            # Also expand any box that could contain the farthest point.
            prunable &= upper_bounds < (inertias / boxes.size).max(
                where=prunable, initial=0
            )
            bins = np.where(prunable, labels, len(centers))
            k = len(centers)
            box_sums = (boxes.size, *(boxes.size * boxes.mean), inertias)
            return (
                np.column_stack(
                    [np.bincount(bins, values, k)[:k] for values in box_sums]
                ),
                ~prunable,
            )

        branch_sums, branches_to_expand = aggregate_boxes(self._branches)
        leaf_ids = np.flatnonzero(self._per_leaf(branches_to_expand))
        leaf_sums, leaves_to_expand = aggregate_boxes(self._leaves.take(leaf_ids))
        point_sums, farthest = kernels.cluster_sums(
            self._opened(leaf_ids[leaves_to_expand]), centers[None]
        )
        return point_sums + leaf_sums + branch_sums, farthest

    def try_seeds(
        self,
        hashes: np.ndarray,
        centers: np.ndarray,
        proposals: np.ndarray | None,
        salts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `kernels.try_seeds`, pruning leaves whose upper bound on sampling priority is too low to be selected."""
        if proposals is None:
            total_weights = np.array([float(len(hashes))])
            weight_bounds = np.ones((1, 1))
        else:
            total_weights, weight_bounds = map(
                np.array,
                zip(
                    *(
                        self._odds(np.vstack([centers, proposal]))
                        for proposal in proposals
                    )
                ),
            )
        leaf_hashes = hashes.reshape(-1, POINTS_PER_LEAF)
        min_priority = _UNLIKELY * total_weights[:, None]
        chunks = (
            leaf_hashes[i : i + _LEAVES_PER_CHUNK].T.copy()
            for i in range(0, len(leaf_hashes), _LEAVES_PER_CHUNK)
        )
        max_hashes = np.hstack(
            [[mix64(chunk + salt).max(axis=0) for salt in salts] for chunk in chunks]
        ).max(axis=0)
        eligible_leaves = np.flatnonzero(
            (
                weight_bounds / kernels.hashes_to_exponentials(max_hashes)
                >= min_priority
            ).any(axis=0)
        )
        if len(eligible_leaves):
            _, samples = kernels.try_seeds(
                self._opened(eligible_leaves),
                leaf_hashes[eligible_leaves].ravel(),
                centers,
                proposals,
                salts,
            )
            if (samples[..., 0] >= min_priority).all():
                return total_weights, samples
        return kernels.try_seeds(self.points, hashes, centers, proposals, salts)

    def _odds(self, centers: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the total inertia and, per leaf, an upper bound on any single point's contribution to it."""
        _, prunable, inertias, branch_bounds = self._branches.assigned(centers)
        total = inertias[prunable].sum()
        leaf_bounds = self._per_leaf(branch_bounds)
        leaf_ids = np.flatnonzero(self._per_leaf(~prunable))
        _, prunable, inertias, leaf_bounds[leaf_ids] = self._leaves.take(
            leaf_ids
        ).assigned(centers)
        return (
            total
            + inertias[prunable].sum()
            + kernels.nearest(self._opened(leaf_ids[~prunable]), centers)[1].sum(),
            leaf_bounds,
        )
