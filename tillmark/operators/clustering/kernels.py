"""NumPy kernels that run on the points within a partition. Point arrays have one row per feature."""

import numpy as np

from tillmark.functions.hashing import mix64

_ROWS_PER_CHUNK = 48
_COLUMNS_PER_CHUNK = 2048

# Matrix multiplication leaves rounding error where the squared distance is 0, which the square root would
# amplify. This factor pushes the error below 0, where it is clipped.
_JUST_UNDER_ONE = 1 - 4 * np.finfo(float).eps


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute squared distances from each centre to every point. `centers` can have any shape with features last."""
    total = points[0] - centers[..., 0, None]
    total *= total
    for feature in range(1, len(points)):
        diffs = points[feature] - centers[..., feature, None]
        diffs *= diffs
        total += diffs
    return total


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it. Ties go to the lowest index.

    `centers` has one row per centre. Any leading axes index models with the same number of centres.
    """
    min_distances = squared_distances(points, centers[..., 0, :])
    labels = np.zeros(min_distances.shape, np.min_scalar_type(centers.shape[-2]))
    for index in range(1, centers.shape[-2]):
        distances = squared_distances(points, centers[..., index, :])
        np.maximum(
            labels, (distances < min_distances) * labels.dtype.type(index), out=labels
        )
        np.minimum(min_distances, distances, out=min_distances)
    return labels.astype(np.intp), min_distances


def cluster_sums(
    points: np.ndarray, models: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For a batch of models, return each cluster's point count, feature sums and sum of squared distances,
    and each model's largest squared distance to a nearest centre, followed by that point's coordinates.
    """
    num_models, k, _ = models.shape
    labels, distances = nearest(points, models)
    bins = (labels + k * np.arange(num_models)[:, None]).ravel()
    bin_weights = (None, *np.tile(points, num_models), distances.ravel())
    sums = np.column_stack(
        [np.bincount(bins, weights, num_models * k) for weights in bin_weights]
    )
    return sums.reshape(num_models, k, -1), _select_max_priority(distances, points)


def _select_max_priority(priorities: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the highest priority along the last axis, followed by the corresponding point's coordinates."""
    indices = priorities.argmax(axis=-1)
    return np.concatenate(
        [np.take_along_axis(priorities, indices[..., None], -1), points.T[indices]],
        axis=-1,
    )


def hashes_to_exponentials(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to exponentially distributed values. Larger hashes give smaller values."""
    return -np.log(((hashes >> 12) + 0.5) / 2**52)


def sample_weighted_points(
    points: np.ndarray, hashes: np.ndarray, weights: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Draw one weighted sample per row of `weights` and salt, returning its priority followed by its coordinates.

    A point's priority is its weight divided by an exponential variate derived from its hash and the salt. The highest
    priority is selected (Efraimidis and Spirakis, 2006), so samples from separate blocks can be merged without bias.
    """
    return _select_max_priority(
        weights[:, None] / hashes_to_exponentials(mix64(hashes + salts[:, None])),
        points,
    )


def try_seeds(
    points: np.ndarray,
    hashes: np.ndarray,
    centers: np.ndarray,
    proposals: np.ndarray | None,
    salts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inertia from adding each proposal to `centers`, and samples weighted by those squared distances."""
    weights = (
        np.ones((1, len(hashes)))
        if proposals is None
        else squared_distances(points, proposals)
    )
    if len(centers):
        np.minimum(weights, squared_distances(points, centers).min(axis=0), out=weights)
    return weights.sum(axis=1), sample_weighted_points(points, hashes, weights, salts)


def update_centers(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each cluster's mean as its new centre. Empty clusters keep their current centre."""
    return np.divide(
        sums[:, 1:-1], sums[:, :1], out=centers.copy(), where=sums[:, :1] > 0
    )


def inertia_reduction(centers: np.ndarray, sums: np.ndarray) -> float:
    """Return the decrease in inertia from moving every centre to the mean of its points."""
    return float(
        sums[:, 0] @ np.square(update_centers(centers, sums) - centers).sum(axis=1)
    )


def distance_sums(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item in `left` and `right`, return the weighted sum of its distances to all items on the other side.

    Each item is a column of three features, a weight, and a variance term that is added to its squared distances.
    The distance matrix is computed in chunks small enough to fit in the CPU cache.
    """
    origin = np.median(right[:3], axis=1, keepdims=True)
    x, y = left[:3] - origin, right[:3] - origin
    rows = np.column_stack(
        [
            *x,
            _JUST_UNDER_ONE * np.square(x).sum(axis=0) + left[4],
            np.ones(left.shape[1]),
        ]
    )
    columns = np.vstack(
        [
            -2 * y,
            np.ones(right.shape[1]),
            _JUST_UNDER_ONE * np.square(y).sum(axis=0) + right[4],
        ]
    )
    left_sums = np.zeros(left.shape[1])
    right_sums = np.zeros(right.shape[1])
    for first_column in range(0, right.shape[1], _COLUMNS_PER_CHUNK):
        column_slice = slice(first_column, first_column + _COLUMNS_PER_CHUNK)
        for first_row in range(0, left.shape[1], _ROWS_PER_CHUNK):
            row_slice = slice(first_row, first_row + _ROWS_PER_CHUNK)
            distances = rows[row_slice] @ columns[:, column_slice]
            np.sqrt(distances.clip(0.0, np.inf, out=distances), out=distances)
            left_sums[row_slice] += distances @ right[3, column_slice]
            right_sums[column_slice] += left[3, row_slice] @ distances
    return left_sums, right_sums
