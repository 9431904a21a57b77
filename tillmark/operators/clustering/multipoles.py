"""Per-task fast multipole kernels that sum pairwise distances in linear time (Greengard and Rokhlin, 1987).

Space is partitioned into an octree with cells of side 2 ** level. A cell's *interaction range* covers the cells whose
parents touch its own parent. Each pair of points is counted once: at the first level where their cells are well
separated (not touching), or else in the leaf containing one of them. Between well-separated cells, distance is smooth
and has a Chebyshev expansion in both points, so a cell's points can be represented by their moments. Point arrays have
one row per feature.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.chebyshev import chebvander

from tillmark.operators.clustering import kernels

POINTS_PER_LEAF = 512

# Below this many pairs, direct summation is faster than the series expansion.
MIN_SERIES_PAIRS = 15_000

# This degree gives ten digits of accuracy for a worst-case distance, and about thirteen for a sum over many points.
_DEGREE = 23
_EPSILON = 1e-15
_TERMS = np.argwhere(np.indices([_DEGREE + 1] * 3).sum(axis=0) <= _DEGREE).T

# Beyond this index, double precision cannot distinguish adjacent cells.
_MAX_INDEX = 1 << 50
_CHUNK_SIZE = 512
_DISTANCES_PER_CHUNK = 20_000

Series = tuple[np.ndarray, np.ndarray]


class Cell(NamedTuple):
    """An octree cell. Leaves store `places` (points with a final row of weights); internal cells store only `moments`."""

    level: int
    index: np.ndarray
    places: np.ndarray | None
    moments: np.ndarray | None

    def reach(self) -> np.ndarray:
        """Return the lower and upper corners of the cell's interaction range."""
        return (self.index // 2 * 2 + [[-2], [4]]) * 2.0**self.level


def _split_into_chunks(positions: np.ndarray) -> list[np.ndarray]:
    return np.split(positions, range(_CHUNK_SIZE, len(positions), _CHUNK_SIZE))


def _group_positions_by_key(keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each distinct column of the integer-valued `keys` with the positions where it occurs."""
    order = np.lexsort(keys)
    groups = np.split(order, np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1)
    return [
        (keys[:, group[0]].astype(np.int64), group) for group in groups if len(group)
    ]


def _cell_indices(values: np.ndarray, level: int) -> np.ndarray:
    """Return each value's cell index. Negative values get a negative index even if the division underflows."""
    indices = np.floor(values / 2.0**level)
    return indices - ((indices == 0) & (values < 0))


def _chebyshev_basis(points: np.ndarray, level: int, index: np.ndarray) -> np.ndarray:
    return chebvander(2 * (points / 2.0**level - index[:, None]) - 1, _DEGREE)


def _terms_to_tensor(by_term: np.ndarray) -> np.ndarray:
    tensor = np.zeros([_DEGREE + 1] * 3, by_term.dtype)
    tensor[*_TERMS] = by_term
    return tensor


def _compute_moments(places: np.ndarray, level: int, index: np.ndarray) -> np.ndarray:
    total = 0
    for chunk in _split_into_chunks(np.arange(places.shape[1])):
        x, y, z = _chebyshev_basis(places[:3, chunk], level, index)
        total += np.tensordot(x.T[:, None] * y.T, z * places[3, chunk, None], 1)
    return total[*_TERMS]


def _is_leaf(
    places: np.ndarray, level: int, index: np.ndarray, tree_width: int
) -> bool:
    """Check whether to stop splitting a cell. In a narrow tree, interaction ranges are large, so leaves must be small.

    Tightly packed points would stay in one cell for several levels, so their leaf may be several times the usual size.
    """
    unsplit_levels = level - np.frexp(np.ptp(places[:3], axis=1).max())[1]
    max_leaf_size = min(POINTS_PER_LEAF, tree_width**2) * np.clip(unsplit_levels, 1, 8)
    return places.shape[1] <= max_leaf_size or np.abs(index).max() >= _MAX_INDEX


def build_cell_tree(
    places: np.ndarray, level: int, divide: bool = True
) -> Iterator[Cell]:
    """Yield octree cells for distinct weighted points, from `level` down. Requires abs(feature) < 2 ** (level + 1)."""
    pending, tree_width = [places], 0
    while pending:
        level_points, pending = np.hstack(pending), []
        groups = _group_positions_by_key(_cell_indices(level_points[:3], level))
        tree_width = max(tree_width, len(groups))
        for index, members in groups:
            cell_points = level_points[:, members]
            if not divide or _is_leaf(cell_points, level, index, tree_width):
                yield Cell(level, index, cell_points, None)
            else:
                yield Cell(
                    level, index, None, _compute_moments(cell_points, level, index)
                )
                pending.append(cell_points)
        level -= 1


def distance_series(offset: tuple[int, ...], nodes: int = 36) -> Series:
    """Return the significant Chebyshev terms and coefficient matrix for distances between unit cells `offset` apart."""
    angles = (
        np.pi
        / (2 * nodes)
        * (np.outer(np.arange(nodes), 2 * np.arange(nodes) + 1) % (4 * nodes))
    )
    grid = np.cos(angles[1])
    dct = np.cos(angles) * 2 / nodes
    dct[0] /= 2
    distances = np.sqrt(
        sum(np.square(axis) for axis in np.ix_(*(shift + grid for shift in offset)))
    )
    diff_coefficients = np.einsum(
        "xyz,ax,by,cz->abc", distances, dct, dct, dct, optimize=True
    )
    diff_basis = chebvander((grid[:, None] - grid) / 2, nodes - 1)
    truncated_dct = dct[: _DEGREE + 1]
    expansion = np.einsum(
        "iu,jv,uva->aij", truncated_dct, truncated_dct, diff_basis, optimize=True
    )
    # A term's coefficients are largest when paired with the other cell's lowest-order terms.
    leading = np.einsum(
        "abc,ail,bjm,ckn->ijklmn",
        diff_coefficients,
        *[expansion[..., :2]] * 3,
        optimize=True,
    )
    i, j, k = terms = _TERMS[:, np.abs(leading).max(axis=(3, 4, 5))[*_TERMS] > _EPSILON]
    coefficients = np.empty((len(i), len(i)))
    for (y, z), rows in _group_positions_by_key(terms[1:]):
        plane = expansion[:, y].T @ diff_coefficients @ expansion[:, z]
        coefficients[rows] = np.tensordot(expansion[:, i[rows]], plane, (0, 0))[
            :, i, j, k
        ]
    return terms, coefficients


def _fields(
    moments: np.ndarray,
    interactions: np.ndarray,
    offsets: np.ndarray,
    series_fn: Callable[..., Series],
) -> np.ndarray:
    """Compute each target cell's local expansion of distance sums. `interactions` pairs targets with rows of `moments`.

    Offsets that are equivalent under reflection or rotation share the same series.
    """
    expansions = np.zeros((interactions[0].max() + 1, moments.shape[1]))
    term_positions = _terms_to_tensor(np.arange(moments.shape[1]))
    for canonical_offset, members in _group_positions_by_key(
        np.sort(np.abs(offsets), axis=0)
    ):
        terms, coefficients = series_fn(tuple(canonical_offset))
        unique_offsets, inverse = np.unique(
            offsets.T[members], axis=0, return_inverse=True
        )
        permuted_terms = terms[np.abs(unique_offsets).argsort().argsort().T]
        term_ids = term_positions[*permuted_terms]
        signs = 1.0 - 2 * (
            (permuted_terms * (unique_offsets.T < 0)[..., None]).sum(axis=0) % 2
        )
        for chunk in _split_into_chunks(np.arange(len(members))):
            offset_ids = inverse.ravel()[chunk]
            target, source = (
                interactions[:, members[chunk], None] * moments.shape[1]
                + term_ids[offset_ids]
            )
            contributions = (
                (moments.take(source) * signs[offset_ids])
                @ coefficients.T
                * signs[offset_ids]
            )
            np.add.at(expansions.ravel(), target.ravel(), contributions.ravel())
    return expansions


def _one_by_one(points: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Sum weighted distances directly from coordinate differences; a matrix product loses precision for close points."""
    chunk_size = _DISTANCES_PER_CHUNK // places.shape[1] + 1
    chunks = (
        kernels.squared_distances(places[:3], points.T[i : i + chunk_size])
        for i in range(0, points.shape[1], chunk_size)
    )
    return np.concatenate([np.sqrt(chunk, out=chunk) @ places[3] for chunk in chunks])


def distance_sums(
    points: np.ndarray, cells: Sequence[Cell], series_fn: Callable[..., Series]
) -> np.ndarray:
    """Return the contribution of `cells` to each point's distance sum. All cells must be at the same level.

    `series_fn` is `distance_series`, optionally cached by the caller between calls.
    """
    level = cells[0].level
    indices = np.array([cell.index for cell in cells])
    sizes = np.array(
        [np.inf if cell.places is None else cell.places.shape[1] for cell in cells]
    )
    sums = np.zeros(points.shape[1])
    nearby_ids = np.arange(points.shape[1])
    for feature, parents in zip(points, indices.T // 2):
        interaction_range = np.unique(2 * parents[:, None] + np.arange(-2, 4))
        nearby_ids = nearby_ids[
            np.isin(_cell_indices(feature[nearby_ids], level), interaction_range)
        ]
    targets, interactions = [], []
    for index, members in _group_positions_by_key(
        _cell_indices(points[:, nearby_ids], level)
    ):
        point_ids, in_range = (
            nearby_ids[members],
            np.abs(indices // 2 - index // 2).max(axis=1) <= 1,
        )
        use_series = (
            in_range
            & (np.abs(indices - index).max(axis=1) > 1)
            & (sizes * len(point_ids) >= MIN_SERIES_PAIRS)
        )
        if leaves := [
            cells[i].places
            for i in np.flatnonzero(in_range & ~use_series & np.isfinite(sizes))
        ]:
            sums[point_ids] = _one_by_one(points[:, point_ids], np.hstack(leaves))
        if use_series.any():
            interactions += [(len(targets), i) for i in np.flatnonzero(use_series)]
            targets.append((index, point_ids))
    if not interactions:
        return sums
    interactions = np.array(interactions).T
    moments = np.zeros((len(cells), _TERMS.shape[1]))
    for i in np.unique(interactions[1]):
        moments[i] = (
            cells[i].moments
            if cells[i].places is None
            else _compute_moments(cells[i].places, level, indices[i])
        )
    offsets = (
        np.array([index for index, _ in targets])[interactions[0]]
        - indices[interactions[1]]
    )
    for (index, point_ids), expansion in zip(
        targets,
        map(_terms_to_tensor, _fields(moments, interactions, offsets.T, series_fn)),
    ):
        for chunk in _split_into_chunks(point_ids):
            x, y, z = _chebyshev_basis(points[:, chunk], level, index)
            sums[chunk] += 2.0**level * (
                np.einsum("ijn,jn->in", np.tensordot(expansion, z.T, 1), y.T) * x.T
            ).sum(axis=0)
    return sums
