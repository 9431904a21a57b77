"""Brute-force reference implementations used to verify the library's results."""

import csv
import io
import re
from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd

from tillmark.operators.scaling import FEATURES


def points_by_candidate(data_dir: str) -> dict[str, pd.DataFrame]:
    """Return the distinct finite feature rows for each candidate, indexed by customer."""
    features = pd.read_parquet(f"{data_dir}/scaled_features.parquet").drop_duplicates()
    finite = features[np.isfinite(features[list(FEATURES)]).all(axis=1)]
    by_candidate = finite.groupby("candidate", observed=True)
    return {
        name: group.set_index("customer_id")[list(FEATURES)]
        for name, group in by_candidate
    }


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left[:, None] - right[None]).sum(axis=2))


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return distances(points, np.asarray(centers)).argmin(axis=1)


def inertia(points: np.ndarray, centers: np.ndarray) -> float:
    return float(np.square(distances(points, np.asarray(centers)).min(axis=1)).sum())


def means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def run_lloyd_step(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels = nearest(points, centers)
    new_centers = np.array(centers)
    new_centers[np.unique(labels)] = means(points, labels)
    return new_centers


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    for iterations in range(1, 501):
        centers, previous_centers = run_lloyd_step(points, centers), centers
        if (
            np.square(centers - previous_centers).sum()
            <= 1e-4 * points.var(axis=0).mean()
        ):
            break
    return centers, iterations


def best_inertia(points: np.ndarray, k: int) -> float:
    rng, inertias = np.random.default_rng(99), []
    for _ in range(20):
        centers = [rng.choice(points)]
        while len(centers) < k:
            weights = np.square(distances(points, np.array(centers)).min(axis=1))
            centers.append(rng.choice(points, p=weights / weights.sum()))
        inertias.append(inertia(points, lloyd(points, np.array(centers))[0]))
    return min(inertias)


def assert_good_centers(points: np.ndarray, centers) -> None:
    """Assert that no cluster is empty, the centres have converged, and inertia is at most 10% above a reference fit."""
    actual_inertia = inertia(points, centers)
    assert len(set(nearest(points, centers))) == len(centers)
    assert (
        inertia(points, run_lloyd_step(points, centers))
        >= 0.999 * actual_inertia - 1e-12
    )
    assert actual_inertia <= 1.1 * best_inertia(points, len(centers)) + 1e-12


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clusters, cluster_ids, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i in np.flatnonzero(sizes[cluster_ids] > 1):
        sums = np.bincount(
            cluster_ids, distances(points[[i]], points)[0], len(clusters)
        )
        a = sums[cluster_ids[i]] / (sizes[cluster_ids[i]] - 1)
        b = np.delete(sums / sizes, cluster_ids[i]).min()
        scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centers = means(points, labels)
    scatter = np.array(
        [
            distances(points[labels == label], centers[[i]]).mean()
            for i, label in enumerate(np.unique(labels))
        ]
    )
    separation = distances(centers, centers)
    return float(
        ((scatter[:, None] + scatter) / np.where(separation == 0, np.inf, separation))
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    k = len(set(labels))
    total_ss = np.square(points - points.mean(axis=0)).sum()
    within_ss = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    return float((total_ss - within_ss) / (k - 1) / (within_ss / (len(points) - k)))


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    left, right = np.array(list(combinations(range(len(labels_a)), 2))).T
    same_in_a = labels_a[left] == labels_a[right]
    same_in_b = labels_b[left] == labels_b[right]
    if (same_in_a == same_in_b).all():
        return 1.0
    expected = same_in_a.mean() * same_in_b.sum()
    return float(
        ((same_in_a & same_in_b).sum() - expected)
        / ((same_in_a.sum() + same_in_b.sum()) / 2 - expected)
    )


def parse_csv(data: bytes | None) -> tuple[list[str], list[dict]] | None:
    """Parse the header and records with Python's CSV reader. Return None if the file is missing or malformed."""
    try:
        header, *records = filter(
            None,
            csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""), strict=True),
        )
    except (AttributeError, ValueError, csv.Error):
        return None
    if len(set(header)) < len(header) or any(
        len(record) > len(header) for record in records
    ):
        return None
    return header, [
        dict.fromkeys(header) | {name: text or None for name, text in zip(header, r)}
        for r in records
    ]


def parse_number(text: str | None) -> float | None:
    return (
        float(text)
        if text and re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII)
        else None
    )


def parse_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None
