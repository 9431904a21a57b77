"""Test model selection on the metrics of a complete grid search with a known outcome."""

import pytest

from tests.support import rows, table
from tillmark import AcceptanceError
from tillmark.operators.clustering import selection

CUSTOMERS = 4338

# For k from 2 to 10: inertia, silhouette, Davies-Bouldin, Calinski-Harabasz, minimum and maximum cluster size.
METRICS = {
    "STANDARD_RAW": [
        (9015, 0.89582, 0.7450, 1924, 26, 4312),
        (5442, 0.59376, 0.7104, 3016, 26, 3225),
        (4097, 0.61643, 0.7542, 3145, 13, 3060),
        (3120, 0.61652, 0.7159, 3435, 6, 3050),
        (2474, 0.59823, 0.6273, 3691, 2, 2929),
        (2024, 0.51805, 0.6336, 3920, 2, 2598),
        (1716, 0.47699, 0.6955, 4073, 2, 2169),
        (1446, 0.47763, 0.7191, 4328, 2, 2166),
        (1281, 0.47844, 0.6795, 4404, 2, 2165),
    ],
    "LOG_STANDARD": [
        (6477, 0.43251, 0.8913, 4377, 1668, 2670),
        (4858, 0.33721, 1.0437, 3639, 762, 1876),
        (3925, 0.33392, 1.0172, 3345, 731, 1541),
        (3269, 0.31817, 0.9823, 3229, 344, 1167),
        (2841, 0.31459, 1.0215, 3103, 295, 993),
        (2533, 0.31030, 0.9762, 2987, 230, 892),
        (2325, 0.30206, 0.9920, 2844, 217, 848),
        (2146, 0.28158, 1.0186, 2741, 212, 663),
        (1989, 0.27708, 1.0215, 2665, 92, 638),
    ],
    "ROBUST_RAW": [
        (81261, 0.97762, 0.3639, 6859, 8, 4330),
        (44184, 0.94161, 0.4813, 8125, 5, 4305),
        (32334, 0.74561, 0.6129, 7929, 5, 4042),
        (22734, 0.73340, 0.5812, 8914, 2, 4020),
        (18569, 0.61131, 0.6461, 8923, 2, 3707),
        (15930, 0.51378, 0.7251, 8785, 2, 3362),
        (13754, 0.51386, 0.7311, 8818, 2, 3362),
        (11766, 0.46794, 0.7132, 9108, 2, 2510),
        (9601, 0.46855, 0.6633, 10028, 2, 2510),
    ],
}

# Mean and minimum adjusted Rand index between refits. Models not listed have perfect agreement.
AGREEMENT = {
    ("STANDARD_RAW", 5): (0.997, 0.990),
    ("STANDARD_RAW", 10): (0.741, 0.552),
    ("LOG_STANDARD", 4): (0.949, 0.889),
}


@pytest.fixture
def search(spark):
    models = [
        (
            1,
            name,
            k,
            *metrics,
            min_size / CUSTOMERS,
            max_size / min_size,
            *AGREEMENT.get((name, k), (1, 1)),
        )
        for name, grid in METRICS.items()
        for k, (*metrics, min_size, max_size) in enumerate(grid, start=2)
    ]
    return table(spark, "search_metrics", models)


def test_elbow_is_at_k_3_for_every_candidate(search):
    elbows = selection.find_elbows(search).filter("elbow_candidate")
    assert rows(elbows, "candidate", "k") == [(name, 3) for name in sorted(METRICS)]


def test_selection_favors_balance_and_stability_over_highest_silhouette(search):
    matrix = selection.select_models(selection.shortlist_models(search))
    assert set(
        rows(
            matrix.filter("shortlisted"),
            "candidate",
            "k",
            "composite",
            "selection_score",
        )
    ) == {
        ("LOG_STANDARD", 2, 1.0, 3.2),
        ("LOG_STANDARD", 4, 3.25, 5.0),
        ("ROBUST_RAW", 2, 6.0, 5.8),
        ("ROBUST_RAW", 3, 6.5, 6.2),
        ("STANDARD_RAW", 5, 7.5, 7.8),
        ("STANDARD_RAW", 10, 7.0, 11.4),
    }
    assert rows(selection.get_selection_decisions(matrix), "candidate", "k") == [
        ("LOG_STANDARD", 2)
    ]
    with pytest.raises(AcceptanceError, match="exactly one"):
        selection.get_selection_decisions(matrix.filter("k > 2"))
