"""Test that positions, quantiles and scores match a global sort regardless of partitioning."""

import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from tests.support import (
    assert_matches_sql,
    assert_rows,
    customer,
    queries_with_sql,
    rows,
    table,
)
from tillmark.operators import diagnostics, distribution, outliers, scaling, scoring
from tillmark.operators.ranking import with_position, with_previous
from tillmark.queries import measures
from tillmark.sources.tables import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def seven(spark):
    measures = zip(
        "ABCDEFG",
        [5, 5, 30, 1, 90, 30, 30],
        [1, 1, 1, 1, 2, 3, 9],
        [10, 20, 20, 40, 80, 160, 1000],
    )
    return table(spark, "customer_rfm", [customer(*values) for values in measures])


@pytest.fixture
def crowd(spark):
    """Return customers, about half tied on frequency, whose IDs sort differently as strings than as numbers."""
    return spark.range(4338).selectExpr(
        "string(id) AS customer_id",
        "id * 7 % 31 AS recency",
        "greatest(1, id % 9 - 3) AS frequency",
        "cast(id * id % 997 / 4 + 1 AS decimal(12,2)) AS monetary",
    )


def test_positions_and_running_totals_across_blocks(spark):
    records = [("hot" if n % 3 else f"g{n % 4}", n % 5, n) for n in range(400)]
    df = create_local_dataframe(spark, records, "name string, value int, id int")
    expected = []
    for name in {record[0] for record in records}:
        ordered = sorted(
            (record for record in records if record[0] == name),
            key=lambda r: (-r[1], r[2]),
        )
        sums = list(accumulate(record[1] for record in ordered))
        expected += [
            (r[2], n + 1, len(ordered), sums[n], sums[-1])
            for n, r in enumerate(ordered)
        ]
    ranked_df = with_position(
        df, [desc("value"), "id"], within=["name"], running={"so_far": "value"}
    )
    assert_rows(
        ranked_df.select("id", "position", "group_rows", "so_far", "so_far_total"),
        expected,
    )


def test_previous_value_across_blocks(spark):
    df = spark.range(200).selectExpr("id", "id >= 190 AS name")
    previous = dict(
        rows(with_previous(df, "id", ["id"], within=["name"]), "id", "previous")
    )
    assert previous == {n: None if n in (0, 190) else n - 1 for n in range(200)}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(10**9), 10**9), min_size=1),
        min_size=8,
        max_size=20,
    )
)
def test_quantiles_match_numpy(spark, groups):
    fractions = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q999": 0.999,
        "highest": 1.0,
    }
    records = [
        (key, cents / 100) for key, group in enumerate(groups) for cents in group
    ] + [(0, None)]
    counts = distribution.value_counts(
        create_local_dataframe(spark, records, "key int, value double"), ["key"]
    )
    probabilities = list(fractions.values())
    expected = [
        (key, *np.quantile(np.array(group) / 100, probabilities))
        for key, group in enumerate(groups)
    ]
    assert_rows(distribution.quantiles(counts, fractions), expected)


def test_rfm_scores_match_known_values(seven):
    scores = rows(scoring.with_scores(seven), "customer_id", "rfm_score_string")
    assert [digits for _, digits in scores] == [
        "411",
        "322",
        "333",
        "533",
        "144",
        "255",
        "155",
    ]


def test_single_customer_scores_1_5_5(seven):
    assert rows(
        scoring.with_scores(seven.limit(1)), "rfm_score_string", "rfm_total_score"
    ) == [("155", 11)]


def test_quintiles_split_ties_and_differ_from_ntile(crowd):
    sizes = dict(rows(scoring.with_scores(crowd).groupBy("f_score").count()))
    assert [sizes[score] for score in range(1, 6)] == [867, 868, 867, 868, 868]


def test_approximate_scores_are_within_tolerance_with_many_ties(spark, crowd, tmp_path):
    crowd.withColumn("last_purchase_date", lit("2024-06-01")).write.parquet(
        str(tmp_path / "customer_rfm.parquet")
    )
    scored_rows = crowd.join(
        measures.approx_rfm_scores(spark, str(tmp_path)), "customer_id"
    ).collect()
    n = len(scored_rows)
    tolerance = 0.005 * n + 1
    assert n == 4338
    for measure, score in zip(("recency", "frequency", "monetary"), scoring.SCORES):
        ordered = sorted(scored_rows, key=lambda row: (row[measure], row.customer_id))
        quintiles = [
            6 - row[score] if measure == "recency" else row[score] for row in ordered
        ]
        assert quintiles == sorted(quintiles)
        assert all(
            abs(quintiles.index(quintile) - (quintile - 1) * n / 5) <= tolerance
            for quintile in range(2, 6)
        )


def test_approximate_quantiles_are_within_rank_error_bound(spark, tmp_path):
    n = 150_000
    customers = spark.range(n).selectExpr(
        "id AS recency", "1 + id % 3 AS frequency", "id * id + 1 AS monetary"
    )
    ids = np.arange(n)
    ordered = {
        "Recency": ids,
        "Frequency": np.sort(1 + ids % 3),
        "Monetary": ids * ids + 1,
    }
    rfm_df = customers.selectExpr(
        "*", "string(recency) AS customer_id", "'2024-06-01' AS last_purchase_date"
    )
    rfm_df.write.parquet(str(tmp_path / "customer_rfm.parquet"))
    estimates = measures.approx_rfm_quantiles(spark, str(tmp_path)).collect()
    assert len(estimates) == 21
    for variable, name, count, estimate in estimates:
        positions = np.flatnonzero(ordered[variable] == estimate) + 1
        assert (
            count == n
            and np.abs(positions - diagnostics.ESTIMATED_QUANTILES[name] * n).min()
            <= 0.0002 * n + 1
        )


def test_statistics_match_known_values(seven):
    summary = {
        row.variable: row for row in diagnostics.distribution_summary(seven).collect()
    }
    assert summary["Recency"].std_value == pytest.approx(30.657866)
    assert [summary[name].skewness for name in sorted(summary)] == pytest.approx(
        [2.305679, 2.535266, 1.671503]
    )
    assert [summary[name].q90 for name in sorted(summary)] == pytest.approx(
        [5.4, 496, 54]
    )
    strongest = diagnostics.spearman_matrix(seven).filter("is_strongest").first()
    assert strongest[:3] == ("Frequency", "Monetary", pytest.approx(0.914529))
    limits = rows(
        outliers.measure_quartiles(seven), "variable", "lower_limit", "upper_limit"
    )
    assert limits == [
        ("Frequency", -1.25, 4.75),
        ("Monetary", -130, 270),
        ("Recency", -32.5, 67.5),
    ]


def test_value_at_iqr_limit_is_not_an_outlier(spark):
    amounts = ["0.10", "0.10", "0.10", "0.20", "0.20", "0.30", "0.30", "0.60", "0.61"]
    customers = table(
        spark,
        "customer_rfm",
        [customer(str(n), 1, 1, amount) for n, amount in enumerate(amounts)],
    )
    flagged_df = outliers.with_outlier_flags(
        customers, outliers.measure_quartiles(customers)
    )
    assert rows(flagged_df.filter("any_rfm_outlier"), "customer_id") == [("8",)]


def test_scaling_with_constant_features(spark):
    records = [
        customer(str(n), days, 1, "0.1") for n, days in enumerate([1, 2, 2, 9, 30])
    ]
    customers = table(spark, "customer_rfm", records)
    scaled_df = scaling.scale_candidates(
        customers, outliers.measure_quartiles(customers)
    )
    max_recency = dict(
        rows(scaled_df.filter("customer_id = '4'"), "candidate", "recency_scaled")
    )
    assert max_recency == pytest.approx(
        {"STANDARD_RAW": 1.930786, "LOG_STANDARD": 1.691154, "ROBUST_RAW": 4}
    )
    assert set(rows(scaled_df, "frequency_scaled", "monetary_scaled")) == {(0, 0)}
    assert set(
        rows(
            diagnostics.spearman_matrix(customers).filter("variable1 = 'Monetary'"),
            "spearman",
        )
    ) == {(None,)}
    assert scaling.find_incomplete_candidates(scaled_df, customers) == []
    corrupt_df = scaled_df.filter(
        "candidate != 'LOG_STANDARD' OR customer_id != '0'"
    ).replace(4.0, math.inf)
    assert scaling.find_incomplete_candidates(corrupt_df, customers) == [
        "LOG_STANDARD",
        "ROBUST_RAW",
    ]


@pytest.mark.parametrize(
    ("values", "edges", "counts"),
    [(range(6), (0, 5), [1, 1, 1, 1, 2]), ([3, 3], (2.5, 3.5), [0, 0, 2, 0, 0])],
)
def test_histogram_bins(spark, values, edges, counts):
    customers = table(
        spark,
        "customer_rfm",
        [customer(str(n), days, 1, 1) for n, days in enumerate(values)],
    )
    histograms = diagnostics.measure_histograms(customers, bins=5)
    bins = sorted(
        histograms.filter("variable = 'Recency' AND value_scale = 'raw'").collect()
    )
    assert [row.customers for row in bins] == counts
    assert (bins[0].bin_start, bins[-1].bin_end) == pytest.approx(edges)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "rfm_scores_by_country",
        "monetary_concentration",
        "rfm_spearman_matrix",
        "davies_bouldin_index",
    ],
)
def test_results_do_not_depend_on_broadcasting(spark, odd_dir, name):
    query, statement = queries_with_sql()[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
