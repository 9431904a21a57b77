"""DuckDB SQL equivalents of `queries.clusters`, run against views named after the source tables."""

from tillmark.queries.measures_sql import VALID_CUSTOMERS_CTE, scored

FINITE_FEATURES_FILTER = "isfinite(recency_scaled) AND isfinite(frequency_scaled) AND isfinite(monetary_scaled)"
COORDINATE_COLUMNS = "recency_scaled AS x, frequency_scaled AS y, monetary_scaled AS z"
POINTS_CTE = f"points AS (SELECT DISTINCT customer_id, candidate, {COORDINATE_COLUMNS} FROM scaled_features WHERE {FINITE_FEATURES_FILTER})"


def squared(left: str, right: str) -> str:
    return (
        "("
        + " + ".join(
            f"({left}.{axis} - {right}.{axis}) * ({left}.{axis} - {right}.{axis})"
            for axis in "xyz"
        )
        + ")"
    )


_FIT_KEY = "candidate, k, random_state"
_LABELS_CTE = "labels AS (SELECT DISTINCT * FROM cluster_labels)"
_CLUSTER_CTES = f"""{POINTS_CTE}, {_LABELS_CTE}, members AS (
    SELECT * FROM labels JOIN points USING (customer_id, candidate)
), centers AS (
    SELECT {_FIT_KEY}, cluster_id, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM members GROUP BY ALL
), clusters AS (
    SELECT {_FIT_KEY}, cluster_id, c.x, c.y, c.z, count(*) AS size, sum({squared("m", "c")}) AS scatter,
        avg(sqrt({squared("m", "c")})) AS spread
    FROM members m JOIN centers c USING ({_FIT_KEY}, cluster_id) GROUP BY ALL
)"""

CLUSTER_INPUT_VERIFICATION = """
WITH checked AS (
    SELECT candidate, customer_id, [recency_scaled, frequency_scaled, monetary_scaled] AS numbers FROM scaled_features
    UNION ALL SELECT 'RFM_REFERENCE', customer_id, [recency, frequency, monetary::DOUBLE] FROM customer_rfm
), counts AS (
    SELECT candidate, count(customer_id) AS row_count, count(DISTINCT customer_id) AS customers,
        row_count - customers AS duplicate_rows,
        coalesce(sum(len([v FOR v IN numbers IF v IS NULL OR isnan(v)])), 0)::BIGINT AS missing_values,
        coalesce(sum(len([v FOR v IN numbers IF isinf(v)])), 0)::BIGINT AS infinite_values,
        count(DISTINCT customer_id) FILTER (customer_id IN (SELECT customer_id FROM customer_rfm)) AS known
    FROM (SELECT unnest(['RFM_REFERENCE', 'STANDARD_RAW', 'LOG_STANDARD', 'ROBUST_RAW']) AS candidate)
    LEFT JOIN checked USING (candidate) GROUP BY candidate
)
SELECT * EXCLUDE known, (SELECT count(*) FROM customer_rfm) - known AS absent_customers,
    customers - known AS unknown_customers,
    if(row_count > 0 AND row_count = known AND known = (SELECT count(*) FROM customer_rfm)
        AND missing_values + infinite_values = 0, 'PASS', 'FAIL') AS status
FROM counts
"""

ASSIGNMENT_ACCEPTANCE = f"""
WITH counts AS (
    SELECT {_FIT_KEY}, count(*) AS assignment_rows, count(*) - count(DISTINCT l.customer_id) AS duplicate_rows,
        (SELECT count(*) FROM customer_rfm) - count(DISTINCT c.customer_id) AS unassigned_customers,
        count(DISTINCT l.customer_id) FILTER (c.customer_id IS NULL) AS unknown_customers,
        k - count(DISTINCT cluster_id) FILTER (cluster_id BETWEEN 0 AND k - 1) AS empty_clusters,
        count(*) FILTER (cluster_id NOT BETWEEN 0 AND k - 1) AS out_of_range_rows
    FROM cluster_labels l LEFT JOIN customer_rfm c ON l.customer_id = c.customer_id GROUP BY {_FIT_KEY}
)
SELECT *, if(greatest(duplicate_rows, unassigned_customers, unknown_customers, empty_clusters, out_of_range_rows) = 0,
    'PASS', 'FAIL') AS status
FROM counts
"""

CLUSTER_SIZE_BALANCE = f"""
WITH labels AS (
    SELECT DISTINCT * FROM cluster_labels WHERE cluster_id BETWEEN 0 AND k - 1
), sizes AS (
    SELECT {_FIT_KEY}, cluster_id, count(customer_id) AS size
    FROM (SELECT *, unnest(range(k)) AS cluster_id FROM (SELECT DISTINCT {_FIT_KEY} FROM labels))
    LEFT JOIN labels USING ({_FIT_KEY}, cluster_id) GROUP BY ALL
)
SELECT {_FIT_KEY}, sum(size)::BIGINT AS customers, list(size ORDER BY cluster_id)::VARCHAR AS cluster_sizes,
    min(size) AS min_cluster_size, max(size) AS max_cluster_size, min(size) / customers AS min_cluster_ratio,
    max(size) / customers AS max_cluster_ratio, max(size) / nullif(min(size), 0) AS imbalance_ratio,
    (count(*) FILTER (size = 0))::INTEGER AS empty_clusters, min_cluster_ratio < 0.01 AS tiny_warning
FROM sizes GROUP BY {_FIT_KEY}
"""

CLUSTER_SIZE_MATRIX = f"""
WITH {_LABELS_CTE}, sizes AS (
    SELECT concat(candidate, ' k=', k) AS model, cluster_id, count(*) AS customers
    FROM labels WHERE random_state = 42 GROUP BY ALL
), cells AS (
    SELECT DISTINCT cluster_id, unnest((SELECT list(DISTINCT model) FROM sizes)) AS model FROM sizes
)
SELECT cluster_id, list(struct_pack(model, customers) ORDER BY model) AS sizes
FROM cells LEFT JOIN sizes USING (cluster_id, model) GROUP BY cluster_id
"""

CLUSTER_PROFILE_REVIEW = f"""
WITH {VALID_CUSTOMERS_CTE}, {_LABELS_CTE}
SELECT candidate, k, cluster_id, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY candidate, k) AS ratio,
    median(recency) AS median_recency, median(frequency) AS median_frequency,
    median(monetary::DOUBLE) AS median_monetary, max(frequency) AS max_frequency,
    max(monetary)::DOUBLE AS max_monetary, ratio < 0.01 AS tiny_warning,
    if(tiny_warning, 'WARNING_REVIEW_EXTREMES_NO_AUTOMATIC_REMOVAL', 'PASS') AS review
FROM labels JOIN valid USING (customer_id) WHERE random_state = 42 GROUP BY candidate, k, cluster_id
"""

CLUSTER_SCORE_CROSSTAB = f"""
WITH {VALID_CUSTOMERS_CTE}, {_LABELS_CTE}
SELECT candidate, k, cluster_id, rfm_score_string, count(*) AS customers,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY candidate, k, cluster_id) AS cluster_percent,
    sum(monetary)::DOUBLE AS total_monetary,
    100 * total_monetary / sum(sum(monetary)) OVER (PARTITION BY candidate, k) AS monetary_share_percent
FROM labels JOIN {scored("valid")} USING (customer_id)
WHERE random_state = 42 GROUP BY candidate, k, cluster_id, rfm_score_string
"""

CLUSTER_VARIANCE_METRICS = f"""
WITH {_CLUSTER_CTES}, means AS (SELECT {_FIT_KEY}, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM members GROUP BY ALL)
SELECT {_FIT_KEY}, sum(size)::BIGINT AS points, count(*)::INTEGER AS clusters, sum(scatter) AS inertia,
    sum(size * {squared("c", "m")}) AS between_dispersion,
    CASE WHEN count(*) IN (1, sum(size)) THEN NULL WHEN inertia = 0 THEN 1
         ELSE (between_dispersion / (count(*) - 1)) / (inertia / (sum(size) - count(*))) END AS calinski_harabasz
FROM clusters c JOIN means m USING ({_FIT_KEY}) GROUP BY {_FIT_KEY}
"""

DAVIES_BOULDIN_INDEX = f"""
WITH {_CLUSTER_CTES}, worst AS (
    SELECT {_FIT_KEY}, a.cluster_id, a.size,
        max(if({squared("a", "b")} = 0, 0, (a.spread + b.spread) / sqrt({squared("a", "b")}))) AS ratio
    FROM clusters a JOIN clusters b USING ({_FIT_KEY}) GROUP BY ALL
)
SELECT {_FIT_KEY}, count(*)::INTEGER AS clusters, if(count(*) IN (1, sum(size)), NULL, avg(ratio)) AS davies_bouldin
FROM worst GROUP BY {_FIT_KEY}
"""

SILHOUETTE_BY_CUSTOMER = f"""
WITH {_CLUSTER_CTES}, fit AS (
    SELECT * FROM members WHERE candidate = 'LOG_STANDARD' AND k = 4 AND random_state = 42
), means AS (
    SELECT a.customer_id, a.cluster_id, b.cluster_id AS target,
        avg(sqrt({squared("a", "b")})) FILTER (a.customer_id != b.customer_id) AS distance
    FROM fit a JOIN fit b USING ({_FIT_KEY}) GROUP BY ALL
)
SELECT customer_id, cluster_id, max(distance) FILTER (target = cluster_id) AS own_distance,
    min(distance) FILTER (target != cluster_id) AS neighbor_distance,
    CASE WHEN neighbor_distance IS NULL THEN NULL
         WHEN own_distance IS NULL OR own_distance + neighbor_distance = 0 THEN 0
         ELSE (neighbor_distance - own_distance) / greatest(own_distance, neighbor_distance) END AS silhouette
FROM means GROUP BY customer_id, cluster_id
"""

ARI_MATRIX = f"""
WITH {_LABELS_CTE}, fits AS (
    SELECT DISTINCT {_FIT_KEY} FROM labels
), together AS (
    SELECT candidate, k, a.random_state AS state_a, b.random_state AS state_b,
        grouping(a.cluster_id, b.cluster_id) AS level, count(*) AS n, count(*) * (count(*) - 1) / 2 AS pairs
    FROM labels a JOIN labels b USING (candidate, k, customer_id)
    GROUP BY candidate, k, a.random_state, b.random_state, CUBE (a.cluster_id, b.cluster_id)
), sums AS (
    SELECT candidate, k, state_a, state_b, max(n) AS shared, sum(pairs) FILTER (level = 0) AS in_both,
        sum(pairs) FILTER (level = 1) AS in_a, sum(pairs) FILTER (level = 2) AS in_b,
        in_a * in_b / sum(pairs) FILTER (level = 3) AS expected
    FROM together GROUP BY candidate, k, state_a, state_b
)
SELECT candidate, k, state_a, state_b, coalesce(shared, 0) AS shared_customers,
    if(in_both = in_a AND in_both = in_b, 1, (in_both - expected) / ((in_a + in_b) / 2 - expected)) AS ari
FROM (
    SELECT candidate, k, a.random_state AS state_a, b.random_state AS state_b
    FROM fits a JOIN fits b USING (candidate, k)
) LEFT JOIN sums USING (candidate, k, state_a, state_b)
"""

STABILITY_SUMMARY = f"""
SELECT candidate, k, count(DISTINCT state_a) AS fits, count(x) AS pairs, avg(x) AS mean_ari, stddev_pop(x) AS std_ari,
    min(x) AS min_ari, max(x) AS max_ari, if(mean_ari >= 0.8 AND min_ari >= 0.6, 'PASS', 'WARNING') AS stability_status
FROM (SELECT *, if(state_a < state_b, ari, NULL) AS x FROM ({ARI_MATRIX})) GROUP BY candidate, k
"""

ELBOW_DETECTION = """
WITH curves AS (
    SELECT *, lag(inertia) OVER curve - 2 * inertia + lead(inertia) OVER curve AS discrete_curvature
    FROM (SELECT DISTINCT search_id, candidate, k, inertia FROM search_metrics WHERE isfinite(inertia))
    WINDOW curve AS (PARTITION BY search_id, candidate ORDER BY k)
)
SELECT *, coalesce(discrete_curvature = max(discrete_curvature) OVER (PARTITION BY search_id, candidate), false)
    AS elbow_candidate
FROM curves
"""

_RANK_SUM_EXPR = """rank() OVER (rivals ORDER BY silhouette DESC) + rank() OVER (rivals ORDER BY davies_bouldin)
    + rank() OVER (rivals ORDER BY calinski_harabasz DESC) + rank() OVER (rivals ORDER BY imbalance_ratio)"""

_SHORTLIST_CTES = f"""models AS (
    SELECT DISTINCT *, min_cluster_ratio < 0.01 AS tiny_warning FROM search_metrics
    WHERE isfinite(silhouette) AND isfinite(davies_bouldin) AND isfinite(calinski_harabasz)
        AND isfinite(imbalance_ratio) AND isfinite(min_cluster_ratio)
), composites AS (
    SELECT *, ({_RANK_SUM_EXPR}) / 4 + if(tiny_warning, 3, 0) AS composite
    FROM models WINDOW rivals AS (PARTITION BY search_id, candidate)
), shortlist AS (
    SELECT *, row_number() OVER (PARTITION BY search_id, candidate ORDER BY composite, k) <= 2 AS shortlisted
    FROM composites
)"""

MODEL_SHORTLIST = f"""
WITH {_SHORTLIST_CTES}
SELECT search_id, candidate, k,
    rank() OVER (rivals ORDER BY silhouette DESC) AS silhouette_rank,
    rank() OVER (rivals ORDER BY davies_bouldin) AS davies_bouldin_rank,
    rank() OVER (rivals ORDER BY calinski_harabasz DESC) AS calinski_harabasz_rank,
    rank() OVER (rivals ORDER BY imbalance_ratio) AS imbalance_ratio_rank,
    tiny_warning, composite, shortlisted
FROM shortlist WINDOW rivals AS (PARTITION BY search_id, candidate)
"""

MODEL_SELECTION = f"""
WITH {_SHORTLIST_CTES}, finalists AS (
    SELECT search_id, candidate, k, silhouette,
        if(isfinite(mean_ari + min_ari) AND mean_ari >= 0.8 AND min_ari >= 0.6, 'PASS', 'WARNING') AS stability_status,
        {_RANK_SUM_EXPR} + rank() OVER (rivals ORDER BY if(isfinite(mean_ari), mean_ari, '-inf'::DOUBLE) DESC)
            + if(tiny_warning, 20, 0) + if(stability_status = 'PASS', 0, 15) AS fifths
    FROM shortlist WHERE shortlisted WINDOW rivals AS (PARTITION BY search_id)
), places AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY fifths, silhouette DESC,
        list_position(['STANDARD_RAW', 'LOG_STANDARD', 'ROBUST_RAW'], candidate) NULLS LAST, candidate, k) AS place
    FROM finalists
)
SELECT search_id, candidate, k, tiny_warning, stability_status, fifths / 5 AS selection_score,
    CASE WHEN place = 1 THEN 'SELECTED' WHEN shortlisted THEN 'SHORTLISTED' ELSE 'REJECTED' END AS selection_status
FROM shortlist LEFT JOIN places USING (search_id, candidate, k)
"""

SEARCH_GRID_ACCEPTANCE = """
WITH grid AS (
    SELECT candidate, k, candidate || '/' || k AS model, 100 * place + k AS place
    FROM (VALUES ('STANDARD_RAW', 1), ('LOG_STANDARD', 2), ('ROBUST_RAW', 3)) scalings(candidate, place),
        range(2, 11) sizes(k)
), logged AS (
    SELECT search_id, candidate, k, count(*) AS copies,
        bool_or((isnan(inertia) OR isnan(silhouette) OR isnan(davies_bouldin) OR isnan(calinski_harabasz)) IS NOT FALSE)
            AS failed
    FROM search_metrics GROUP BY ALL
), searches AS (
    SELECT search_id, sum(copies)::BIGINT AS metric_rows, sum(copies - 1)::BIGINT AS duplicate_rows,
        count(*) FILTER (model IS NULL) AS unknown_models,
        coalesce(list(model ORDER BY place) FILTER (copies IS NULL), []) AS missing_models,
        coalesce(list(model ORDER BY place) FILTER (failed AND model IS NOT NULL), []) AS failed_models
    FROM (SELECT * FROM (SELECT DISTINCT search_id FROM logged), grid) FULL JOIN logged USING (search_id, candidate, k)
    GROUP BY search_id
)
SELECT *, if(duplicate_rows + unknown_models + len(missing_models) + len(failed_models) = 0, 'PASS', 'FAIL') AS status
FROM searches
"""
