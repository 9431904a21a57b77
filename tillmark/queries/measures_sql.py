"""DuckDB SQL equivalents of `queries.measures`, run against views named after the input tables."""

VALID_CUSTOMERS_CTE = "valid AS (SELECT * FROM customer_rfm WHERE recency >= 0 AND frequency > 0 AND monetary > 0)"


def scored(table: str, within: str = "") -> str:
    """Build a subquery that adds the three quintile scores to `table` using window functions."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    r, f, m = (
        f"ceil(5 * row_number() OVER ({partition_clause} ORDER BY {name}, customer_id) / count(*) OVER ({partition_clause}))::BIGINT"
        for name in ("recency", "frequency", "monetary")
    )
    return f"""(
    SELECT *, 6 - {r} AS r_score, {f} AS f_score, {m} AS m_score,
        concat(r_score, f_score, m_score) AS rfm_score_string, r_score + f_score + m_score AS rfm_total_score
    FROM {table})"""


def flagged(table: str) -> str:
    """Build a subquery that adds IQR outlier flags to `table`.

    Values are multiplied by 100 so that all bounds are exact in floating point.
    """

    def build_outlier_expr(name: str) -> str:
        x = f"({name} * 100)::DOUBLE"
        q1, q3 = (f"quantile_cont({x}, {q}) OVER ()" for q in (0.25, 0.75))
        return f"{x} < {q1} - 1.5 * ({q3} - {q1}) OR {x} > {q3} + 1.5 * ({q3} - {q1}) AS {name}_outlier"

    return f"""(
    SELECT *, {build_outlier_expr("recency")}, {build_outlier_expr("frequency")}, {build_outlier_expr("monetary")},
        recency_outlier OR frequency_outlier OR monetary_outlier AS any_rfm_outlier
    FROM {table})"""


def _build_unpivot_cte(table: str) -> str:
    """Build a CTE that unpivots `table` to one row per customer and measure.

    A null placeholder row per measure ensures that every group exists, even for empty input.
    """
    return f"""long AS (
    SELECT variable, customer_id, x::DOUBLE AS x, (x * 100)::DOUBLE AS hundredths FROM (
        SELECT 'Recency' AS variable, customer_id, recency::DECIMAL(30, 2) AS x FROM {table}
        UNION ALL SELECT 'Frequency', customer_id, frequency FROM {table}
        UNION ALL SELECT 'Monetary', customer_id, monetary FROM {table}
        UNION ALL SELECT unnest(['Recency', 'Frequency', 'Monetary']), NULL, NULL))"""


_IQR_FENCES_CTE = """fences AS (
    SELECT variable, quantile_cont(hundredths, 0.25) AS low, quantile_cont(hundredths, 0.75) AS high,
        low - 1.5 * (high - low) AS floor, high + 1.5 * (high - low) AS ceiling
    FROM long GROUP BY variable)"""

_SKEWNESS_EXPR = (
    "CASE WHEN count(x) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END"
)

_SCALED_FEATURE_CTES = f"""{VALID_CUSTOMERS_CTE}, {_build_unpivot_cte("valid")}, inputs AS (
    SELECT candidate, variable, customer_id, if(candidate = 'LOG_STANDARD', ln(1 + x), x) AS x
    FROM (SELECT *, unnest(['STANDARD_RAW', 'LOG_STANDARD', 'ROBUST_RAW']) AS candidate FROM long)
), fitted AS (
    SELECT candidate, variable, if(candidate = 'ROBUST_RAW' OR min(x) = max(x), median(x), avg(x)) AS center,
        if(candidate = 'ROBUST_RAW', quantile_cont(x, 0.75) - quantile_cont(x, 0.25), stddev_pop(x)) AS spread
    FROM inputs GROUP BY candidate, variable
), scaled AS (
    SELECT candidate, variable, customer_id, (x - center) / if(spread = 0, 1, spread) AS x
    FROM inputs JOIN fitted USING (candidate, variable)
)"""

RFM_SCORES = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT customer_id, r_score, f_score, m_score, rfm_score_string, rfm_total_score FROM {scored("valid")}
"""

RFM_SCORE_DISTRIBUTION = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT r_score, f_score, m_score, count(*) AS customers FROM {scored("valid")} GROUP BY ALL
"""

RFM_OUTLIER_FLAGS = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT customer_id, recency_outlier, frequency_outlier, monetary_outlier, any_rfm_outlier FROM {flagged("valid")}
"""

RFM_OUTLIER_SUMMARY = f"""
WITH {VALID_CUSTOMERS_CTE}, {_build_unpivot_cte("valid")}, {_IQR_FENCES_CTE}, counts AS (
    SELECT variable, low / 100 AS q1, high / 100 AS q3, (high - low) / 100 AS iqr,
        floor / 100 AS lower_limit, ceiling / 100 AS upper_limit,
        count(*) FILTER (hundredths < floor OR hundredths > ceiling) AS flagged_customers
    FROM long JOIN fences USING (variable) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Any_RFM_Outlier' AS variable, count(*) FILTER (any_rfm_outlier) AS flagged_customers FROM {flagged("valid")}
)
SELECT *, 100 * flagged_customers / (SELECT nullif(count(*), 0) FROM valid) AS flagged_rate_percent FROM counts
"""

RFM_DISTRIBUTION_SUMMARY = f"""
WITH {_build_unpivot_cte("customer_rfm")}
SELECT variable, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    {_SKEWNESS_EXPR} AS skewness, quantile_cont(x, 0.9) AS q90, quantile_cont(x, 0.95) AS q95,
    quantile_cont(x, 0.99) AS q99, quantile_cont(x, 0.999) AS q999, count(customer_id) - count(x) AS missing_count,
    count(*) FILTER (x < 0 OR x = 0 AND variable != 'Recency') AS invalid_count
FROM long GROUP BY variable
"""

RFM_SPEARMAN_MATRIX = f"""
WITH {VALID_CUSTOMERS_CTE}, {_build_unpivot_cte("valid")}, ranks AS (
    SELECT variable, list_position(['Recency', 'Frequency', 'Monetary'], variable) AS place, customer_id,
        if(x IS NULL, NULL, rank() OVER (PARTITION BY variable ORDER BY x)
            + (count(*) OVER (PARTITION BY variable, x) - 1) / 2) AS rank
    FROM long
), pairs AS (
    SELECT a.variable AS variable1, b.variable AS variable2, a.place AS place1, b.place AS place2,
        if(min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank), corr(a.rank, b.rank), NULL) AS spearman
    FROM ranks a JOIN ranks b ON a.customer_id IS NOT DISTINCT FROM b.customer_id GROUP BY ALL
)
SELECT variable1, variable2, spearman, spearman IS NOT NULL AND 1 = row_number() OVER (
    ORDER BY place1 < place2 DESC, round(abs(spearman), 12) DESC NULLS LAST, place1, place2) AS is_strongest
FROM pairs
"""

RFM_HISTOGRAMS = f"""
WITH {VALID_CUSTOMERS_CTE}, {_build_unpivot_cte("valid")}, scales AS (
    SELECT variable, unnest(['raw', 'log']) AS value_scale, unnest([x, ln(1 + x)]) AS x FROM long WHERE x IS NOT NULL
), ranges AS (
    SELECT variable, value_scale, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        (max(x) + if(min(x) = max(x), 0.5, 0) - low) / 50 AS width
    FROM scales GROUP BY variable, value_scale
), filled AS (
    SELECT variable, value_scale, least(49, floor((x - low) / width + 1e-9)) AS bin_no, count(*) AS n
    FROM scales JOIN ranges USING (variable, value_scale) GROUP BY ALL
)
SELECT variable, value_scale, bin_no::INTEGER AS bin_no, low + bin_no * width AS bin_start,
    bin_start + width AS bin_end, coalesce(n, 0) AS customers
FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges) LEFT JOIN filled USING (variable, value_scale, bin_no)
"""

RFM_BOX_PLOTS = f"""
WITH {VALID_CUSTOMERS_CTE}, {_build_unpivot_cte("valid")}, {_IQR_FENCES_CTE}, boxes AS (
    SELECT variable, low, high, median(x) AS median_value,
        least(low, min(hundredths) FILTER (hundredths >= floor)) AS bottom,
        greatest(high, max(hundredths) FILTER (hundredths <= ceiling)) AS top
    FROM long JOIN fences USING (variable) GROUP BY variable, low, high
)
SELECT variable, low / 100 AS q1, median_value, high / 100 AS q3, bottom / 100 AS whisker_low,
    top / 100 AS whisker_high, count(*) FILTER (hundredths < bottom) AS fliers_low,
    count(*) FILTER (hundredths > top) AS fliers_high
FROM long JOIN boxes USING (variable) GROUP BY ALL
"""

MONETARY_CONCENTRATION = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT customer_id, row_number() OVER ranking AS customer_rank, recency, frequency, monetary::DOUBLE AS monetary,
    100 * valid.monetary::DOUBLE / sum(valid.monetary) OVER () AS monetary_share_percent,
    100 * (sum(valid.monetary) OVER ranking)::DOUBLE / sum(valid.monetary) OVER () AS cumulative_share_percent,
    100 * customer_rank / count(*) OVER () AS customer_percent, customer_rank <= 50 AS in_top_50
FROM valid WINDOW ranking AS (ORDER BY valid.monetary DESC, customer_id)
"""

TOP_DECILE_PROFILE = f"""
WITH {VALID_CUSTOMERS_CTE}, grouped AS (
    SELECT *, if(row_number() OVER (ORDER BY monetary DESC, customer_id) <= ceil(count(*) OVER () / 10),
        'TOP_10_PERCENT', 'REST') AS customer_group
    FROM valid
)
SELECT customer_group, count(*) AS customers, sum(monetary)::DOUBLE AS total_monetary,
    100 * total_monetary / sum(sum(monetary)) OVER () AS monetary_share_percent, min(monetary)::DOUBLE AS min_monetary,
    median(recency) AS median_recency, median(frequency) AS median_frequency
FROM grouped GROUP BY customer_group
"""

SCORE_PROFILE = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT r_score, f_score, m_score, count(*) AS customers, median(recency) AS median_recency,
    median(frequency) AS median_frequency, median(monetary::DOUBLE) AS median_monetary,
    sum(monetary)::DOUBLE AS total_monetary, 100 * total_monetary / sum(sum(monetary)) OVER () AS monetary_share_percent
FROM {scored("valid")} GROUP BY r_score, f_score, m_score
"""

SCORE_MEDIAN_MATRIX = f"""
WITH {VALID_CUSTOMERS_CTE}
SELECT r_score, {", ".join(f"median(monetary::DOUBLE) FILTER (f_score = {f}) AS f{f}" for f in range(1, 6))}
FROM {scored("valid")} GROUP BY r_score
"""

SCALING_CANDIDATES = f"""
WITH {_SCALED_FEATURE_CTES}
SELECT candidate, customer_id, max(x) FILTER (variable = 'Recency') AS recency_scaled,
    max(x) FILTER (variable = 'Frequency') AS frequency_scaled, max(x) FILTER (variable = 'Monetary') AS monetary_scaled
FROM scaled WHERE customer_id IS NOT NULL GROUP BY ALL
"""

SCALING_COMPARISON = f"""
WITH {_SCALED_FEATURE_CTES}, described AS (
    SELECT candidate, variable || '_Scaled' AS feature, count(customer_id) AS customers,
        count(customer_id) FILTER (x IS NULL OR isnan(x)) AS missing_count,
        count(*) FILTER (isinf(x)) AS infinite_count, avg(x) AS mean_value, median(x) AS median_value,
        stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value, {_SKEWNESS_EXPR} AS skewness
    FROM scaled GROUP BY candidate, variable
)
SELECT candidate, feature, customers, missing_count, infinite_count,
    if(abs(COLUMNS('_value|skewness')) < 1e-9, 0, COLUMNS('_value|skewness'))
FROM described
"""
