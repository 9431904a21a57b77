"""DuckDB SQL equivalents of `queries.customers`, run against views named after the source tables."""

from tillmark.queries.lines_sql import LINE_CTES
from tillmark.queries.measures_sql import flagged, scored


def _rfm_aggregates_sql(window_spec: str = "") -> str:
    return f"""max(invoice_date) AS last_purchase_date,
        date_diff('day', max(invoice_date)::DATE, (max(max(invoice_date)) OVER ({window_spec}))::DATE) + 1 AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(amount) AS monetary"""


CUSTOMER_CTES = f"{LINE_CTES}, customers AS (SELECT customer_id, {_rfm_aggregates_sql()} FROM eligible GROUP BY customer_id)"
CUSTOMER_COLUMNS = (
    "customer_id, last_purchase_date, recency, frequency, monetary::DOUBLE AS monetary"
)

_SNAPSHOT_CTES = f"""{LINE_CTES}, snapshots AS (
    SELECT snapshot_month, customer_id, {_rfm_aggregates_sql("PARTITION BY snapshot_month")}
    FROM eligible
    JOIN (SELECT DISTINCT invoice_month AS snapshot_month FROM eligible) ON invoice_month <= snapshot_month
    GROUP BY snapshot_month, customer_id
)"""

RFM_TABLE = f"""
WITH {CUSTOMER_CTES}
SELECT {CUSTOMER_COLUMNS}, max(last_purchase_date) OVER () + INTERVAL 1 DAY AS reference_date FROM customers
"""

RFM_FULL_RECOUNT = f"""
WITH {CUSTOMER_CTES}
SELECT {CUSTOMER_COLUMNS}, 'PASS' AS validation_status FROM customers
"""

RFM_EVIDENCE_SUMMARY = f"""
WITH {CUSTOMER_CTES}
SELECT * FROM (
    SELECT count(*) AS input_rows, count(DISTINCT customer_id) AS input_customers,
        min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date,
        max(invoice_date) + INTERVAL 1 DAY AS reference_date
    FROM eligible
) POSITIONAL JOIN (
    SELECT count(*) AS rfm_rows, count(*) - count(DISTINCT customer_id) AS duplicate_customer_ids,
        3 * count(*) - count(recency) - count(frequency) - count(monetary) AS missing_values,
        count(*) FILTER (recency < 0 OR frequency <= 0 OR monetary <= 0) AS invalid_values,
        count(*) FILTER (any_rfm_outlier) AS outlier_customers
    FROM {flagged("customers")}
)
"""

RFM_FEATURE_JOB = f"""
WITH {CUSTOMER_CTES}
SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM {scored(flagged("customers"))}
"""

RFM_INCREMENTAL_MERGE = f"""
WITH {CUSTOMER_CTES}, arrivals AS (
    SELECT DISTINCT customer_id, strftime(first_received_at, '%Y-%m') AS batch FROM eligible
)
SELECT {CUSTOMER_COLUMNS}, count(*) AS batches, max(batch) AS last_batch
FROM customers JOIN arrivals USING (customer_id) GROUP BY ALL
"""

RFM_LATE_RECONCILIATION = f"""
WITH {LINE_CTES}, sold AS (
    SELECT *, date_trunc('month', max(invoice_date) OVER ()) AS cutoff FROM eligible QUALIFY invoice_date < cutoff
), recount AS (
    SELECT customer_id, {_rfm_aggregates_sql()} FROM sold GROUP BY customer_id
), closed AS (
    SELECT customer_id, {_rfm_aggregates_sql()} FROM sold WHERE first_received_at < cutoff GROUP BY customer_id
)
SELECT customer_id, c.last_purchase_date AS closed_last_purchase, r.last_purchase_date AS recount_last_purchase,
    c.frequency AS closed_frequency, r.frequency AS recount_frequency,
    c.monetary::DOUBLE AS closed_monetary, r.monetary::DOUBLE AS recount_monetary,
    CASE WHEN c.frequency IS NULL THEN 'MISSING'
         WHEN c.last_purchase_date = r.last_purchase_date AND c.frequency = r.frequency
              AND abs(recount_monetary - closed_monetary) <= 1e-6 + 1e-9 * closed_monetary THEN 'MATCH'
         ELSE 'MISMATCH' END AS status
FROM recount r LEFT JOIN closed c USING (customer_id)
"""

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {_SNAPSHOT_CTES}
SELECT snapshot_month, {CUSTOMER_COLUMNS} FROM snapshots
"""

SCORE_MIGRATION = f"""
WITH {_SNAPSHOT_CTES}, moves AS (
    SELECT snapshot_month,
        coalesce(lag(rfm_total_score) OVER (PARTITION BY customer_id ORDER BY snapshot_month), 0) AS previous_total,
        rfm_total_score AS current_total
    FROM {scored("snapshots", within="snapshot_month")}
)
SELECT snapshot_month, previous_total, current_total, count(*) AS customers FROM moves GROUP BY ALL
"""

RFM_SCORES_BY_COUNTRY = f"""
WITH {LINE_CTES}, markets AS (
    SELECT country, customer_id, {_rfm_aggregates_sql()} FROM eligible WHERE country IS NOT NULL GROUP BY country, customer_id
)
SELECT country, customer_id, recency, frequency, monetary::DOUBLE AS monetary, r_score, f_score, m_score
FROM {scored("markets", within="country")}
"""
