"""DuckDB SQL equivalents of `queries.handovers`, run against views named after the source tables."""

from tillmark.queries.lines_sql import IS_CANCELLED_EXPR
from tillmark.queries.measures_sql import scored

_FAILURE_CONDITIONS = {
    **{
        name.upper(): f"{name} IS NULL"
        for name in ("customer_id", "invoice_no", "invoice_date")
    },
    **{
        name.upper(): f"coalesce({name} <= 0, true)"
        for name in ("quantity", "unit_price", "transaction_amount")
    },
    "CANCELLATION": IS_CANCELLED_EXPR,
}


def _build_customers_cte(condition: str) -> str:
    return f"""customers AS (
    SELECT handover_id, customer_id, max(invoice_date) AS last_purchase_date,
        (max(max(invoice_date)) OVER (PARTITION BY handover_id))::DATE - max(invoice_date)::DATE + 1 AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(transaction_amount) AS monetary
    FROM handover_lines WHERE {condition} GROUP BY handover_id, customer_id)"""


HANDOVER_FEATURE_JOB = f"""
WITH judged AS (
    SELECT handover_id, count(l.handover_id) AS input_rows, list_filter([
        if(input_rows = 0, 'NO_LINES', NULL),
        if(input_rows != expected_rows, 'ROWS', NULL),
        if(count(DISTINCT customer_id) != expected_customers, 'CUSTOMERS', NULL),
        {", ".join(f"if(input_rows > 0 AND bool_or({condition}), '{name}', NULL)" for name, condition in _FAILURE_CONDITIONS.items())}
    ], lambda failure: failure IS NOT NULL) AS failures
    FROM handovers LEFT JOIN handover_lines l USING (handover_id)
    GROUP BY handover_id, expected_rows, expected_customers
), {_build_customers_cte("handover_id IN (SELECT handover_id FROM judged WHERE len(failures) = 0)")}, measures AS (
    SELECT *, thousandths / 1000 AS x, ln(1 + thousandths / 1000) AS y FROM (
        SELECT handover_id, customer_id, unnest([1, 2, 3]) AS measure,
            unnest([recency * 1000, frequency * 1000, (monetary * 1000)::DOUBLE]) AS thousandths
        FROM customers)
), fitted AS (
    SELECT handover_id, customer_id, thousandths, x - median(x) OVER w AS centered,
        quantile_cont(thousandths, 0.25) OVER w AS q1, quantile_cont(thousandths, 0.75) OVER w AS q3,
        if(min(x) OVER w = max(x) OVER w, 0,
            abs(x - avg(x) OVER w) / stddev_pop(x) OVER w + abs(y - avg(y) OVER w) / stddev_pop(y) OVER w) AS standard
    FROM measures WINDOW w AS (PARTITION BY handover_id, measure)
), spread AS (
    SELECT handover_id,
        count(DISTINCT customer_id) FILTER (thousandths NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))
            AS outlier_customers,
        sum(standard + abs(centered) / if(q1 = q3, 1, (q3 - q1) / 1000)) AS scaled_magnitude
    FROM fitted GROUP BY handover_id
), spend AS (
    SELECT handover_id, count(*) AS customers, sum(monetary::DOUBLE * rfm_total_score) AS scored_spend
    FROM {scored("customers", "handover_id")} GROUP BY handover_id
)
SELECT handover_id, input_rows, failures, customers, outlier_customers, scored_spend, scaled_magnitude
FROM judged LEFT JOIN spend USING (handover_id) LEFT JOIN spread USING (handover_id)
"""

HANDOVER_RECOUNT = f"""
WITH {_build_customers_cte(f"NOT ({' OR '.join(_FAILURE_CONDITIONS.values())})")}, compared AS (
    SELECT handover_id, customer_id, c.last_purchase_date, c.recency, c.frequency, c.monetary::DOUBLE AS monetary,
        count(d.handover_id) AS declared_rows, list_filter([
            if(bool_or(d.last_purchase_date IS DISTINCT FROM c.last_purchase_date), 'last_purchase_date', NULL),
            if(bool_or(d.recency IS DISTINCT FROM c.recency), 'recency', NULL),
            if(bool_or(d.frequency IS DISTINCT FROM c.frequency), 'frequency', NULL),
            if(bool_or((abs(d.monetary - c.monetary) <= 1e-6 + 1e-9 * c.monetary) IS NOT TRUE), 'monetary', NULL)
        ], lambda name: name IS NOT NULL) AS differing
    FROM customers c FULL JOIN handover_customers d USING (handover_id, customer_id) GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT * REPLACE (if(declared_rows = 0 OR frequency IS NULL, [], differing) AS differing),
    CASE WHEN declared_rows = 0 THEN 'MISSING' WHEN frequency IS NULL THEN 'UNKNOWN'
         WHEN len(differing) > 0 THEN 'MISMATCH' WHEN declared_rows > 1 THEN 'REPEATED' ELSE 'MATCH' END AS status
FROM compared
"""
