"""DuckDB SQL for the final results of `queries.streams`, run against views named after the input tables."""

from tillmark.queries.customers_sql import CUSTOMER_COLUMNS, CUSTOMER_CTES
from tillmark.queries.lines_sql import (
    IS_CANCELLED_EXPR,
    LINE_COLUMNS,
    LINE_CTES,
    SALES_AGGREGATES,
)
from tillmark.queries.models_sql import ASSIGNMENT_CTES

STREAM_CLEAN_LINES = f"""
WITH {LINE_CTES}
SELECT {LINE_COLUMNS}, amount::DECIMAL(23, 2) AS transaction_amount, if(is_clean, 'clean', 'exception') AS route, is_eligible
FROM lines
"""

STREAM_CUSTOMER_RFM = f"""
WITH {CUSTOMER_CTES}
SELECT {CUSTOMER_COLUMNS} FROM customers
"""

STREAM_MONTHLY_TRENDS = f"""
WITH {LINE_CTES}
SELECT invoice_month, country, {SALES_AGGREGATES} FROM clean WHERE country IS NOT NULL GROUP BY invoice_month, country
"""

STREAM_DAILY_EXCEPTIONS = f"""
SELECT received_at::DATE AS delivery_date, count(*) AS line_rows,
    count(*) FILTER ({IS_CANCELLED_EXPR}) AS cancellation_rows,
    count(*) FILTER (quantity < 0) AS negative_quantity_rows,
    count(*) FILTER (coalesce(unit_price, 0) <= 0) AS invalid_price_rows,
    count(*) - count(customer_id) AS guest_rows,
    count(*) FILTER (date_diff('month', invoice_date, received_at) > 0) AS late_rows,
    100 * count(*) FILTER ({IS_CANCELLED_EXPR} OR coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0) / count(*)
        AS exception_percent
FROM invoice_lines GROUP BY delivery_date
"""

STREAM_SEGMENT_SCORING = f"""
WITH {ASSIGNMENT_CTES}
SELECT candidate, k, cluster_id, count(customer_id) AS customers, coalesce(sum(squared_distance), 0) AS inertia,
    sqrt((avg(a.x) - c.x) ** 2 + (avg(a.y) - c.y) ** 2 + (avg(a.z) - c.z) ** 2) AS center_drift,
    100 * customers < sum(count(customer_id)) OVER (PARTITION BY candidate, k) AS tiny_warning
FROM centers c LEFT JOIN assigned a USING (candidate, k, cluster_id) GROUP BY candidate, k, cluster_id, c.x, c.y, c.z
"""
