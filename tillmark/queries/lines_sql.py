"""DuckDB SQL equivalents of `queries.lines`, run against views named after the source tables."""

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
IS_CANCELLED_EXPR = r"coalesce(regexp_matches(invoice_no, '^[\s\p{Z}]*[Cc]'), false)"

# Shared CTEs: deduplicated lines and their clean, eligible and exception subsets.
LINE_CTES = f"""
merged AS (
    SELECT {LINE_COLUMNS}, count(*) AS copies, min(received_at) AS first_received_at FROM invoice_lines GROUP BY ALL
), lines AS (
    SELECT *,
        quantity::DECIMAL(20, 0) * unit_price AS amount,
        coalesce(strftime(invoice_date, '%Y-%m'), 'NaT') AS invoice_month,
        {IS_CANCELLED_EXPR} AS is_cancellation,
        coalesce(quantity < 0, false) AS is_negative_quantity,
        coalesce(unit_price <= 0, true) AS is_invalid_unit_price,
        coalesce(quantity > 0 AND unit_price > 0, false) AND NOT is_cancellation AS is_clean,
        is_clean AND customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL AS is_eligible
    FROM merged
), clean AS (
    SELECT * FROM lines WHERE is_clean
), eligible AS (
    SELECT * FROM lines WHERE is_eligible
), exceptions AS (
    SELECT *,
        CASE WHEN is_cancellation AND is_negative_quantity THEN 1 WHEN is_cancellation THEN 2
             WHEN is_negative_quantity THEN 3 WHEN is_invalid_unit_price THEN 4 ELSE 5 END AS category_no,
        ['Cancellation + negative quantity', 'Cancellation without negative quantity',
         'Negative quantity without cancellation', 'Invalid price only', 'Other exception'
        ][category_no] AS exception_category
    FROM lines WHERE NOT is_clean
), invoices AS (
    SELECT customer_id, invoice_no, sum(amount) AS value, count(DISTINCT stock_code) AS unique_products,
        sum(quantity)::BIGINT AS total_quantity
    FROM eligible GROUP BY ALL
)"""

SALES_AGGREGATES = """count(*) AS line_rows, count(DISTINCT invoice_no) AS unique_invoices,
    count(DISTINCT customer_id) AS unique_customers, sum(amount)::DOUBLE AS revenue"""

LINE_QUALITY_AUDIT = f"""
WITH counts AS (
    SELECT count(*) AS total_rows,
        {", ".join(f"count(*) - count({name}) AS null_{name}" for name in LINE_COLUMNS.split(", "))},
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {LINE_COLUMNS} FROM invoice_lines)) AS duplicate,
        count(*) FILTER ({IS_CANCELLED_EXPR}) AS cancellation,
        count(*) FILTER (quantity < 0) AS negative_quantity,
        count(*) FILTER (quantity = 0) AS zero_quantity,
        count(*) FILTER (unit_price IS NULL OR unit_price <= 0) AS invalid_unit_price
    FROM invoice_lines
)
SELECT check_name, failed_rows, total_rows, 100 * failed_rows / nullif(total_rows, 0) AS failed_percent
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows)
"""

DUPLICATE_LINE_REPORT = f"""
SELECT {LINE_COLUMNS}, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    (count(*) - 1) * quantity::DOUBLE * unit_price AS surplus_amount
FROM invoice_lines GROUP BY {LINE_COLUMNS} HAVING count(*) > 1
"""

CLEAN_TRANSACTIONS_JOB = f"""
WITH {LINE_CTES}
SELECT {LINE_COLUMNS}, amount::DECIMAL(23, 2) AS transaction_amount, copies,
    is_cancellation, is_negative_quantity, is_invalid_unit_price, is_clean, is_eligible
FROM lines
"""

MONTHLY_TRENDS = f"""
WITH {LINE_CTES}
SELECT invoice_month, {SALES_AGGREGATES},
    row_number() OVER (ORDER BY sum(amount) DESC, invoice_month) = 1 AS is_peak,
    row_number() OVER (ORDER BY sum(amount), invoice_month) = 1 AS is_low
FROM clean GROUP BY invoice_month
"""

MONTHLY_TRENDS_REFRESH = f"""
WITH {LINE_CTES}, marked AS (
    SELECT *, first_received_at >= (SELECT date_trunc('month', max(received_at)) FROM invoice_lines) AS is_new
    FROM clean
)
SELECT invoice_month, {SALES_AGGREGATES}, (sum(amount) FILTER (NOT is_new))::DOUBLE AS previous_revenue,
    CASE WHEN bool_and(is_new) THEN 'INSERTED' WHEN bool_or(is_new) THEN 'UPDATED' ELSE 'UNCHANGED' END AS change_type
FROM marked GROUP BY invoice_month
"""

COUNTRY_CONTRIBUTION = f"""
WITH {LINE_CTES}, countries AS (SELECT country, {SALES_AGGREGATES} FROM clean WHERE country IS NOT NULL GROUP BY country)
SELECT country, revenue, unique_invoices, unique_customers, line_rows,
    row_number() OVER ranking AS revenue_rank,
    100 * revenue / sum(revenue) OVER () AS revenue_share_percent,
    100 * sum(revenue) OVER ranking / sum(revenue) OVER () AS cumulative_share_percent,
    revenue_rank <= 15 AS in_top_15
FROM countries WINDOW ranking AS (ORDER BY revenue DESC, country)
"""

INVOICE_SUMMARY = f"""
WITH {LINE_CTES}
SELECT customer_id, invoice_no, value::DOUBLE AS invoice_value, unique_products, total_quantity FROM invoices
"""

PURCHASE_BEHAVIOR_SUMMARY = f"""
WITH {LINE_CTES}, hundredths AS (
    SELECT 'InvoiceValue' AS metric, (value * 100)::DOUBLE AS x FROM invoices
    UNION ALL SELECT 'UniqueProducts', unique_products * 100 FROM invoices
    UNION ALL SELECT 'CustomerInvoices', count(*) * 100 FROM invoices GROUP BY customer_id
    UNION ALL SELECT unnest(['InvoiceValue', 'UniqueProducts', 'CustomerInvoices']), NULL
), boxes AS (
    SELECT metric, quantile_cont(x, 0.25) AS low, quantile_cont(x, 0.75) AS high FROM hundredths GROUP BY metric
)
SELECT metric, count(x) AS value_count, avg(x) / 100 AS mean_value, median(x) / 100 AS median_value,
    low / 100 AS q1, high / 100 AS q3, max(x) / 100 AS max_value,
    count(*) FILTER (x < low - 1.5 * (high - low) OR x > high + 1.5 * (high - low)) AS flier_count
FROM hundredths JOIN boxes USING (metric) GROUP BY metric, low, high
"""

PURCHASE_BOX_PLOTS = f"""
WITH {LINE_CTES}, hundredths AS (
    SELECT 'InvoiceValue' AS metric, (value * 100)::DOUBLE AS x FROM invoices
    UNION ALL SELECT 'CustomerInvoices', count(*) * 100 FROM invoices GROUP BY customer_id
    UNION ALL SELECT unnest(['InvoiceValue', 'CustomerInvoices']), NULL
), boxes AS (
    SELECT metric, quantile_cont(x, 0.25) AS low, quantile_cont(x, 0.75) AS high FROM hundredths GROUP BY metric
), whiskers AS (
    SELECT metric, low, high, least(low, min(x) FILTER (x >= low - 1.5 * (high - low))) AS bottom,
        greatest(high, max(x) FILTER (x <= high + 1.5 * (high - low))) AS top
    FROM hundredths JOIN boxes USING (metric) GROUP BY metric, low, high
)
SELECT metric, low / 100 AS q1, median(x) / 100 AS median_value, high / 100 AS q3,
    bottom / 100 AS whisker_low, top / 100 AS whisker_high,
    count(*) FILTER (x < bottom) AS fliers_low, count(*) FILTER (x > top) AS fliers_high
FROM hundredths JOIN whiskers USING (metric) GROUP BY metric, low, high, bottom, top
"""

INVOICE_VALUE_HISTOGRAM = f"""
WITH {LINE_CTES}, cents AS (
    SELECT (value * 100)::HUGEINT AS x FROM invoices
), bins AS (
    SELECT unnest(range(60))::INTEGER AS bin_no,
        min(x) - if(min(x) = max(x), 50, 0) AS low, max(x) + if(min(x) = max(x), 50, 0) AS high
    FROM cents HAVING count(*) > 0
)
SELECT bin_no, (low + bin_no * (high - low) / 60) / 100 AS bin_start,
    (low + (bin_no + 1) * (high - low) / 60) / 100 AS bin_end, count(x) AS invoices
FROM bins LEFT JOIN cents ON bin_no = least(59, (x - low) * 60 // (high - low))
GROUP BY bin_no, low, high
"""

EXCEPTION_MONTHLY_PROFILE = f"""
WITH {LINE_CTES}
SELECT invoice_month, exception_category, count(*) AS line_rows FROM exceptions GROUP BY ALL
"""

EXCEPTION_MONTHLY_MATRIX = f"""
WITH {LINE_CTES}
SELECT invoice_month,
    count(*) FILTER (category_no = 1) AS cancellation_negative,
    count(*) FILTER (category_no = 2) AS cancellation_only,
    count(*) FILTER (category_no = 3) AS negative_only,
    count(*) FILTER (category_no = 4) AS invalid_price_only,
    count(*) FILTER (category_no = 5) AS other_exception,
    count(*) AS total_rows
FROM exceptions GROUP BY invoice_month
"""

EXCEPTION_CATEGORY_TOTALS = f"""
WITH {LINE_CTES}
SELECT exception_category, count(*) AS line_rows,
    row_number() OVER (ORDER BY count(*) DESC, exception_category) AS category_rank
FROM exceptions GROUP BY exception_category
"""

EXCEPTIONS_BY_COUNTRY = f"""
WITH {LINE_CTES}, sizes AS (SELECT country, count(*) AS all_rows FROM lines GROUP BY country)
SELECT country, exception_category, count(*) AS line_rows, count(DISTINCT invoice_no) AS unique_invoices,
    100 * count(*) / all_rows AS rate_percent
FROM exceptions JOIN sizes USING (country) GROUP BY country, exception_category, all_rows
"""

EXCEPTIONS_BY_PRODUCT = f"""
WITH {LINE_CTES}, sizes AS (
    SELECT stock_code, count(*) AS all_rows FROM lines GROUP BY stock_code
), categories AS (
    SELECT stock_code, category_no, exception_category, count(*) AS n, sum(least(quantity, 0)) AS returned
    FROM exceptions GROUP BY ALL
)
SELECT stock_code, sum(n)::BIGINT AS exception_rows, 100 * sum(n) / all_rows AS rate_percent,
    -sum(returned)::BIGINT AS returned_quantity,
    first(exception_category ORDER BY n DESC, category_no) AS main_category,
    row_number() OVER (ORDER BY sum(n) DESC, stock_code) AS product_rank
FROM categories JOIN sizes USING (stock_code) GROUP BY stock_code, all_rows
"""
