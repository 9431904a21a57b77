"""DuckDB SQL equivalents of `queries.models`, run against views named after the input tables.

Only queries that can be expressed in SQL are included.
"""

from tillmark.queries.clusters_sql import (
    COORDINATE_COLUMNS,
    FINITE_FEATURES_FILTER,
    POINTS_CTE,
    squared,
)

ASSIGNMENT_CTES = f"""{POINTS_CTE}, centers AS (
    SELECT candidate, k, cluster_id, {COORDINATE_COLUMNS} FROM model_centers WHERE {FINITE_FEATURES_FILTER}
), assigned AS (
    SELECT candidate, k, customer_id, cluster_id, {squared("p", "c")} AS squared_distance, p.x, p.y, p.z
    FROM points p JOIN centers c USING (candidate)
    QUALIFY row_number() OVER (PARTITION BY candidate, k, customer_id ORDER BY squared_distance, cluster_id) = 1
)"""

NEAREST_CENTER_ASSIGNMENT = f"""
WITH {ASSIGNMENT_CTES}
SELECT candidate, k, customer_id, cluster_id, squared_distance FROM assigned
"""
