"""DuckDB SQL equivalents of `queries.deliveries` where expressible, run against views named after the source tables."""

EXPORT_CHECKSUM_REPORT = """
SELECT file_path, count(*) AS deliveries,
    first(sha256(file_bytes) ORDER BY file_id) AS sha256_before,
    last(sha256(file_bytes) ORDER BY file_id) AS sha256_after,
    first(octet_length(file_bytes) ORDER BY file_id) AS size_before,
    last(octet_length(file_bytes) ORDER BY file_id) AS size_after,
    coalesce(sha256_before = sha256_after, false) AS unchanged
FROM export_files GROUP BY file_path
"""
