"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that also write tables accept an `output_dir`, which defaults to a new path under the
session's `spark.checkpoint.dir`. Each module has a companion `<module>_sql.py` with equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
