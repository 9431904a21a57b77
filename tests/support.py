"""Build small tables, run SQL over them and compare results."""

import inspect
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.sources.schemas import TABLE_SCHEMAS, ddl
from tillmark.sources.tables import create_local_dataframe

QUERY_MODULES = "lines customers measures clusters models deliveries handovers registries streams".split()


def queries_with_sql(*modules: str) -> dict[str, tuple[Callable, str]]:
    """Map query names to (function, SQL) for queries with a matching constant in their `_sql` module."""
    queries = {}
    for module in modules or QUERY_MODULES:
        statements = vars(import_module(f"tillmark.queries.{module}_sql"))
        for name, query in inspect.getmembers(
            import_module(f"tillmark.queries.{module}"), inspect.isfunction
        ):
            if name.upper() in statements and not name.startswith("_"):
                queries[name] = query, statements[name.upper()]
    return queries


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def line(
    invoice="1",
    customer="a",
    quantity=1,
    price="1.00",
    sold="2024-01-10",
    received=None,
    product="P",
    country="Norland",
    text="lamp",
) -> tuple:
    """Build an `invoice_lines` row. `received` defaults to the sale timestamp."""
    received = at(received or sold or "2024-01-10")
    return (
        invoice,
        product,
        text,
        quantity,
        at(sold),
        price and Decimal(price),
        customer,
        country,
        received,
    )


def customer(
    customer_id: str,
    recency: int | None,
    frequency: int | None,
    monetary,
    last="2024-06-01",
) -> tuple:
    """Build a `customer_rfm` row."""
    return (
        customer_id,
        at(last),
        recency,
        frequency,
        None if monetary is None else Decimal(str(monetary)),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, ddl(name))


def write_rows(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows of a declared table to one Parquet file. Requires an active SparkSession to parse the schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(ddl(name)))),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "**/*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(statement))


def executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is insensitive to floating-point noise."""
    arrow_table = _to_arrow(result)
    return _sort_rows(
        tuple(row.values())
        for row in arrow_table.select(columns or arrow_table.column_names).to_pylist()
    )


def _sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, unsorted_rows), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = rows(actual)
    expected_rows = _sort_rows(expected)
    mismatches = [
        (got, want)
        for got, want in zip(actual_rows, expected_rows)
        if not _is_close(got, want)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[:3]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that the column names, column types and rows match the SQL result."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, statement)
    assert actual_table.column_names == expected_table.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert_rows(actual_table, rows(expected_table))
