"""Test parsing, validation and ingestion of delivered CSV files against Python's CSV reader."""

import json
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import transform

from tests.brute_force import parse_csv, parse_number, parse_time
from tests.odd_tables import make_delivery_row, make_sale_record, make_sales_csv
from tests.support import assert_rows, rows, table, write_tables
from tillmark.functions.lines import EXCEPTION_CATEGORIES
from tillmark.plans.intake import ingest_store, run_export_rfm, run_ingest
from tillmark.queries import deliveries, streams
from tillmark.sources.deliveries import field_at, parse_files, split_records
from tillmark.sources.schemas import SALES_HEADER
from tillmark.sources.store import BatchStore

NUMERIC_COLUMNS = ("Quantity", "UnitPrice", "TransactionAmount")


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(tables) -> list[SimpleNamespace]:
    """Parse all delivered files and return them in arrival order."""
    all_files = [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{tables}/export_files.parquet").to_pylist()
    ]
    for file in all_files:
        file.header, file.records = parse_csv(file.file_bytes) or (None, None)
        file.complete = file.header is not None and set(file.required_columns) <= set(
            file.header
        )
        file.passes = file.complete and len(file.records) == file.expected_rows
        has_ids = file.header and "CustomerID" in file.header
        file.customers = (
            len({record["CustomerID"] for record in file.records} - {None})
            if has_ids
            else None
        )
    return sorted(all_files, key=lambda file: file.file_id)


def get_latest_files(
    files: list[SimpleNamespace], *datasets: str
) -> list[SimpleNamespace]:
    return [
        file
        for file in {file.file_path: file for file in files}.values()
        if file.dataset in datasets
    ]


def faults(record: dict) -> list[bool]:
    return [
        record["CustomerID"] is None,
        record["InvoiceNo"] is None,
        parse_time(record["InvoiceDate"]) is None,
        *((parse_number(record[name]) or 0) <= 0 for name in NUMERIC_COLUMNS),
        (record["InvoiceNo"] or "").strip().upper().startswith("C"),
    ]


def test_input_verification(spark, tables, files):
    def build_expected_row(file: SimpleNamespace) -> tuple:
        size = None if file.file_bytes is None else len(file.file_bytes)
        if file.header is None:
            return (
                file.file_id,
                size,
                *[None] * 5,
                {None: "MISSING", 0: "EMPTY"}.get(size, "UNREADABLE"),
            )
        required = set(file.required_columns)
        null_count = sum(
            record[name] is None
            for record in file.records
            for name in required & set(file.header)
        )
        status_flags = {
            "MISSING_COLUMNS": not file.complete,
            "ROW_MISMATCH": not file.passes,
            "CUSTOMER_MISMATCH": file.expected_customers not in (None, file.customers),
            "PASS": True,
        }
        stats = (
            len(file.records),
            len(file.header),
            file.customers,
            sorted(required - set(file.header)),
            null_count,
        )
        return file.file_id, size, *stats, next(filter(status_flags.get, status_flags))

    assert_rows(
        deliveries.export_input_verification(spark, tables),
        map(build_expected_row, files),
    )


def test_eligibility_checks(spark, tables, files):
    expected = []
    for file in (
        file for file in files if file.complete and file.dataset == "eligible"
    ):
        counts = [
            sum(rule_flags) for rule_flags in zip([0] * 7, *map(faults, file.records))
        ]
        expected.append(
            (
                file.file_id,
                len(file.records),
                *counts,
                "FAIL" if any(counts) else "PASS",
            )
        )
    assert_rows(deliveries.export_eligibility_checks(spark, tables), expected)


def test_schema_inference(spark, tables, files):
    patterns = {
        "empty": "",
        "integer": r"[+-]?\d+",
        "decimal": r"[+-]?\d+(\.\d+)?",
        "boolean": "(?i)true|false",
    }
    totals = defaultdict(list)
    for file in files:
        for name in file.header or ():
            values = [record[name] for record in file.records if record[name]]
            matches = (
                dtype
                for dtype in patterns
                if all(
                    re.fullmatch(patterns[dtype], value, re.ASCII) for value in values
                )
            )
            totals[file.dataset, name, next(matches, "text")].append(
                (1, len(values), len(file.records) - len(values))
            )
    expected = [(*key, *map(sum, zip(*counts))) for key, counts in totals.items()]
    assert_rows(deliveries.export_schema_inference(spark, tables), expected)


def test_exception_categories(spark, tables, files):
    file_ids = defaultdict(list)
    for file in (
        file for file in get_latest_files(files, "exceptions") if file.complete
    ):
        for record in file.records:
            flags = [
                str(record[name]).lower() == "true"
                for name in file.header
                if name.startswith("Is")
            ]
            is_set = dict(
                zip((name for name in file.header if name.startswith("Is")), flags)
            )
            cancelled = is_set["IsCancellation"]
            negative = is_set["IsNegativeQuantity"]
            index = [
                cancelled and negative,
                cancelled,
                negative,
                is_set["IsInvalidUnitPrice"],
                True,
            ].index(True)
            file_ids[list(EXCEPTION_CATEGORIES.values())[index]].append(file.file_id)
    ranking = sorted(file_ids, key=lambda name: (-len(file_ids[name]), name))
    expected = [
        (name, len(file_ids[name]), len(set(file_ids[name])), rank)
        for rank, name in enumerate(ranking, 1)
    ]
    assert_rows(deliveries.export_exception_categories(spark, tables), expected)


def test_ingest(spark, tables, files):
    parsers = {
        "InvoiceDate": parse_time,
        **dict.fromkeys(NUMERIC_COLUMNS, parse_number),
    }
    expected = [
        (
            file.file_id,
            record_no,
            file.dataset,
            *(parsers.get(name, lambda x: x)(record[name]) for name in SALES_HEADER),
        )
        for file in get_latest_files(files, "clean", "eligible")
        if file.passes
        for record_no, record in enumerate(file.records, 1)
    ]
    assert_rows(deliveries.export_ingest_job(spark, tables), expected)


def test_customer_rfm_from_files(spark, tables, files):
    purchases = defaultdict(list)
    for file in get_latest_files(files, "eligible"):
        matches_manifest = file.passes and file.expected_customers in (
            None,
            file.customers,
        )
        if matches_manifest and not any(any(faults(record)) for record in file.records):
            for record in file.records:
                purchases[record["CustomerID"]].append(record)
    last_purchase = {
        customer_id: max(parse_time(record["InvoiceDate"]) for record in records)
        for customer_id, records in purchases.items()
    }
    expected = [
        (
            customer_id,
            last_purchase[customer_id],
            (
                max(last_purchase.values()).date() - last_purchase[customer_id].date()
            ).days
            + 1,
            len({record["InvoiceNo"] for record in records}),
            sum(float(record["TransactionAmount"]) for record in records),
        )
        for customer_id, records in purchases.items()
    ]
    assert_rows(deliveries.export_rfm_job(spark, tables), expected)


def test_streaming_intake(spark, tables, files):
    expected = []
    for path, count in Counter(file.file_path for file in files).items():
        versions = [file for file in files if file.file_path == path]
        valid = [file for file in versions if file.passes]
        accepted = (
            (valid[-1].file_id, sha256(valid[-1].file_bytes).hexdigest())
            if valid
            else (None, None)
        )
        status = "CURRENT" if versions[-1].passes else "STALE" if valid else "REFUSED"
        expected.append((path, count, count - len(valid), *accepted, status))
    assert_rows(streams.stream_export_intake(spark, tables), expected)


def test_parser_matches_python_csv_on_random_input(spark):
    rng = random.Random(10)
    tokens = [
        "a",
        "b",
        "é",
        " ",
        "\\",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\0",
        "\N{LINE SEPARATOR}",
    ]
    headers = ["x,y,z\n", "x,y,z\n", ""]
    file_rows = [
        make_delivery_row(
            n, rng.choice(headers) + "".join(rng.choices(tokens, k=n % 14))
        )
        for n in range(3000)
    ]
    parsed = {file_id: parse_csv(data) for file_id, *_, data in file_rows}
    files_df = parse_files(table(spark, "export_files", file_rows))
    assert dict(rows(files_df, "file_id", "header")) == {
        file_id: result and result[0] for file_id, result in parsed.items()
    }
    values = transform("header", lambda _, index: field_at(index)).alias("values")
    records_df = split_records(files_df.filter("row_count > 0"), "header").select(
        "file_id", "record_no", values
    )
    expected = [
        (file_id, record_no, list(record.values()))
        for file_id, result in parsed.items()
        for record_no, record in enumerate(result[1] if result else (), 1)
    ]
    assert_rows(records_df, expected)


def test_rejected_file_is_recorded_with_all_failures(spark, tmp_path):
    file_rows = [
        make_delivery_row(1, make_sales_csv(make_sale_record())),
        make_delivery_row(
            2, make_sales_csv(make_sale_record("C1", quantity="0")), rows=3, customers=2
        ),
    ]
    run_export_rfm(
        spark, write_tables(tmp_path / "in", export_files=file_rows), str(tmp_path)
    )

    def read_json_output(name: str) -> list[dict]:
        return [
            json.loads(text)
            for part in (tmp_path / name).glob("*.json")
            for text in part.read_text().splitlines()
        ]

    [rejected], [baseline] = read_json_output("refused_files.json"), read_json_output(
        "input_baseline.json"
    )
    assert rejected["failures"] == [
        "ROW_MISMATCH",
        "CUSTOMER_MISMATCH",
        "INVALID_QUANTITY",
        "CANCELLATION_INVOICE",
    ]
    assert (baseline["row_count"], baseline["customers"]) == (1, 1)
    assert baseline["sha256"] == sha256(file_rows[0][-1]).hexdigest()


def test_ingest_from_directory_loads_each_file_once(spark, tmp_path: Path, monkeypatch):
    def write_input_file(name: str, invoice_no: str) -> None:
        (tmp_path / "in/files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in/files" / name).write_text(
            make_sales_csv(make_sale_record(invoice_no))
        )

    manifest = [
        (1, "north shop/files/a+b.csv", "clean", 1, None),
        (2, "b.csv", "eligible", 1, None),
    ]
    input_dir = write_tables(tmp_path / "in", delivery_manifest=manifest)
    output_dir = str(tmp_path / "out")
    write_input_file("north shop/files/a+b.csv", "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchStore, "commit", lambda *_: 1 / 0)
        run_ingest(spark, input_dir, output_dir)
    assert rows(run_ingest(spark, input_dir, output_dir), "invoice_no") == [("first",)]
    assert rows(
        ingest_store(spark, output_dir).read("quarantine"), "file_id", "reason"
    ) == [(2, "MISSING")]

    write_input_file("b.csv", "late")
    assert rows(run_ingest(spark, input_dir, output_dir), "invoice_no") == [
        ("first",),
        ("late",),
    ]
    write_input_file("b.csv", "resent")
    write_tables(
        tmp_path / "in",
        delivery_manifest=[*manifest, (3, "b.csv", "eligible", 1, None)],
    )
    assert rows(run_ingest(spark, input_dir, output_dir), "invoice_no") == [
        ("first",),
        ("resent",),
    ]
    assert rows(ingest_store(spark, output_dir).read("loaded"), "file_id") == [
        (1,),
        (2,),
        (3,),
    ]
