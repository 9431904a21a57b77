"""Tests that compare till file parsing against a character-by-character reference parser."""

import random
import re
from datetime import datetime
from itertools import product
from math import isfinite
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.faults import stopped_at_commit
from tests.odd_tables import EDGE_CASE_TABLES, make_till_file_row
from tests.support import assert_rows, at, rows, write_tables
from tillmark.plans.tills import till_store
from tillmark.queries import deliveries
from tillmark.sources.schemas import TILL_HEADER


def read(data: bytes | None) -> tuple[str | None, list[list[tuple[str, str]]]]:
    """Parse CSV bytes into (error code or None, records). Each field is a (text, quoting state) pair."""
    if data is None:
        return "MISSING", []
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "NOT_UTF8", []
    records, fields, value, state = [], [], "", "new"
    for token in [*re.findall(r"(?s)\r\n|.", text), "\n"]:
        if state == "open":
            value, state = (
                (value, "closed") if token == '"' else (value + token, "open")
            )
        elif token in (",", "\n", "\r\n"):
            fields = [*fields, (value, state)]
            value = ""
            state = "new"
            if token != ",":
                records = records + [fields] * (fields != [("", "new")])
                fields = []
        elif token == '"' and state in ("new", "closed"):
            value = value + '"' * (state == "closed")
            state = "open"
        else:
            value = value + token
            state = "plain" if state in ("new", "plain") else "trailing"
    if state == "open" or not records:
        return "UNCLOSED_QUOTE" if state == "open" else "EMPTY", []
    return "TOO_WIDE" if max(map(len, records)) > len(records[0]) else None, records


def number(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def moment(text: str) -> datetime | None:
    for date_fmt, time_fmt in product(
        ("%Y-%m-%d", "%m/%d/%Y"), ("", " %H:%M", "T%H:%M", " %H:%M:%S", "T%H:%M:%S")
    ):
        try:
            return (
                None
                if re.search(r"[-:]\d(?!\d)|  |^ ", text)
                else datetime.strptime(text, date_fmt + time_fmt)
            )
        except ValueError:
            continue
    return None


def audited(file: dict) -> tuple:
    error, records = read(file["file_bytes"])
    if error:
        return file["file_id"], error, None, None, None, None
    fields = [field for record in records for field in record]
    n_bare = sum(state == "plain" and '"' in text for text, state in fields)
    n_trailing = sum(state == "trailing" for _, state in fields)
    n_multiline = sum("\n" in text for text, _ in fields)
    status = "STRAY_QUOTES" if n_bare or n_trailing else "WELL_QUOTED"
    return file["file_id"], status, len(records) - 1, n_bare, n_trailing, n_multiline


def loaded(file: dict) -> list[tuple]:
    error, parsed = read(file["file_bytes"])
    header, *records = [[text for text, _ in record] for record in parsed] or [[]]
    is_valid_header = len(set(header)) == len(header) and set(
        file["required_columns"]
    ) <= set(header)
    lines = []
    parsers = {"Quantity": number, "InvoiceDate": moment, "UnitPrice": number}
    if not error and is_valid_header and len(records) == file["expected_rows"]:
        for record_no, record in enumerate(records, 1):
            raw_values = [
                dict(zip(header, record)).get(name) or None for name in TILL_HEADER
            ]
            values = [
                text and parsers.get(name, str)(text)
                for name, text in zip(TILL_HEADER, raw_values)
            ]
            lines.append(
                (
                    file["file_id"],
                    record_no,
                    *values,
                    values.count(None) - raw_values.count(None),
                )
            )
    return lines


@pytest.fixture(scope="module")
def random_dir(spark, tmp_path_factory) -> str:
    """Write synthetic files made of random sequences of the characters that affect CSV parsing."""
    rng = random.Random(12)
    tokens = ['"', '"', ",", "a", "1", " ", "\n", "\r\n", "\r", "\\", "\N{CANDLE}"]
    texts = [
        "InvoiceNo,Quantity,Country" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    files = [
        make_till_file_row(n, text, len(read(text.encode())[1]) - 1)
        for n, text in enumerate(texts)
    ]
    return write_tables(tmp_path_factory.mktemp("random"), raw_files=files)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "random_dir", "empty_dir"])
def test_audit_and_load_match_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()
    assert_rows(deliveries.csv_quoting_audit(spark, data_dir), map(audited, files))
    assert_rows(
        deliveries.raw_csv_load_job(spark, data_dir),
        [line for file in files for line in loaded(file)],
    )


def test_manifest_load_is_idempotent_and_writes_report_and_quarantine(
    spark, tmp_path: Path
):
    files = EDGE_CASE_TABLES["raw_files"]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path,
        till_manifest=[(file_id, path, count) for file_id, path, _, count, _ in files],
    )
    (tmp_path / "files").mkdir()
    for _, path, *_, content in (file for file in files if file[-1]):
        (tmp_path / "files" / path).write_bytes(content)
    with stopped_at_commit(1):
        deliveries.raw_csv_load_job(spark, data_dir, output_dir)
    result = rows(deliveries.raw_csv_load_job(spark, data_dir, output_dir))
    assert result[0] == (
        1,
        1,
        "007",
        "P",
        'a "b",\r\nc d"e',
        6.0,
        at("2024-01-05 09:05"),
        0.00125,
        "0012",
        "Norland",
        0,
    )
    assert (
        len(result) == 5
        and rows(deliveries.raw_csv_load_job(spark, data_dir, output_dir)) == result
    )
    store = till_store(spark, output_dir)
    assert rows(store.read("report")) == [
        (1, "1.csv", 5, 5, 2, 3, 3, 3),
        (4, "4.csv", 0, 0, 0, 0, 0, 0),
    ]
    reasons = dict(rows(store.read("quarantine"), "file_id", "reason"))
    expected = {
        5: "MISSING",
        6: "NOT_UTF8",
        8: "EMPTY",
        9: "UNCLOSED_QUOTE",
        10: "TOO_WIDE",
        11: "REPEATED_COLUMNS",
    }
    assert len(reasons) == 11 and expected.items() <= reasons.items()
