"""Tests for table readers, the shared scratch directory and the CLI."""

import random
from collections import Counter
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import at, line, rows, session_settings, table, write_rows
from tillmark import InputError, cli
from tillmark.plans.cleaning import run_cleaning
from tillmark.queries import customers, streams
from tillmark.sources import scratch
from tillmark.sources.sinks import write_table
from tillmark.sources.tables import (
    CSV_MULTI_LINE,
    DATE_FORMAT,
    coerced_values,
    create_local_dataframe,
    read_raw_table,
    read_table,
)
from tillmark.streaming.lines import FeedHealthStream

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def test_csv_casts_invalid_values_to_null_and_keeps_ids_as_strings(
    spark, tmp_path: Path
):
    # The malformed record is synthetic.
    records = [
        '007,P,"a ""b"", c\\",6.0,2024-01-10 08:26:00,2.55,0012,Norland,x',
        "C1,P,,1.5,someday,tbd,,Norland,x",
    ]
    (tmp_path / "invoice_lines.csv").write_text(
        "\r\n".join([f"{HEADER},Till", *records]), encoding="utf-8-sig"
    )
    lines_df = read_table(spark, str(tmp_path), "invoice_lines")
    assert rows(lines_df.filter("received_at IS NOT NULL").drop("received_at")) == [
        (
            "007",
            "P",
            'a "b", c\\',
            6,
            at("2024-01-10 08:26"),
            Decimal("2.55"),
            "0012",
            "Norland",
        ),
        ("C1", "P", None, None, None, None, None, "Norland"),
    ]


def test_csv_handles_sub_cent_prices_month_first_dates_and_short_records(
    spark, tmp_path: Path
):
    # The short and malformed records are synthetic.
    records = [
        '1,P,"two\nlines",1000,2024-01-05 10:00:00,0.125,a,Norland',
        "2,P,pin,1,2024-01-05,0.004,b,Norland",
        "3,P,lamp,1,1/5/2024 10:00,2.5,c,Norland",
        "4,P,lamp,2,2024-01-05,2.5,d",
        "5,P,lamp,many,13/13/2024,2.5,e,Norland",
    ]
    (tmp_path / "invoice_lines.csv").write_text("\n".join([HEADER, *records]))
    for query in (
        customers.rfm_table,
        customers.rfm_incremental_merge,
        streams.stream_customer_rfm,
    ):
        rfm_rows = rows(
            query(spark, str(tmp_path)), "customer_id", "recency", "monetary"
        )
        assert rfm_rows == [
            ("a", 1, 125.0),
            ("b", 1, 0.004),
            ("c", 1, 2.5),
            ("d", 1, 5.0),
        ]
    raw_df = read_raw_table(spark, str(tmp_path), "invoice_lines")
    assert coerced_values(raw_df, "invoice_lines") == {"quantity": 1, "invoice_date": 1}


def test_csv_splitting_and_date_format_are_configurable(spark, tmp_path: Path):
    (tmp_path / "invoice_lines.csv").write_text(
        HEADER + "\n1,P,lamp,1,31.03.2024 02:30,2.5,c,Norland" * 3000
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    with session_settings(
        spark, settings | {CSV_MULTI_LINE: "false", DATE_FORMAT: "dd.MM.yyyy HH:mm"}
    ):
        lines_df = read_table(spark, str(tmp_path), "invoice_lines")
        assert lines_df.rdd.getNumPartitions() > 4
        assert rows(lines_df.groupBy("invoice_date").count()) == [
            (at("2024-03-31 02:30"), 3000)
        ]


@pytest.mark.parametrize(
    ("file_name", "content", "complaint"),
    [
        ("other.csv", "", "is missing"),
        ("invoice_lines.parquet", "", "empty or unreadable"),
        ("invoice_lines.parquet", "not Parquet", "empty or unreadable"),
        (
            "invoice_lines.csv",
            "InvoiceNo,Quantity\n1,2",
            "lacks the columns stock_code, description, invoice_date",
        ),
        ("invoice_lines.csv", HEADER, "is empty"),
        ("invoice_lines.csv", f"{HEADER}\n1,2,3,4,5,6,7,8,too many", "cannot be read"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, tmp_path: Path, file_name, content, complaint
):
    (tmp_path / file_name).write_text(content)
    with pytest.raises(InputError, match=complaint):
        run_cleaning(spark, str(tmp_path), str(tmp_path / "out"))


def test_random_text_round_trips_through_csv(spark, tmp_path: Path):
    rng = random.Random(11)
    tokens = [
        *"a #\\,\"'\n\r\t\0\x1a\x85",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\N{CANDLE}",
        "NULL",
    ]
    records = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in "abc")
        for _ in range(20_000)
    ]
    df = create_local_dataframe(
        spark, records, "first string, middle string, last string"
    )
    assert Counter(rows(write_table(df, str(tmp_path / "texts.csv")))) == Counter(
        records
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).iterdir())
    with scratch.stashed(spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and all(
            checkpoint_dir in path for path in staged_df.inputFiles()
        )
    assert set(Path(checkpoint_dir).iterdir()) == paths_before
    assert (
        scratch.materialize(spark.range(3)).count() == 3
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_replays_table_in_multiple_batches(spark, tmp_path: Path, files):
    for index in range(files):
        write_rows(
            tmp_path / f"invoice_lines.parquet/{index}.parquet",
            "invoice_lines",
            [line()] * (6 // files),
        )
    job = FeedHealthStream(spark, str(tmp_path / "out"))
    assert rows(job.backfill(str(tmp_path)), "line_rows") == [(6,)]
    assert job.store.batches == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    with pytest.raises(InputError, match="needs a new location"):
        job.backfill(str(tmp_path))


@pytest.mark.parametrize(
    ("files", "partition_by"), [(1, []), (3, []), (1, ["country"])]
)
def test_stream_is_independent_of_file_layout_and_source_types(
    spark, tmp_path: Path, files, partition_by
):
    lines = table(
        spark,
        "invoice_lines",
        [line(invoice=str(n), country=f"land {n % 3}") for n in range(6)],
    )
    source_df = lines.withColumns(
        {"quantity": lines.quantity.cast("bigint"), "unit_price": lines.unit_price / 8}
    )
    source_df.repartition(files).write.partitionBy(*partition_by).parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    assert rows(
        streams.stream_customer_rfm(spark, str(tmp_path)), "frequency", "monetary"
    ) == [(6, 0.75)]


def test_command_line(spark, odd_dir, tmp_path: Path, capsys):
    io_args = ["--input", odd_dir, "--output", str(tmp_path)]
    assert (
        cli.main(["query", "input_baseline_record", *io_args, "--format", "json"]) == 0
    )
    assert (tmp_path / "results/input_baseline_record.json/_SUCCESS").exists()
    assert cli.main(["verify", *io_args]) == 0
    assert cli.main(["clean", *io_args, "--expect", "invoice_lines=1,2"]) == 1
    assert "misses its baseline" in capsys.readouterr().err

    write_rows(tmp_path / "landing/1.parquet", "invoice_lines", [line()])
    assert (
        cli.main(
            [
                "stream",
                "feed-health",
                "--input",
                str(tmp_path / "landing"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert FeedHealthStream(spark, str(tmp_path)).result().count() == 1
