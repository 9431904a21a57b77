"""Test that incrementally updated tables match a full rebuild after failures and replays."""

import random
import re
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import stopped_at_commit
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    line,
    rows,
    table,
    write_rows,
    write_tables,
)
from tillmark.functions.lines import LINE_COLUMNS
from tillmark.plans.customer_merge import CustomerMerge
from tillmark.plans.monthly_refresh import MonthlySales
from tillmark.plans.output_checks import upsert_checks, verification_store
from tillmark.queries import customers_sql, registries_sql, streams, streams_sql
from tillmark.queries.customers import rfm_incremental_merge
from tillmark.queries.lines import monthly_trends_refresh
from tillmark.sources import store
from tillmark.sources.store import BatchStore, StoredTable, keep_all
from tillmark.sources.tables import create_local_dataframe, read_table
from tillmark.streaming.feeds import read_parquet_stream
from tillmark.streaming.intake import IntakeStream
from tillmark.streaming.lines import (
    CleanLinesStream,
    CustomerStream,
    FeedHealthStream,
    MonthlySalesStream,
)
from tillmark.streaming.segments import OnlineKMeansStream, SegmentScoringStream


def test_store_reads_only_committed_batches_and_compacts_them(
    spark, tmp_path, monkeypatch
):
    def merge(versions_df):
        return versions_df.groupBy("name").sum("total").toDF("name", "total")

    def open_store() -> BatchStore:
        return BatchStore(
            spark,
            str(tmp_path),
            {"sums": StoredTable("name string, total bigint", merge=merge)},
        )

    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    for batch_id, name in enumerate("abac"):
        writer = open_store()
        writer.upsert(
            "sums",
            create_local_dataframe(spark, [(name, 1)], "name string, total bigint"),
        )
        writer.commit(f"batch/{batch_id} \N{CANDLE}")
    open_store().replace(
        "sums",
        create_local_dataframe(
            spark, [("uncommitted", 1)], "name string, total bigint"
        ),
    )
    assert rows(open_store().read("sums")) == [("a", 2), ("b", 1), ("c", 1)]
    assert rows(open_store().read_versions("sums", [3])) == [
        ("a", 2, 3),
        ("b", 1, 3),
        ("c", 1, 3),
    ]
    assert open_store().batches == [
        f"batch/{batch_id} \N{CANDLE}" for batch_id in range(4)
    ]


def test_tiered_compaction_expires_only_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    for batch_ids in (range(4), range(4, 13)):
        writer = BatchStore(
            spark, str(tmp_path), {"log": StoredTable("id bigint", merge=keep_all)}
        )
        for batch_id in batch_ids:
            writer.upsert("log", spark.range(batch_id, batch_id + 1, numPartitions=1))
            writer.commit(str(batch_id))
    assert sorted(rows(writer.read("log"))) == list(zip(range(13)))
    assert sorted(
        int(folder.name[8:]) for folder in tmp_path.glob("_versions/log/*")
    ) == [2, 3, 8, 11, 12]
    assert [folder[-1] for folder in writer.superseded("log")] == ["2", "3"]


def test_incremental_merge_prunes_month_partitions_and_keeps_one_row_per_customer(
    spark, tmp_path, capsys
):
    january = line(sold="2024-01-05")
    march = line(sold="2024-03-05", quantity=2)
    output_dir = str(tmp_path / "out")
    rfm_incremental_merge(
        spark,
        write_tables(tmp_path / "first", invoice_lines=[january, march]),
        output_dir,
    )
    second_batch = [
        march,
        line(sold="2024-03-06", quantity=4),
        line(customer="b", sold="2024-03-07"),
    ]
    CustomerMerge(spark, output_dir).unseen_lines(
        table(spark, "invoice_lines", second_batch)
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*sold_in#\d+ = 2024-03", capsys.readouterr().out
    )
    rfm_incremental_merge(
        spark, write_tables(tmp_path / "second", invoice_lines=second_batch), output_dir
    )
    totals_pdf = pd.read_parquet(f"{output_dir}/customers/totals")
    assert sorted(
        zip(totals_pdf["customer_id"], totals_pdf["frequency"], totals_pdf["monetary"])
    ) == [("a", 1, 7), ("b", 1, 1)]


def test_refresh_rerun_includes_lines_that_do_not_advance_high_watermark(
    spark, tmp_path
):
    lines = [line(sold="2024-01-05"), line(sold="2024-02-05"), line(sold="2024-03-05")]
    output_dir = str(tmp_path / "out")
    monthly_trends_refresh(
        spark, write_tables(tmp_path / "first", invoice_lines=lines), output_dir
    )
    lines.append(line("2", quantity=100, sold="2024-02-06"))
    lines.append(line("3", quantity=9, sold="2024-01-06", received="2024-03-05"))
    refreshed_df = monthly_trends_refresh(
        spark, write_tables(tmp_path / "second", invoice_lines=lines), output_dir
    )
    assert rows(refreshed_df, "invoice_month", "revenue") == [
        ("2024-01", 10),
        ("2024-02", 101),
        ("2024-03", 1),
    ]


def test_customer_merge_resumes_and_ignores_replays(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "invoice_lines")
    output_dir = str(tmp_path)
    with stopped_at_commit(3):
        CustomerMerge(spark, output_dir).merge(
            lines_df.where("received_at < '2024-03-15'")
        )
    assert CustomerMerge(spark, output_dir).store.batches == ["2024-01.0"]
    CustomerMerge(spark, output_dir).merge(
        lines_df.where("received_at >= '2024-03-15'")
    )
    job = CustomerMerge(spark, output_dir)
    committed = list(job.store.batches)
    job.merge(lines_df)
    assert job.store.batches == committed
    assert_matches_sql(job.table(), odd_dir, customers_sql.RFM_INCREMENTAL_MERGE)


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path):
    def list_partition_files() -> dict[str, set]:
        return {
            month.name[-7:]: set(month.iterdir())
            for month in tmp_path.glob("monthly_trends/invoice_month=*")
        }

    january = line(sold="2024-01-05")
    february = line(sold="2024-02-05")
    MonthlySales(spark, str(tmp_path)).refresh(
        table(spark, "invoice_lines", [january, february]), "first"
    )
    before = list_partition_files()
    batch_df = table(
        spark,
        "invoice_lines",
        [january, line(sold="2024-02-06", quantity=2), line(sold="2024-03-01")],
    )
    with stopped_at_commit(1):
        MonthlySales(spark, str(tmp_path)).refresh(batch_df, "second")
    job = MonthlySales(spark, str(tmp_path))
    job.refresh(batch_df, "second")
    assert rows(job.table()) == [
        ("2024-01", 1, 1, 1, 1.0, 1.0, "UNCHANGED"),
        ("2024-02", 2, 1, 1, 3.0, 1.0, "UPDATED"),
        ("2024-03", 1, 1, 1, 1.0, None, "INSERTED"),
    ]
    after = list_partition_files()
    assert (
        after["2024-01"] == before["2024-01"] and after["2024-02"] != before["2024-02"]
    )
    job.refresh(batch_df, "second")
    job.refresh(batch_df, "the same lines under another name")
    assert list_partition_files() == after


def test_upsert_checks_is_order_independent(spark, odd_dir, tmp_path):
    checks_df = read_table(spark, odd_dir, "run_outputs")
    output_dir = str(tmp_path)
    upsert_checks(
        checks_df.where("checked_at >= '2024-02-01' AND check_id != 23"), output_dir
    )
    with stopped_at_commit(2):
        upsert_checks(checks_df, output_dir)
    upsert_checks(checks_df, output_dir)
    committed = verification_store(spark, output_dir).batches
    assert_matches_sql(
        upsert_checks(checks_df, output_dir),
        odd_dir,
        registries_sql.OUTPUT_VERIFICATION_UPSERT,
    )
    assert verification_store(spark, output_dir).batches == committed


def run_with_two_failures(spark, tmp_path, stream_cls, *args):
    """Stream rows in random order as four micro-batches, failing once before and once after a commit."""
    shuffled = random.Random(9).sample(
        EDGE_CASE_TABLES[stream_cls.source], len(EDGE_CASE_TABLES[stream_cls.source])
    )
    for batch_id in range(4):
        write_rows(
            tmp_path / f"landing/{batch_id}.parquet",
            stream_cls.source,
            shuffled[batch_id::4],
        )

    def run_stream():
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "landing"), stream_cls.source, files_per_batch=1
        )
        return stream_cls(spark, str(tmp_path / "out"), *args).catch_up(stream_df)

    with stopped_at_commit(2):
        run_stream()
    with stopped_at_commit(2, after_it=True):
        run_stream()
    return run_stream()


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(
            CleanLinesStream, streams_sql.STREAM_CLEAN_LINES, id="clean_lines"
        ),
        pytest.param(CustomerStream, streams_sql.STREAM_CUSTOMER_RFM, id="customers"),
        pytest.param(
            MonthlySalesStream, streams_sql.STREAM_MONTHLY_TRENDS, id="monthly_sales"
        ),
        pytest.param(
            FeedHealthStream, streams_sql.STREAM_DAILY_EXCEPTIONS, id="feed_health"
        ),
    ],
)
def test_line_streams_recover_from_failures(spark, odd_dir, tmp_path, kind, statement):
    assert_matches_sql(run_with_two_failures(spark, tmp_path, kind), odd_dir, statement)


def test_stream_with_missing_checkpoint_fails_instead_of_duplicating_rows(
    spark, odd_dir, tmp_path
):
    FeedHealthStream(spark, str(tmp_path / "original")).backfill(odd_dir)
    copy_dir = shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_progress"),
    )
    write_rows(tmp_path / "landing/0.parquet", "invoice_lines", [line()])
    with pytest.raises(StreamingQueryException, match="does not belong to its tables"):
        FeedHealthStream(spark, str(copy_dir)).catch_up(
            read_parquet_stream(spark, str(tmp_path / "landing"), "invoice_lines")
        )


def test_segment_scoring_recovers_from_failures(spark, odd_dir, tmp_path):
    centers_df = read_table(spark, odd_dir, "model_centers")
    result_df = run_with_two_failures(spark, tmp_path, SegmentScoringStream, centers_df)
    assert_matches_sql(result_df, odd_dir, streams_sql.STREAM_SEGMENT_SCORING)
    batch_store = SegmentScoringStream(spark, str(tmp_path / "out"), centers_df).store
    assert rows(batch_store.read("set_aside"), "customer_id") == [("58",), ("59",)]
    assert batch_store.read("assignments").count() == sum(
        size for (size,) in rows(result_df, "customers")
    )


def test_intake_recovers_from_failures(spark, odd_dir, tmp_path):
    result_df = run_with_two_failures(spark, tmp_path, IntakeStream)
    assert_rows(result_df, rows(streams.stream_export_intake(spark, odd_dir)))
    rejected = rows(
        IntakeStream(spark, str(tmp_path / "out")).store.read("quarantine"),
        "file_id",
        "reason",
    )
    assert len(rejected) == sum(count for (count,) in rows(result_df, "refused"))
    assert {
        (10, "MISSING"),
        (11, "EMPTY"),
        (13, "UNREADABLE"),
        (19, "ROW_MISMATCH"),
    } <= set(rejected)


def test_online_kmeans_single_centroid_equals_mean_after_failures(spark, tmp_path):
    center_df = table(spark, "model_centers", [("LOG_STANDARD", 1, 0, 5.0, 5.0, 5.0)])
    [result] = run_with_two_failures(
        spark, tmp_path, OnlineKMeansStream, center_df
    ).collect()
    features = np.array(
        [
            row[2:]
            for row in set(EDGE_CASE_TABLES["scaled_features"])
            if row[1] == "LOG_STANDARD"
        ],
        float,
    )
    points = features[np.isfinite(features).all(axis=1)]
    assert result.customers == len(points)
    assert result[3:6] == pytest.approx((points.sum(axis=0) + 5) / (len(points) + 1))


def test_online_kmeans_centroids_track_data_drift(spark, tmp_path):
    centers_df = table(
        spark,
        "model_centers",
        [("c", 3, n, x, 0.0, 0.0) for n, x in enumerate([0.0, 10.0, 99.0])],
    )
    for batch_id, (left, right) in enumerate([(1.0, 11.0), (3.0, 14.0)]):
        batch = [
            (f"{batch_id}/{x}/{n}", "c", x, n - 1.0, 0.0)
            for x in (left, right)
            for n in range(3)
        ]
        write_rows(tmp_path / f"landing/{batch_id}.parquet", "scaled_features", batch)
        job = OnlineKMeansStream(spark, str(tmp_path / "out"), centers_df, decay=0)
        result_df = job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "landing"), "scaled_features")
        )
        assert rows(result_df, "cluster_id", "recency_scaled") == [
            (0, left),
            (1, right),
            (2, 99.0),
        ]


def test_online_kmeans_replay_is_deterministic(spark, sample_dir):
    first_run = rows(streams.stream_kmeans_update(spark, sample_dir))
    assert len(first_run) == read_table(spark, sample_dir, "model_centers").count()
    assert_rows(streams.stream_kmeans_update(spark, sample_dir), first_run)


def run_clean_lines_stream(spark, tmp_path, *batches: list[tuple]) -> CleanLinesStream:
    job = CleanLinesStream(spark, str(tmp_path / "out"))
    for batch_id, batch in enumerate(batches):
        write_rows(tmp_path / f"landing/{batch_id}.parquet", "invoice_lines", batch)
        job.catch_up(
            read_parquet_stream(spark, str(tmp_path / "landing"), "invoice_lines")
        )
    return job


@pytest.mark.parametrize("large", [False, True])
def test_late_duplicates_are_dropped_without_state_store(
    spark, tmp_path, monkeypatch, large
):
    if large:
        monkeypatch.setattr("tillmark.streaming.lines.MAX_SMALL_ROWS", 0)
        monkeypatch.setattr("tillmark.operators.cleaning.LINES_PER_TASK", 3)
    early = [
        line(sold="2011-03-27 01:30:00.000001"),
        line(sold=None),
        line(None, None, None, None),
        line(text=None),
    ]
    late = [line(sold="2025-01-01"), line(text="Lamp"), line(quantity=-1)]
    job = run_clean_lines_stream(spark, tmp_path, early, late + early + early[:1] * 5)
    assert_rows(job.result().select(*LINE_COLUMNS), [row[:-1] for row in early + late])
    assert not (tmp_path / "out/_progress/state").exists()
