"""Test the physical plan properties that queries need in order to scale to large tables."""

import re

from pyspark.sql import DataFrame

from tests.support import executed_plan, session_settings
from tillmark.operators import distribution, relational
from tillmark.operators.customers import MEASURES
from tillmark.operators.deliveries import get_latest_deliveries, parse_sales_lines
from tillmark.queries import clusters, deliveries, lines, measures
from tillmark.sources.deliveries import parse_files
from tillmark.sources.tables import read_table


def test_line_filters_are_pushed_down_and_descriptions_are_not_shuffled(
    spark, sample_dir, capsys
):
    lines.monthly_trends(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(quantity,0)" in re.search("PushedFilters: .*", plan)[0]
    assert "received_at" not in plan
    assert not any(
        "description" in columns
        for columns in re.findall(r"\) Exchange\nInput .*", plan)
    )


def test_both_quantile_stages_share_one_scan(spark, sample_dir, capsys):
    values = distribution.unpivot_values(
        read_table(spark, sample_dir, "customer_rfm"), MEASURES
    )
    plan = executed_plan(
        distribution.quantiles(distribution.value_counts(values)), capsys
    )
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys, monkeypatch):
    monkeypatch.setattr(relational, "MAX_SMALL_ROWS", 10)
    for size, expect_broadcast in ((10, True), (11, False)):
        relational.broadcast_if_small(spark.range(size)).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_rfm_scores_plan_has_no_exchange(spark, sample_dir, capsys):
    measures.rfm_scores(spark, sample_dir).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_labels_are_shuffled_once_when_joined_to_points(spark, sample_dir, capsys):
    plan = executed_plan(clusters.cluster_variance_metrics(spark, sample_dir), capsys)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*customer_id", plan)) == 2


def test_delivered_files_are_parsed_without_python_udfs(spark, sample_dir, capsys):
    plan = executed_plan(
        deliveries.export_eligibility_checks(spark, sample_dir), capsys
    )
    assert "FileScan" in plan and not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan
    )


def shuffled_columns(df: DataFrame, capsys) -> list[str]:
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)


def test_parsing_shuffles_only_large_file_chunks_and_no_raw_bytes(
    spark, sample_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        latest_files = get_latest_deliveries(
            read_table(spark, sample_dir, "export_files"), "clean"
        )
        [shuffle_input] = shuffled_columns(
            parse_sales_lines(parse_files(latest_files)), capsys
        )
        assert "chunk#" in shuffle_input and "file_bytes" not in shuffle_input
        small_files = latest_files.where("length(file_bytes) < 10000")
        assert "Exchange hashpartitioning" not in executed_plan(
            parse_sales_lines(parse_files(small_files)), capsys
        )


def test_exact_silhouette_shuffles_packed_blocks_instead_of_points(
    spark, sample_dir, capsys
):
    shuffles = shuffled_columns(
        clusters.silhouette_by_customer(spark, sample_dir), capsys
    )
    [tile_shuffle] = (columns for columns in shuffles if "tile#" in columns)
    assert "places#" in tile_shuffle and "_scaled" not in tile_shuffle
