"""Run a job, a stream or a single query from the command line."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import AcceptanceError, InputError
from tillmark.plans.analysis import run_analysis
from tillmark.plans.cleaning import run_cleaning
from tillmark.plans.clustering import run_cluster_search
from tillmark.plans.exports import require_unchanged
from tillmark.plans.features import run_features
from tillmark.plans.figure_patch import run_figure_patch
from tillmark.plans.handovers import run_handovers
from tillmark.plans.intake import run_ingest
from tillmark.plans.registry_patch import run_registry_patch
from tillmark.plans.run import Baseline
from tillmark.plans.segmentation import STAGES, run_segmentation
from tillmark.plans.tills import run_till_load
from tillmark.queries import (
    clusters,
    customers,
    deliveries,
    handovers,
    lines,
    measures,
    models,
    registries,
    streams,
)
from tillmark.session import build_session
from tillmark.sources.sinks import write_table
from tillmark.sources.tables import read_table
from tillmark.streaming.feeds import read_parquet_stream
from tillmark.streaming.intake import IntakeStream
from tillmark.streaming.lines import (
    CleanLinesStream,
    CustomerStream,
    FeedHealthStream,
    MonthlySalesStream,
)
from tillmark.streaming.segments import (
    ModelStream,
    OnlineKMeansStream,
    SegmentScoringStream,
)

STREAMS = {
    "clean-lines": CleanLinesStream,
    "customers": CustomerStream,
    "monthly-sales": MonthlySalesStream,
    "feed-health": FeedHealthStream,
    "intake": IntakeStream,
    "segments": SegmentScoringStream,
    "centers": OnlineKMeansStream,
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of `tillmark.queries`, keyed by name."""
    return {
        name: query
        for module in (
            lines,
            customers,
            measures,
            clusters,
            models,
            deliveries,
            handovers,
            registries,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run_query(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None,
    file_format: str,
) -> None:
    query = find_queries()[name]
    writes_tables = output_dir and "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, input_dir, output_dir)
        if writes_tables
        else query(spark, input_dir)
    )
    if output_dir:
        write_table(result_df, f"{output_dir}/results/{name}.{file_format}")
    else:
        result_df.show(truncate=40)


def _run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    models_dir: str,
    every: str,
) -> None:
    stream_cls = STREAMS[name]
    if issubclass(stream_cls, ModelStream) and not models_dir:
        raise InputError(f"the stream {name} needs --models")
    model_args = (
        [read_table(spark, models_dir, "model_centers")]
        if issubclass(stream_cls, ModelStream)
        else []
    )
    job = stream_cls(spark, output_dir, *model_args)
    job.start(
        read_parquet_stream(spark, input_dir, job.source), every
    ).awaitTermination()


def _verify_input(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    require_unchanged(read_table(spark, input_dir, "invoice_lines"), output_dir)


def _baseline(text: str) -> tuple[str, Baseline]:
    table, _, counts = text.partition("=")
    row_count, _, customer_count = counts.partition(",")
    return table, Baseline(
        int(row_count) if row_count else None,
        int(customer_count) if customer_count else None,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillmark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, needs_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folder that holds the input tables",
        )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=needs_output,
            help="folder to write to",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(run=handler)
        return subparser

    clean = add_command(
        "clean",
        run_cleaning,
        "split invoice lines into clean, eligible and exception tables",
    )
    features = add_command(
        "features",
        run_features,
        "build the customer table with flags, scores and scalings",
    )
    analyze = add_command(
        "analyze", run_analysis, "answer the seven standing questions"
    )
    cluster = add_command(
        "cluster", run_cluster_search, "search K-Means models and assign every customer"
    )
    for job in (clean, features, analyze, cluster):
        job.add_argument(
            "--expect",
            dest="baselines",
            type=_baseline,
            action="append",
            default=[],
            metavar="TABLE=ROWS[,CUSTOMERS]",
            help="stop unless the table has this size",
        )
    for job in (features, analyze):
        job.add_argument(
            "--cleaned",
            action="store_true",
            help="read the tables of the earlier jobs, not raw lines",
        )
    features.add_argument(
        "--format", dest="file_format", choices=("parquet", "csv"), default="parquet"
    )
    analyze.add_argument(
        "--run-id", type=int, default=1, help="the run's number in the registries"
    )
    analyze.add_argument("--owner", help="who answers for the questions")

    segment = add_command(
        "segment",
        run_segmentation,
        "run the four jobs above in order, resuming after a stop",
    )
    segment.add_argument("--stage", choices=STAGES, help="run only this stage")
    add_command("ingest", run_ingest, "load delivered CSV files into a typed table")
    add_command(
        "tills",
        run_till_load,
        "load the tills' carelessly quoted CSV files into a typed table",
    )
    add_command(
        "handovers",
        run_handovers,
        "validate the partners' lines and export their customer features",
    )
    add_command("patch", run_registry_patch, "merge corrections into the registries")
    add_command(
        "patch-figures",
        run_figure_patch,
        "carry corrections into the figure registry and check every figure",
    )
    add_command(
        "verify",
        _verify_input,
        "compare the lines with what the query input_baseline_record stored in --output",
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep tables current from the Parquet files that land in a folder",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--models", dest="models_dir", help="folder that holds model_centers"
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )

    query = add_command(
        "query", _run_query, "show or store the result of one query", needs_output=False
    )
    query.add_argument(
        "name", choices=find_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--format",
        dest="file_format",
        choices=("parquet", "csv", "json"),
        default="parquet",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 on invalid input or a failed acceptance check."""
    options = vars(_build_parser().parse_args(argv))
    if "baselines" in options:
        options["baselines"] = dict(options["baselines"])
    spark = build_session(
        settings=dict(setting.split("=", 1) for setting in options.pop("conf"))
    )
    try:
        options.pop("run")(spark, **options)
    except (InputError, AcceptanceError) as error:
        print(f"tillmark: {error}", file=sys.stderr)
        return 1
    return 0
