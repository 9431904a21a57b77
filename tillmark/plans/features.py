"""Build, validate and store the customer table with its flags, scores and clustering inputs."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from tillmark.errors import InputError
from tillmark.operators import diagnostics, outliers, scaling, scoring, validation
from tillmark.operators.cleaning import net_eligible_lines
from tillmark.operators.customers import (
    CUSTOMER_COLUMNS,
    cast_monetary_to_double,
    customer_totals,
    with_recency,
)
from tillmark.plans.run import Baseline, Baselines, JobRun
from tillmark.sources.scratch import materialize

JOB = "features"
CLEANED_INPUTS = ("eligible_lines",)


def run_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    baselines: Baselines | None = None,
    cleaned: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Build features from `invoice_lines`, or `eligible_lines` if `cleaned` is set, and return the scored customers.

    In both modes, a baseline for 'eligible_lines' sets the expected eligible line and customer counts.
    Cleaned input is rejected if any line is ineligible. `file_format` applies to the customer, scored and
    scaled tables.
    """
    baselines = dict(baselines or {})
    expected = baselines.get("eligible_lines", Baseline())
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        if cleaned:
            [lines] = run.open(*CLEANED_INPUTS, baselines=baselines)
        else:
            baselines.pop("eligible_lines", None)
            [lines] = run.open("invoice_lines", baselines=baselines)
        totals = customer_totals(lines if cleaned else net_eligible_lines(lines))

        # Sort once. Flags, scores and scaled values are row-wise transformations, so they preserve the order.
        rfm = with_recency(materialize(totals.orderBy("customer_id")))
        customers = rfm.select(*CUSTOMER_COLUMNS)
        scores = run.pool.submit(scoring.with_scores, customers)
        acceptance = run.publish(
            "rfm_acceptance_matrix.csv",
            lambda: validation.acceptance_matrix(customers, expected.customers),
        )
        spot_check = run.publish(
            "rfm_spot_check.csv", lambda: validation.spot_check(customers, lines)
        )
        quartiles = outliers.measure_quartiles(customers)
        summary = validation.evidence_summary(
            outliers.with_outlier_flags(rfm, quartiles)
        ).first()
        _validate_input_size(
            Baseline(summary.input_rows, summary.input_customers), expected
        )
        validation.raise_if_any(
            acceptance.result().filter("status != 'PASS'"),
            "the customer table is not acceptable",
        )
        validation.raise_if_any(
            spot_check.result().filter("validation_status != 'PASS'"),
            "the spot check failed",
        )

        run.publish(f"customer_rfm.{file_format}", customers)
        _publish_measures(run, customers)
        candidates = _publish_scalings(run, customers, quartiles, file_format)
        scored = _publish_scores(run, scores.result(), quartiles, file_format)

        incomplete_candidates = scaling.find_incomplete_candidates(
            candidates.result(), customers
        )
        run.check(
            "CANDIDATES",
            "Each scaling holds every customer once, with finite values",
            not incomplete_candidates,
        )
        out_of_range = " OR ".join(
            f"{name} NOT BETWEEN 1 AND 5" for name in scoring.SCORES
        )
        run.check(
            "SCORE_RANGE",
            "All scores lie between 1 and 5",
            scored.result().filter(out_of_range).isEmpty(),
        )
        run.finish(
            {
                **summary.asDict(),
                "spot_checks_passed": run.outputs()["rfm_spot_check"].row_count,
            }
        )
    return cast_monetary_to_double(scored.result())


def _validate_input_size(actual: Baseline, expected: Baseline) -> None:
    if mismatches := Baseline(expected.rows, expected.customers).missed_by(actual):
        raise InputError(
            f"the eligible lines miss their baseline: {', '.join(mismatches)}"
        )
    if not actual.rows:
        raise InputError("no line is eligible")


def _publish_measures(run: JobRun, customers: DataFrame) -> None:
    run.publish(
        "rfm_measure_summary.csv", lambda: diagnostics.distribution_summary(customers)
    )
    run.publish("rfm_histograms.csv", lambda: diagnostics.measure_histograms(customers))
    run.publish("rfm_box_plots.csv", lambda: diagnostics.box_plots(customers))


def _publish_scalings(
    run: JobRun, customers: DataFrame, quartiles: DataFrame, file_format: str
) -> Future[DataFrame]:
    scaled = scaling.scale_candidates(customers, quartiles)
    run.publish("scaling_comparison.csv", lambda: scaling.compare_candidates(scaled))
    sorted_features = scaled.sortWithinPartitions("candidate", "customer_id")
    return run.publish(f"scaled_features.{file_format}", sorted_features, "candidate")


def _publish_scores(
    run: JobRun, scored: DataFrame, quartiles: DataFrame, file_format: str
) -> Future[DataFrame]:
    flagged = outliers.with_outlier_flags(scored, quartiles)
    run.publish("rfm_outlier_summary.csv", outliers.outlier_summary(flagged, quartiles))
    run.publish("rfm_score_distribution.csv", scoring.score_distribution(scored))
    columns = (
        *CUSTOMER_COLUMNS,
        *outliers.OUTLIER_FLAGS.values(),
        *scoring.SCORE_COLUMNS,
    )
    return run.publish(f"customer_scores.{file_format}", flagged.select(*columns))
