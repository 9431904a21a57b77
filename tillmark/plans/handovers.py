"""Validate partner handovers and export customer, scored and scaled tables as CSV for those accepted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillmark.functions.numbers import sum_of
from tillmark.operators import outliers, scaling, scoring
from tillmark.operators.handovers import (
    HANDOVER_KEY,
    handover_customers,
    validate_handovers,
)
from tillmark.operators.relational import broadcast_if_small
from tillmark.plans.run import JobRun

JOB = "handovers"


def run_handovers(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Process `handovers` and `handover_lines` and return each handover's failures or output control totals.

    A single invalid line rejects its entire handover without affecting the others.
    """
    group_cols = [HANDOVER_KEY]
    with JobRun(spark, JOB, input_dir, output_dir) as run:
        handovers, lines = run.open("handovers", "handover_lines", may_be_empty=True)
        validated = run.publish(
            "handover_verdicts.parquet",
            validate_handovers(handovers, lines),
            may_be_empty=True,
        ).result()
        run.publish(
            "refused_handovers.csv",
            validated.filter("size(failures) > 0"),
            may_be_empty=True,
        )
        accepted_keys = broadcast_if_small(
            validated.filter("size(failures) = 0").select(HANDOVER_KEY)
        )
        customers = handover_customers(
            lines.join(accepted_keys, HANDOVER_KEY, "left_semi")
        )
        run.publish("handover_rfm.csv", customers, may_be_empty=True)

        scores = run.pool.submit(scoring.with_scores, customers, group_cols)
        quartiles = outliers.measure_quartiles(customers, group_cols)
        candidates = scaling.scale_candidates(customers, quartiles, group_cols)
        scaled = run.publish(
            "handover_scaled.csv", candidates, "candidate", may_be_empty=True
        )
        flagged = outliers.with_outlier_flags(scores.result(), quartiles, group_cols)
        scored = run.publish("handover_scores.csv", flagged, may_be_empty=True)

        totals = validated.join(
            _compute_control_totals(scored.result(), scaled.result()),
            HANDOVER_KEY,
            "left",
        )
        summary = run.publish("handover_summary.parquet", totals, may_be_empty=True)
        row_counts = {name: output.row_count for name, output in run.outputs().items()}
        expected_counts = (
            row_counts["handover_rfm"],
            len(scaling.CANDIDATES) * row_counts["handover_rfm"],
        )
        counts_match = (
            row_counts["handover_scores"],
            row_counts["handover_scaled"],
        ) == expected_counts
        run.check(
            "CUSTOMERS_KEPT",
            "Every customer is scored and scaled three ways",
            counts_match,
        )
        run.finish(
            {
                name: row_counts[name]
                for name in ("handover_verdicts", "refused_handovers", "handover_rfm")
            }
        )
    return summary.result()


def _compute_control_totals(scored: DataFrame, scaled: DataFrame) -> DataFrame:
    magnitudes = scaled.groupBy(HANDOVER_KEY).agg(
        F.sum(sum_of(map(F.abs, scaling.FEATURES))).alias("scaled_magnitude")
    )
    score_totals = scored.groupBy(HANDOVER_KEY).agg(
        expr("count(*) AS customers"),
        expr("count_if(any_rfm_outlier) AS outlier_customers"),
        expr("double(sum(monetary * rfm_total_score)) AS scored_spend"),
    )
    return score_totals.join(magnitudes, HANDOVER_KEY)
