"""Streaming jobs that apply saved clustering models to incoming scaled customer features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct, try_divide

from tillmark.functions.numbers import is_finite
from tillmark.operators.clustering.points import (
    MODEL_KEY,
    TINY_CLUSTER_RATIO,
    assign_nearest,
    squared_distance,
    get_invalid_feature_rows,
)
from tillmark.operators.relational import materialize_summary
from tillmark.operators.scaling import FEATURES
from tillmark.sources.schemas import ddl
from tillmark.sources.store import StoredTable, keep_all
from tillmark.streaming.job import StreamJob, deduplicate_stream

_SEGMENT_KEY = [*MODEL_KEY, "cluster_id"]
_FEATURE_SUMS = tuple(f"{name}_sum" for name in FEATURES)
_QUARANTINE_TABLE = StoredTable(ddl("scaled_features"), merge=keep_all)


def _aggregate_segment_totals(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy(*_SEGMENT_KEY).agg(
        count("*").alias("customers"),
        F.sum("squared_distance").alias("inertia"),
        *(
            F.sum(feature).alias(sum_col)
            for feature, sum_col in zip(FEATURES, _FEATURE_SUMS)
        ),
    )


def _merge_segment_totals(versions: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("customers", "inertia", *_FEATURE_SUMS)
    )
    return versions.groupBy(*_SEGMENT_KEY).agg(*sum_exprs)


class ModelStream(StreamJob):
    """Base job for saved models that deduplicates the stream so each customer is counted once."""

    source = "scaled_features"

    def __init__(self, spark: SparkSession, location: str, centers: DataFrame) -> None:
        super().__init__(spark, location)
        self.centers = materialize_summary(centers.filter(is_finite(*FEATURES)))

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)


class SegmentScoringStream(ModelStream):
    """Assign incoming customers to fixed cluster centers, and track each segment's size and drift."""

    tables = {
        "assignments": StoredTable(
            "customer_id string, candidate string, k int, cluster_id int, squared_distance double",
            merge=keep_all,
        ),
        "segments": StoredTable(
            "candidate string, k int, cluster_id int, customers bigint, inertia double, "
            + ", ".join(f"{name} double" for name in _FEATURE_SUMS),
            merge=_merge_segment_totals,
        ),
        "set_aside": _QUARANTINE_TABLE,
    }

    def write_batch(self, batch: DataFrame) -> None:
        assignments = assign_nearest(batch.filter(is_finite(*FEATURES)), self.centers)
        self.store.upsert("set_aside", get_invalid_feature_rows(batch))
        self.store.upsert("assignments", assignments)
        self.store.upsert("segments", _aggregate_segment_totals(assignments))

    def result(self) -> DataFrame:
        """Return each segment's customer count, inertia and drift (distance from its center to its mean)."""
        squared_drift = " + ".join(
            f"pow({sum_col} / customers - {feature}, 2)"
            for feature, sum_col in zip(FEATURES, _FEATURE_SUMS)
        )
        customer_share = try_divide(
            "customers", F.sum("customers").over(Window.partitionBy(*MODEL_KEY))
        )
        return (
            self.centers.join(self.store.read("segments"), _SEGMENT_KEY, "left")
            .select(
                *_SEGMENT_KEY,
                "customers",
                "inertia",
                expr(f"sqrt({squared_drift}) AS center_drift"),
            )
            .fillna(0, ["customers", "inertia"])
            .withColumn(
                "tiny_warning",
                coalesce(customer_share < TINY_CLUSTER_RATIO, lit(False)),
            )
        )


class OnlineKMeansStream(ModelStream):
    """Incrementally update cluster centers from incoming customers (mini-batch K-Means; Sculley, 2010).

    Each batch updates a center to the weighted mean of its previous position and its newly assigned customers.
    A saved center starts with the weight of `prior_weight` customers, and each batch multiplies existing weights
    by `decay`: 1 retains the full history, while lower values let the segments adapt to a changing customer base.
    """

    tables = {
        "centers": StoredTable(
            f"{ddl('model_centers')}, weight double, customers bigint"
        ),
        "set_aside": _QUARANTINE_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        centers: DataFrame,
        prior_weight: float = 1.0,
        decay: float = 1.0,
    ) -> None:
        if prior_weight < 0 or not 0 <= decay <= 1:
            raise ValueError(
                "prior_weight must not be negative, and decay must lie between 0 and 1"
            )
        super().__init__(spark, location, centers)
        self.prior_weight = prior_weight
        self.decay = decay

    def current_centers(self) -> DataFrame:
        if self.store.batches:
            return self.store.read("centers")
        weight_expr = f"double({self.prior_weight}) AS weight"
        return self.centers.selectExpr(
            *_SEGMENT_KEY, *FEATURES, weight_expr, "0L AS customers"
        )

    def write_batch(self, batch: DataFrame) -> None:
        self.store.upsert("set_aside", get_invalid_feature_rows(batch))
        centers = materialize_summary(self.current_centers()).coalesce(1)
        batch_totals = _aggregate_segment_totals(
            assign_nearest(batch.filter(is_finite(*FEATURES)), centers)
        )
        decayed_weight = f"weight * {self.decay}"
        updated_centers = centers.join(
            batch_totals.withColumnRenamed("customers", "arrived"), _SEGMENT_KEY, "left"
        ).selectExpr(
            *_SEGMENT_KEY,
            *(
                f"coalesce(({feature} * {decayed_weight} + {sum_col}) / ({decayed_weight} + arrived), {feature}) AS {feature}"
                for feature, sum_col in zip(FEATURES, _FEATURE_SUMS)
            ),
            f"{decayed_weight} + coalesce(arrived, 0) AS weight",
            "customers + coalesce(arrived, 0) AS customers",
        )
        self.store.replace("centers", updated_centers.coalesce(1))

    def result(self) -> DataFrame:
        """Return each current center with its cumulative customer count and distance from the saved center."""
        saved_centers = self.centers.select(
            *_SEGMENT_KEY, struct(*FEATURES).alias("saved")
        )
        center_shift = expr(f"sqrt({squared_distance('saved')}) AS center_shift")
        return (
            self.current_centers()
            .join(saved_centers, _SEGMENT_KEY)
            .select(*_SEGMENT_KEY, *FEATURES, "customers", center_shift)
        )
