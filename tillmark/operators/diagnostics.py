"""Distribution and correlation diagnostics for the three RFM measures."""

from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
)

from tillmark.functions.numbers import sample_skewness
from tillmark.operators.customers import MEASURES, VALIDITY_RULES
from tillmark.operators.distribution import (
    QUARTILES,
    box_plot_table,
    with_cumulative_counts,
    histogram,
    quantiles,
    unpivot_values,
    value_counts,
)
from tillmark.operators.relational import (
    explode_labelled_rows,
    broadcast_if_few_rows,
    summary_rows,
)
from tillmark.sources.scratch import materialize

TAIL_QUANTILES = {"q90": 0.9, "q95": 0.95, "q99": 0.99, "q999": 0.999}
ESTIMATED_QUANTILES = {
    "Q1": 0.25,
    "Median": 0.5,
    "Q3": 0.75,
    "Q90": 0.9,
    "Q95": 0.95,
    "Q99": 0.99,
    "Q999": 0.999,
}
SKETCH_ACCURACY = 20_000
MEASURE_BINS = 50


def distribution_summary(customers: DataFrame) -> DataFrame:
    """Compute moments and exact quantiles of each measure's non-null values, including invalid values."""
    moments = summary_rows(
        customers,
        "variable",
        {
            label: {
                "value_count": count(name),
                "mean_value": expr(f"avg(double({name}))"),
                "std_value": stddev_samp(name),
                "min_value": expr(f"double(min({name}))"),
                "max_value": expr(f"double(max({name}))"),
                "skewness": sample_skewness(name),
                "missing_count": expr(f"count_if({name} IS NULL)"),
                "invalid_count": expr(f"count_if(NOT {VALIDITY_RULES[name]})"),
            }
            for label, name in MEASURES.items()
        },
    )
    exact_quantiles = quantiles(
        value_counts(unpivot_values(customers, MEASURES)), QUARTILES | TAIL_QUANTILES
    )
    return moments.join(exact_quantiles, "variable", "left").select(
        "variable",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        "skewness",
        *TAIL_QUANTILES,
        "missing_count",
        "invalid_count",
    )


def approx_quantiles(customers: DataFrame) -> DataFrame:
    """Estimate quantiles in one pass using mergeable sketches. The rank error is at most about n / 20,000."""
    estimates = percentile_approx(
        "value", list(ESTIMATED_QUANTILES.values()), SKETCH_ACCURACY
    )
    estimates_by_name = map_from_arrays(lit(list(ESTIMATED_QUANTILES)), "estimates")
    return (
        unpivot_values(customers, MEASURES)
        .groupBy("variable")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_name).alias("quantile_name", "estimate"))
        .select("variable", "quantile_name", "value_count", "estimate")
    )


def box_plots(customers: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each measure."""
    return box_plot_table(unpivot_values(customers, MEASURES), MEASURES)


def measure_histograms(customers: DataFrame, bins: int = MEASURE_BINS) -> DataFrame:
    """Count customers in equal-width bins for each measure, on both the raw and ln(1 + value) scales."""
    values = unpivot_values(customers, MEASURES).selectExpr(
        "variable",
        "stack(2, 'raw', value, 'log', log1p(value)) AS (value_scale, value)",
    )
    # The epsilon prevents floating-point error from putting a value on a bin edge into the lower bin.
    bin_expr = f"floor((value - low) / ((high - low) / {bins}) + 1e-9)"
    return histogram(
        values, ["variable", "value_scale"], bins, bin_expr
    ).withColumnRenamed("count", "customers")


def spearman_matrix(customers: DataFrame) -> DataFrame:
    """Compute the Spearman correlation for every ordered pair of measures and flag the strongest pair.

    Ties get their average rank, so each distinct value has one rank, which is joined from a lookup table
    instead of sorting the rows. Ranks are doubled and centred, which makes them integers with mean 0.
    """
    ranks = materialize(
        with_cumulative_counts(
            value_counts(unpivot_values(customers, MEASURES))
        ).selectExpr("variable", "value", "double(2 * below + weight - total) AS rank")
    )
    distinct_counts = dict(ranks.groupBy("variable").count().collect())
    ranked = customers.selectExpr(
        *(f"double({name}) AS {name}_value" for name in MEASURES.values())
    )
    for label, name in MEASURES.items():
        lookup = ranks.filter(f"variable = '{label}'").selectExpr(
            f"value AS {name}_value", f"rank AS {label}"
        )
        ranked = ranked.join(
            broadcast_if_few_rows(lookup, distinct_counts.get(label, 0)),
            f"{name}_value",
        )
    correlations = ranked.selectExpr(
        *(
            f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS {a}_{b}"
            for a, b in combinations_with_replacement(MEASURES, 2)
        )
    )
    pairs = [f"{a}_{b}" for a, b in combinations(MEASURES, 2)]
    abs_correlations = array(*(F.round(F.abs(pair), 12) for pair in pairs))
    strongest_pair = get(
        lit(pairs),
        (array_position(abs_correlations, array_max(abs_correlations)) - 1).cast("int"),
    )
    cells = {
        f"{a}_{b}": {
            "variable1": lit(a),
            "variable2": lit(b),
            "spearman": col(f"{b}_{a}" if f"{b}_{a}" in pairs else f"{a}_{b}"),
        }
        for a, b in product(MEASURES, repeat=2)
    }
    return correlations.select(
        explode_labelled_rows("pair", cells), strongest_pair.alias("strongest")
    ).selectExpr(
        "variable1", "variable2", "spearman", "pair <=> strongest AS is_strongest"
    )
