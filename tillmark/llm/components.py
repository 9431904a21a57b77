"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tillmark.llm.joins import salted_join
from tillmark.sources.scratch import materialize


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum ID among each node and its neighbours (`lowest`), plus its `parents` and `children` counts."""
    endpoints = array(
        struct(col("node").alias("end"), "parent", lit(True).alias("upward")),
        struct(col("parent").alias("end"), "parent", lit(False).alias("upward")),
    )
    return (
        edges.select(inline(endpoints))
        .groupBy("end")
        .agg(
            F.min("parent").alias("lowest"),
            count_if("upward").alias("parents"),
            count_if(~col("upward")).alias("children"),
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's children to the smallest node in its neighbourhood."""
    parents_df = nodes.selectExpr("end AS parent", "lowest", "children AS uses").filter(
        "uses > 0"
    )
    return salted_join(edges, parents_df, "parent", spread_by="node").selectExpr(
        "node", "lowest AS parent"
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and reconnect its other parents to that parent."""
    children_df = nodes.selectExpr("end AS node", "lowest", "parents AS uses").filter(
        "uses > 0"
    )
    joined_df = salted_join(edges, children_df, "node", spread_by="parent")
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component. Roots are omitted.

    The edge count never grows, and even a chain of n nodes converges in about log(n) steps.
    Each step is checkpointed.
    """
    endpoints = greatest(*pairs_df.columns).alias("node"), least(
        *pairs_df.columns
    ).alias("parent")
    edges = pairs_df.select(*endpoints).filter("node != parent")
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct())
        nodes = materialize(_neighbourhoods(edges))
        if not nodes.filter("parents > 0 AND parents + children > 1").count():
            return edges.withColumnRenamed("parent", "root")
        edges = step(edges, nodes)
