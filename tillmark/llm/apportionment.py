"""Allocate a budget among any number of parties, as capped fractional shares or as whole seats (Sainte-Lague)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillmark.operators.ranking import with_position
from tillmark.sources.scratch import materialize


def capped_share(parties_df: DataFrame, budget: float) -> Column:
    """Allocate the budget in proportion to `weight`, redistributing the excess until no row exceeds its `cap`.

    Rows with zero weight get nothing. If the caps sum to less than the budget, the remainder is left unallocated.
    """
    weight, cap = col("weight"), col("cap")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        allocated, uncapped_weight = parties_df.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (allocated or 0)) / uncapped_weight) <= scale
        ):
            return least(weight * scale, cap.cast("double"))
        scale = next_scale


def sainte_lague(parties_df: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Return `seats` per `party` and `house` size, awarding seats to the highest quotients votes / (2 * seats + 1).

    Ties go to the party that sorts first, and parties without votes are omitted. No party loses a seat when the
    house size grows, so the allocations for successive sizes can be subtracted from one another.

    Rather than assigning seats one at a time, this bounds each party's seat count. Rounding the shares of a house
    that is smaller by half a seat per party gives a lower bound (`certain`), and one larger by the same amount gives
    an upper bound (`possible`). Only the quotients between the bounds are ranked, about one per party.
    """
    eligible_df = parties_df.filter("votes > 0")
    num_parties, total_votes = eligible_df.agg(count("*"), F.sum("votes")).first()

    def estimate_seats(extra_seats: float) -> Column:
        return floor(
            col("votes")
            / lit(total_votes)
            * greatest(col("house") + extra_seats, lit(0))
            + 0.5
        )

    sizes = lit(sorted(set(house_sizes))).cast("array<bigint>")
    bounds_df = materialize(
        eligible_df.select("party", "votes", explode(sizes).alias("house")).withColumns(
            {
                "certain": estimate_seats(-num_parties / 2 - 1),
                "possible": estimate_seats(num_parties / 2 + 1),
            }
        )
    )
    remaining_df = bounds_df.groupBy("house").agg(
        (col("house") - F.sum("certain")).alias("free")
    )
    candidates_df = (
        bounds_df.filter("possible > certain")
        .withColumn("held", explode(sequence("certain", col("possible") - 1)))
        .selectExpr("house", "party", "votes / (2 * held + 1) AS quotient")
    )
    ranked_df = with_position(
        candidates_df, [desc("quotient"), "party"], within=["house"]
    )
    # Safe to broadcast: `remaining_df` has one row per house size.
    awarded_df = (
        ranked_df.join(broadcast(remaining_df), "house")
        .filter("position <= free")
        .selectExpr("party", "house", "1L AS seats")
    )
    seats_df = bounds_df.selectExpr("party", "house", "certain AS seats").unionByName(
        awarded_df
    )
    return seats_df.groupBy("party", "house").agg(F.sum("seats").alias("seats"))
