"""Mix sources according to target weights, so that every output shard has the same source proportions.

The word budget is split into fixed-size blocks. The Sainte-Lague highest quotient method allocates the blocks to
sources shard by shard, giving an integer quota per source and shard. A source's blocks are taken from its documents
concatenated in a seeded random order, wrapping around when they run out. The seed therefore determines which
blocks fill the quotas, and no document is repeated until all others from its source have been used.

Planning shuffles only each document's key, source and size. Large sources are distributed across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillmark.errors import InputError
from tillmark.llm.apportionment import capped_share, sainte_lague
from tillmark.llm.documents import WORD_PATTERN, doc_key, sanitized_text
from tillmark.llm.joins import salted_join
from tillmark.operators.ranking import with_position
from tillmark.sources.scratch import materialize
from tillmark.sources.tables import create_local_dataframe

WORD_WITH_SPACE = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The budget is `budget_share` times the corpus word count, with at most `max_epochs` passes."""

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 64
    shards: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget_share < 0
            or min(self.max_epochs, self.block_words, self.shards) < 1
        ):
            raise InputError(
                "the budget cannot be negative, and epochs, blocks and shards must be at least 1"
            )


def _source_key() -> Column:
    """Build a null-safe join key for `source` that sorts by code point, nulls last."""
    return struct(
        isnull("source").alias("unnamed"), col("source").cast("string").alias("source")
    ).alias("party")


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's `key`, `source` and `size` in words, deduplicated within each source."""
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint")
    return materialize(
        docs.select(
            doc_key(), col("source").cast("string"), word_count.alias("size")
        ).distinct()
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point, nulls last."""
    ranked = with_position(sizes.select(_source_key()).distinct(), ["party"])
    weight = lit(list(map(float, weights)))[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("party.source", weight.alias("weight"))


def source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each source's key (`party`), document count (`uses`), `source_size` and `target` word count.

    `weights` has `source` and `weight` columns and is summed per source. A source without a positive, finite
    weight gets a zero target. Any budget a source cannot fill in `max_epochs` passes is redistributed by weight.
    """
    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(_source_key())
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(
        sizes.groupBy(_source_key())
        .agg(count("*").alias("uses"), F.sum("size").alias("source_size"))
        .join(valid_weights, "party", "left")
        .withColumns(
            {
                "weight": zeroifnull("weight"),
                "cap": col("source_size") * config.max_epochs,
            }
        )
    )
    budget = config.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    return sources.select(
        "party", "uses", "source_size", capped_share(sources, budget).alias("target")
    )


def shard_quotas(targets: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the `blocks` quota and `first_block` per `party` and `shard`. Shard sizes differ by at most one block."""
    total_blocks = round(
        round(targets.agg(F.sum("target")).first()[0] or 0) / config.block_words
    )
    shard_ends = [
        total_blocks * (shard + 1) // config.shards for shard in range(config.shards)
    ]
    shards = create_local_dataframe(
        targets.sparkSession, enumerate(shard_ends), "shard int, house bigint"
    )
    allocations = sainte_lague(
        targets.selectExpr("party", "target AS votes"), shard_ends
    ).join(broadcast(shards), "house")
    first_block = lag("seats", default=0).over(
        Window.partitionBy("party").orderBy("shard")
    )
    return allocations.select(
        "party",
        "shard",
        first_block.alias("first_block"),
        (col("seats") - first_block).alias("blocks"),
    )


def _shard_overlaps(epoch: Column) -> Column:
    """Intersect a document's word range in `epoch` with its source's per-shard word ranges (`stretches`)."""
    start = epoch * col("source_size") + col("reached") - col("size")
    stop = start + col("size")

    def overlap_size(shard_range: Column) -> Column:
        return least(shard_range["stop"], stop) - greatest(shard_range["start"], start)

    return transform(
        F.filter("stretches", lambda shard_range: overlap_size(shard_range) > 0),
        lambda shard_range: struct(
            shard_range["shard"].alias("shard"),
            epoch.alias("epoch"),
            (greatest(shard_range["start"], start) - start).alias("first_word"),
            overlap_size(shard_range).alias("taken"),
        ),
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `pieces` for each row of `measure_sizes`.

    Each piece records a `shard`, an `epoch`, a starting offset (`first_word`) and a word count.
    Each source's sampled word count is within about one block of its target. A null source is treated like any other,
    and null or wordless texts are never sampled. The plan depends on the rows and the seed, not on partitioning.
    """
    targets = source_targets(sizes, weights, config)
    shard_range = struct(
        "shard",
        (col("first_block") * config.block_words).alias("start"),
        ((col("first_block") + col("blocks")) * config.block_words).alias("stop"),
    )
    shard_ranges = (
        shard_quotas(targets, config)
        .groupBy("party")
        .agg(collect_list(shard_range).alias("stretches"))
    )
    sources = targets.join(shard_ranges, "party", "left").withColumn(
        "stretches", coalesce(sort_array("stretches"), array())
    )
    with_sort_key = sizes.select(
        "key", _source_key(), "size", xxhash64(lit(config.seed), "key").alias("lot")
    )
    ranked = with_position(
        with_sort_key, ["lot", "key"], within=["party"], running={"reached": "size"}
    )
    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    return (
        salted_join(ranked, materialize(sources), "party", spread_by="key")
        .withColumn("pieces", flatten(transform(epochs, _shard_overlaps)))
        .withColumn(
            "taken",
            expr("aggregate(pieces.taken, 0L, (total, words) -> total + words)"),
        )
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "party.source",
            "pieces",
            "key",
        )
    )


def assemble_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mix: one row per piece, with the document's columns plus `shard`, `epoch`, `first_word` and `taken`.

    These four overwrite existing columns of the same name. Text is unchanged unless a quota boundary splits the
    document, in which case it is sliced to the piece's words and `n_chars`, if present, is updated to match.
    """
    unique_docs = docs.select(
        doc_key(), _source_key(), struct("*").alias("row")
    ).dropDuplicates(["key", "party"])
    pieces = plan.select("key", _source_key(), "size", explode("pieces").alias("piece"))
    words = regexp_extract_all("row.text", lit(WORD_WITH_SPACE), 0)
    piece_words = F.slice(
        words, (col("piece.first_word") + 1).cast("int"), col("piece.taken").cast("int")
    )
    joined = unique_docs.join(pieces, ["key", "party"]).withColumn(
        "part", when(col("piece.taken") < col("size"), array_join(piece_words, ""))
    )
    row = col("row").withField("text", coalesce("part", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("part").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    for name in pieces.schema["piece"].dataType.names:
        row = row.withField(name, col("piece")[name])
    return joined.select(row.alias("row")).select("row.*")
