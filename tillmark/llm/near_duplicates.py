"""Cluster exact and near-duplicate documents with MinHash LSH.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no comparisons.
2. Each node is assigned one bucket per signature band. A bucket forms a star graph with its minimum node as the hub,
   and each node is compared with its minimum hub. This gives fewer candidate edges than nodes at any bucket size.
3. Candidate edges are verified against the full shingle sets and merged into connected components.
4. Two nodes may be similar even if neither is similar to their hub. Where a bucket still spans multiple components,
   each node outside the largest component is compared with its whole neighbourhood. This runs in bounded-size tiles
   that emit only the edges they find. The cost is the number of such nodes times the size of their neighbourhood.

Any two similar documents that share a bucket therefore end up in the same component, and every edge is verified.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillmark.llm.batches import (
    Columns,
    matrix_to_list_array,
    apply_text_kernel,
    slice_by_bytes,
)
from tillmark.llm.components import connected_components
from tillmark.llm.documents import (
    select_keyed_rows,
    select_keyed_texts,
    exclude_documents,
)
from tillmark.llm.joins import (
    materialize_lookup,
    shuffle_partitions,
    salted_join,
    prefilter_by_keys,
)
from tillmark.llm.minhash import MinHash
from tillmark.llm.words import dense_ids
from tillmark.sources.scratch import materialize, stashed

TILE_SHINGLES = 500_000
# Lower bound when shrinking tiles to spread a neighbourhood across more tasks.
MIN_TILE_SHINGLES = 15_000


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batch(batch: pa.Array) -> Columns:
        sets = minhash.shingle_sets(batch)
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            matrix_to_list_array(minhash.buckets(sets)),
        )

    signature = apply_text_kernel(
        hash_batch,
        "n_shingles bigint, set_hash binary, buckets array<bigint>",
        col("text"),
    )
    return texts.select("key", signature.alias("signature")).select(
        "key", "signature.*"
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `hub` for all buckets with more than one node."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    return salted_join(node_buckets, materialize(hubs), "bucket", spread_by="node")


def _is_similar(minhash: MinHash, left_col: str, right_col: str) -> Column:
    def compare(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        is_match = [
            minhash.is_link(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for chunk in slice_by_bytes(left_texts)
            for a, b in zip(
                minhash.shingle_sets(left_texts[chunk]),
                minhash.shingle_sets(right_texts[chunk]),
            )
        ]
        return pa.array(is_match, pa.bool_())

    return arrow_udf(compare, "boolean")(left_col, right_col)


def _star_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    spokes = candidates.filter("node != hub")
    hub_counts = spokes.groupBy("hub").agg(count("*").alias("uses"))
    with stashed(
        candidates.selectExpr("node AS hub", "text AS hub_text").join(hub_counts, "hub")
    ) as hubs:
        pairs = salted_join(spokes, hubs, "hub", spread_by="node")
        return connected_components(
            pairs.filter(_is_similar(minhash, "text", "hub_text")).select("node", "hub")
        )


def _find_unresolved_neighbourhoods(
    star_edges: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the nodes of buckets that span multiple components, with the bucket's minimum hub as `neighbourhood`."""
    node_roots = candidates.join(components, "node", "left").selectExpr(
        "node", "hub", "n_shingles", "coalesce(root, node) AS root"
    )
    members = star_edges.drop("hub").join(node_roots, "node")
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("hub").alias("neighbourhood"),
            count("*").alias("uses"),
            (F.min("root") != F.max("root")).alias("open"),
        )
        .filter("open")
    )
    joined = salted_join(
        members, materialize(unresolved_buckets), "bucket", spread_by="node"
    )
    return joined.select("neighbourhood", "node", "root", "n_shingles").distinct()


def _assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Partition neighbourhoods so each node outside the largest component (`stray`) shares a `tile` with every member."""
    shingles_per_partition = (
        members.agg(F.sum("n_shingles")).first()[0] or 0
    ) // shuffle_partitions(members)
    tile_size = min(tile_shingles, max(shingles_per_partition, MIN_TILE_SHINGLES))
    grids = (
        members.groupBy("neighbourhood", "root")
        .agg(F.sum("n_shingles").alias("size"), count("*").alias("uses"))
        .groupBy("neighbourhood")
        .agg(
            F.max(struct("size", "root"))["root"].alias("largest"),
            ceil((F.sum("size") - F.max("size")) / tile_size).alias("height"),
            ceil(F.sum("size") / tile_size).alias("width"),
            F.sum("uses").alias("uses"),
        )
    )
    row, column = (
        pmod(xxhash64("node"), dimension) for dimension in ("height", "width")
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            (row * col("width") + column).alias("tile"), lit(is_probe).alias("stray")
        )

    member_tiles = transform(
        sequence(lit(0), col("height") - 1), lambda i: assign_tile(i, column, False)
    )
    probe_tiles = transform(
        sequence(lit(0), col("width") - 1), lambda j: assign_tile(row, j, True)
    )
    tiles = when(col("root") == col("largest"), member_tiles).otherwise(
        concat(member_tiles, probe_tiles)
    )
    members_with_grid = salted_join(
        members, materialize(grids), "neighbourhood", spread_by="node"
    )
    return members_with_grid.select("neighbourhood", "node", "root", inline(tiles))


def _find_cross_component_links(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between component roots, one for each merge found within a tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = minhash.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array(list(map(len, sets)))
        shingle_ids = dense_ids(np.concatenate(sets))
        starts, row_by_root = np.cumsum(sizes) - sizes, {}
        # Label each row with the index of a representative row from its component.
        labels = np.array(
            [
                row_by_root.setdefault(str(root), row)
                for row, root in enumerate(tile["root"].to_pylist())
            ]
        )
        edges = []
        for probe in np.flatnonzero(tile["stray"].to_numpy()):
            in_probe = np.zeros(len(shingle_ids), bool)
            in_probe[shingle_ids[starts[probe] : starts[probe] + sizes[probe]]] = True
            intersection_sizes = np.add.reduceat(
                in_probe[shingle_ids], starts, dtype=np.int64
            )
            matched_labels = np.setdiff1d(
                labels[minhash.is_link(intersection_sizes, sizes + sizes[probe])],
                labels[probe],
            )
            edges += [(labels[probe], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[probe]
        src_rows, dst_rows = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {"node": tile["root"].take(src_rows), "root": tile["root"].take(dst_rows)}
        )

    schema = tiles.selectExpr("root AS node", "root").schema
    return tiles.groupBy("neighbourhood", "tile").applyInArrow(find_tile_edges, schema)


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, tile_shingles: int
) -> DataFrame:
    with stashed(_build_star_edges(nodes)) as star_edges:
        min_hubs = star_edges.groupBy("node").agg(F.min("hub").alias("hub"))
        edges = materialize(min_hubs.join(nodes.select("node", "n_shingles"), "node"))
        node_texts = prefilter_by_keys(
            texts.withColumnRenamed("key", "node"), edges, "node"
        ).join(edges.hint("merge"), "node")
        with stashed(node_texts.dropDuplicates(["node"])) as candidates:
            components = _star_components(candidates, minhash)
            members = materialize(
                _find_unresolved_neighbourhoods(star_edges, candidates, components)
            )
            tiles = (
                _assign_tiles(members, tile_shingles)
                .join(candidates.select("node", "text"), "node")
                .drop("node")
            )
            return connected_components(
                components.unionByName(_find_cross_component_links(tiles, minhash))
            )


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `kept` and `key` for every row.

    The first document of each component is kept. Null and wordless texts never match, and the similarity threshold
    is inclusive. Duplicate rows get the same result. `tile_shingles` bounds per-task memory
    and does not affect the result.
    """
    texts = select_keyed_texts(docs)
    with stashed(_compute_signatures(texts, minhash)) as signatures:
        non_empty = signatures.filter("n_shingles > 0")
        distinct_sets = non_empty.groupBy("set_hash", "n_shingles").agg(
            F.min("key").alias("node"),
            first("buckets").alias("buckets"),
            count("*").alias("uses"),
        )
        with stashed(distinct_sets) as nodes:
            roots = nodes.join(
                _find_components(texts, nodes, minhash, tile_shingles), "node", "left"
            )
            lookup = materialize(
                roots.selectExpr("set_hash", "coalesce(root, node) AS root", "uses")
            )
            clustered = salted_join(
                non_empty, lookup, "set_hash", spread_by="key"
            ).select("key", "n_shingles", "root")
            empty_docs = signatures.filter("n_shingles = 0").selectExpr(
                "key", "n_shingles", "key AS root"
            )
            columns = (
                "key.doc_id",
                "n_shingles",
                "root.doc_id AS component_id",
                "key = root AS kept",
                "key",
            )
            return materialize(clustered.unionByName(empty_docs).selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified row per component of `group_near_duplicates`, even if that row has exact duplicates."""
    key_counts = (
        group_near_duplicates(docs, minhash)
        .groupBy("key", "kept")
        .agg(count("*").alias("rows"))
    )
    duplicates = materialize(key_counts.filter("NOT kept OR rows > 1"))
    remaining = exclude_documents(docs, duplicates)
    keys_to_restore = duplicates.filter("kept").select("key")
    if not keys_to_restore.count():
        return remaining
    deduplicated = (
        select_keyed_rows(docs)
        .join(materialize_lookup(keys_to_restore), "key")
        .dropDuplicates(["key"])
    )
    return remaining.union(deduplicated.select("row.*"))
