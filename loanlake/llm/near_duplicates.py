"""Cluster near-duplicate documents using MinHash LSH banding and connected components.

1. Collapse exact duplicates into one node, and compute each node's band keys.
2. Use the smallest node in each LSH bucket as its pivot. Buckets with the same pivot form a
   neighbourhood, so any two nodes that share a band share a neighbourhood, and each node is in few.
3. Split neighbourhoods into tiles of bounded size, each including the pivot. A task verifies a
   tile's candidates by signature and on the full shingle sets, and returns a spanning forest
   rather than all matching pairs.
4. In neighbourhoods with several tiles, two kinds of nodes are resolved at linear cost: the largest
   component, which holds the bulk of the true near-duplicates, and false positives with too many
   unique shingles to match. The rest are compared with all others in tile pairs; no bucket is
   truncated.

Text is shuffled only for nodes that share a band.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanlake.llm.components import connected_components, with_component_root
from loanlake.llm.corpus import content_hash, materialize_lookup, settled
from loanlake.llm.minhash import MinHash
from loanlake.llm.texts import to_list_array, map_texts, split_batches
from loanlake.operators.joins import prepare_for_skew_join

_TILE_TEXTS = 256


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, *, tile_bytes: int = 1 << 21
) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a near-duplicate cluster.

    ``minhash`` defines when two texts match: by default, a Jaccard similarity of at least 0.8 over
    five-word shingles. ``tile_bytes`` controls how much text a task compares at once and does not
    affect the result.

    Returns one row per input row: ``doc_id``, ``digest`` (the content hash), ``n_shingles``,
    ``component_id`` (the smallest id in the cluster) and ``kept`` (whether this row has that id).

    Text that is null or has no words never matches. Rows with a null id are matched normally, but
    kept only if their cluster has no non-null id. If different texts share a cluster's smallest id,
    one is kept; rows with identical id and text all get the same result. Other columns are ignored,
    and empty input produces empty output.
    """
    minhash = minhash or MinHash()
    signatures = settled(_compute_signatures(docs, minhash))
    nodes = settled(
        signatures.filter("n_shingles > 0")
        .groupBy("digest", "size", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = settled(_build_neighbourhoods(nodes, tile_bytes))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node"
    )
    texts = settled(
        docs.select(content_hash("text").alias("digest"), "text")
        .join(materialize_lookup(candidates), "digest")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    tiled_members = settled(_assign_tiles(members))
    roots = connected_components(
        _compare(_tiles_with_pivot(tiled_members), texts, minhash)
    )
    multi_tile_members = tiled_members.filter("n_tiles > 1").drop("n_tiles", "tile")
    if not multi_tile_members.isEmpty():
        remaining_candidates = with_component_root(
            _prune_candidates(multi_tile_members, texts, minhash), roots
        )
        cross_tile_edges = _compare(
            _build_tile_pairs(settled(remaining_candidates)), texts, minhash
        )
        roots = connected_components(roots.unionByName(cross_tile_edges))

    nodes_with_root = with_component_root(
        nodes.select("node", "digest", "doc_id"), roots
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    canonical_docs = prepare_for_skew_join(
        nodes_with_root.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    is_unclustered = col("first").isNull()
    is_canonical = struct("doc_id", "digest") == struct("first.doc_id", "first.digest")
    clusters = nodes_with_root.join(canonical_docs, "root").select("digest", "first")
    return signatures.join(clusters, "digest", "left").select(
        "doc_id",
        "digest",
        "n_shingles",
        when(is_unclustered, col("doc_id"))
        .otherwise(col("first.doc_id"))
        .alias("component_id"),
        (is_unclustered | is_canonical).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`find_near_duplicates`.

    Rows with identical id and text are also deduplicated.
    """
    join_key = struct(
        docs["doc_id"].alias("doc_id"), content_hash(docs["text"]).alias("digest")
    )
    # Only dropped or repeated rows need handling; all others pass through without a shuffle.
    duplicate_keys = materialize_lookup(
        find_near_duplicates(docs, minhash)
        .groupBy(struct("doc_id", "digest").alias("key"), "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not duplicate_keys.filter("kept").isEmpty():
        exact_duplicates = keyed_docs.join(
            duplicate_keys.filter("kept"), "key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def _compute_signatures(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_band_keys(texts):
        shingle_sets = minhash.shingle_sets(texts)
        band_keys = minhash.band_keys(minhash.signatures(shingle_sets))
        bands = to_list_array(
            np.full(len(shingle_sets), minhash.n_bands), band_keys.ravel()
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "bands": bands,
        }

    hashed_docs = docs.select(
        "doc_id",
        content_hash("text").alias("digest"),
        octet_length("text").alias("size"),
        "text",
    )
    return map_texts(
        hashed_docs, compute_band_keys, "n_shingles long, bands array<long>"
    )


def _build_neighbourhoods(nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each member's ``pivot``, ``node``, ``n_shingles`` and ``weight`` (tile fraction)."""
    weight = greatest(least(col("size") / tile_bytes, lit(0.5)), lit(1 / _TILE_TEXTS))
    member_cols = "node", "n_shingles", "weight"
    node_bands = nodes.withColumn("weight", weight).select(
        *member_cols, explode("bands").alias("band")
    )
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("pivot"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        node_bands.join(prepare_for_skew_join(buckets), "band")
        .select("pivot", *member_cols)
        .distinct()
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to a ``tile``, and add its neighbourhood's ``n_members`` and ``n_tiles``."""
    counts = members.groupBy("pivot").agg(
        count("*").alias("n_members"), ceil(F.sum("weight")).alias("n_tiles")
    )
    tile = pmod(xxhash64("node"), "n_tiles")
    return members.join(prepare_for_skew_join(counts), "pivot").withColumn("tile", tile)


def _tiles_with_pivot(tiled_members: DataFrame) -> DataFrame:
    all_tiles = sequence(lit(0), col("n_tiles") - 1)
    tiles = when(col("node") == col("pivot"), all_tiles).otherwise(array("tile"))
    return tiled_members.withColumn("tile", explode(tiles)).select(
        struct("pivot", "tile").alias("cell"), "node", col("node").alias("root")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members of large neighbourhoods that provably cannot match any other member.

    A node's ``reach`` is an upper bound on the size of any set it can match, derived from how many
    shingles are unique to it. Two nodes whose reach is below their own size cannot match each other.
    """

    def count_shingle_frequencies(batches):
        for batch in split_batches(batches, "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            unique = np.unique_all(np.concatenate(shingle_sets).view(np.int64))
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )[unique.indices]
            yield pa.record_batch(
                [unique.values, nodes, unique.counts], ["shingle", "node", "n"]
            )

    members_to_check = members.filter(col("n_members") > _TILE_TEXTS)
    unshared_counts = (
        texts.join(members_to_check.select("node").distinct(), "node")
        .mapInArrow(count_shingle_frequencies, "shingle long, node long, n long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("n").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )
    n_shared_sql = "(n_shingles - coalesce(n_unshared, 0))"
    max_match_size = expr(
        f"{n_shared_sql} * {100 + minhash.percent} DIV {minhash.percent} - n_shingles"
    )
    size_bounds = settled(
        members_to_check.join(unshared_counts, "node", "left").withColumn(
            "reach", max_match_size
        )
    )
    min_sizes = (
        size_bounds.filter("reach >= n_shingles")
        .groupBy("pivot")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    candidates = size_bounds.join(prepare_for_skew_join(min_sizes), "pivot").filter(
        "reach >= smallest"
    )
    return candidates.select(members.columns).union(
        members.filter(col("n_members") <= _TILE_TEXTS)
    )


def _build_tile_pairs(members: DataFrame) -> DataFrame:
    """Build tile pairs (cells) covering all node pairs except those inside the largest component.

    Tiles of nodes outside that component are numbered first, so a cell's lower tile number always
    refers to one of them.
    """
    component_weights = members.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight")
    )
    tile_layout = settled(
        component_weights.groupBy("pivot")
        .agg(
            max_by("root", "weight").alias("main"),
            ceil(F.max("weight")).alias("n_main"),
            ceil(F.sum("weight") - F.max("weight")).alias("n_other"),
        )
        .filter("n_other > 0")
    )
    is_main = col("root") == col("main")
    n_other = col("n_other")
    tile = col("tile")

    def hash_to_tile(n_tiles_col: str) -> Column:
        return pmod(xxhash64("node"), n_tiles_col)

    n_partners = when(is_main, n_other).otherwise(n_other + col("n_main"))
    cell = struct("pivot", least(tile, col("partner")), greatest(tile, col("partner")))
    return (
        members.join(tile_layout, "pivot")
        .withColumn(
            "tile",
            when(is_main, n_other + hash_to_tile("n_main")).otherwise(
                hash_to_tile("n_other")
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(cell.alias("cell"), "node", "root")
    )


def _compare(cells: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between the roots of matching nodes; each cell emits fewer edges than nodes."""

    def find_edges(batches):
        for batch in batches:
            old_roots, new_roots = [], []
            for cell in batch["members"]:
                old_roots.append(cell.values.field("root").to_numpy())
                new_roots.append(
                    minhash.merge_groups(cell.values.field("text"), old_roots[-1])
                )
            if old_roots:
                edges = np.unique(
                    [np.concatenate(old_roots), np.concatenate(new_roots)], axis=1
                )
                yield pa.record_batch(
                    list(edges[:, edges[0] != edges[1]]), ["node", "root"]
                )

    return (
        cells.join(texts, "node")
        .repartition("cell")
        .groupBy("cell")
        .agg(collect_list(struct("root", "text")).alias("members"))
        .select("members")
        .mapInArrow(find_edges, "node long, root long")
    )
