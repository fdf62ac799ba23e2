"""Jaccard similarity self-join on texts, without materializing candidate pairs.

A :class:`SetSimilarityMethod` maps each text to a set, and each set to buckets (blocking keys)
that similar sets share. The join then runs in four steps:

1. Identical sets are deduplicated into one *node* with a copy count.
2. Nodes are shuffled by bucket. Only nodes that share a bucket become candidates and have their
   full sets attached.
3. Nodes are grouped into *families* by their largest neighbouring bucket, and families are split
   into *blocks* of bounded size. A node is compared with every block of each family it shares a
   bucket with. A pair of blocks is a *tile*, so every candidate pair falls in exactly one tile and
   no task holds more than one tile.
4. Each tile computes its intersection sizes as a matrix product, and returns link counts and a
   spanning forest.

The *core* of a large family is the nodes within half the maximum distance of its centroid. By the
triangle inequality for Jaccard distance they are all linked, so their links are counted without
pairwise comparison. If only clusters are needed, the core expands to every node linked to the one
closest to the centroid. Large numbers of pages from one template therefore take linear time.

Texts are pre-filtered with a Bloom filter before any join, so few non-candidates are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from runrate.functions.columns import ColumnOrName
from runrate.llm.batches import make_text_udf
from runrate.llm.components import connected_components
from runrate.llm.sieve import split_by_bloom_filter
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize, materialize_with_cleanup

BLOCK_NODES = 512
BLOCK_ELEMENTS = 2**19
CENTRE_SAMPLE = 64
MATRIX_CELLS = 2**22
# Floating-point tolerance, so a similarity exactly at the threshold counts as a link.
SLACK = 1e-12


@dataclass(frozen=True)
class SetSimilarityMethod:
    """Configuration for a set similarity join.

    ``elements`` maps a text to its set and ``buckets`` maps a set to its buckets. Both return
    sorted, distinct int64 arrays.
    """

    elements: Callable[[str], np.ndarray]
    buckets: Callable[[np.ndarray], np.ndarray]
    threshold: float


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays, or 1 if both are empty."""
    total_size = size(left) + size(right)
    return coalesce(
        try_divide(total_size, size(array_union(left, right))) - 1, lit(1.0)
    )


def cluster_by_similarity(docs: DataFrame, method: SetSimilarityMethod) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) and return doc_id, class_id and n_links for every row.

    Two rows are linked if the similarity of their sets meets the threshold. Each cluster is a
    connected component, and its class_id is its minimum doc_id. Empty sets have no links.
    """

    def assign_clusters() -> DataFrame:
        row_digests, clusters = _link_similar_docs(docs, method, count_links=True)
        return lookup_join(row_digests, clusters.drop("node"), ["digest"]).select(
            "node.doc_id",
            coalesce("root", "node")["doc_id"].alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
        )

    return materialize_with_cleanup(docs.sparkSession, assign_clusters)


def dedupe_by_similarity(docs: DataFrame, method: SetSimilarityMethod) -> DataFrame:
    """Keep one unmodified row with the minimum doc_id per :func:`cluster_by_similarity` cluster."""

    def find_duplicates() -> DataFrame:
        row_digests, clusters = _link_similar_docs(docs, method, count_links=False)
        node_counts = row_digests.groupBy("node", "digest").count()
        return (
            lookup_join(
                node_counts,
                clusters.select("digest", "root"),
                ["digest"],
                keys_from=row_digests,
            )
            .selectExpr("node", "node = coalesce(root, node) AS wins", "count")
            .where("NOT wins OR count > 1")
        )

    duplicates = materialize_with_cleanup(docs.sparkSession, find_duplicates)
    possible_duplicates, passthrough = split_by_bloom_filter(
        _with_node_key(docs), duplicates.select("node")
    )
    deduped = _dedupe_nodes(possible_duplicates).join(
        duplicates.where("NOT wins"), "node", "anti"
    )
    return passthrough.unionByName(deduped).select("row.*")


def _node_key(docs: DataFrame) -> Column:
    """Build a row key that tolerates null or duplicate ids and sorts by id, nulls last."""
    node = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    # Cast to the exact type it has once materialized, so joins on it can reuse an earlier shuffle.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return node.cast(f"struct<no_id boolean, doc_id {id_type}, text_hash long>").alias(
        "node"
    )


def _with_node_key(docs: DataFrame) -> DataFrame:
    return docs.select(_node_key(docs), struct("*").alias("row"))


def _dedupe_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by id and text. Each task drops its local duplicates before the shuffle."""
    tiebreaker = xxhash64(col("row").dropFields("text").cast("string"))
    rank = row_number().over(Window.partitionBy("node").orderBy(tiebreaker))
    return rows.withColumn("rank", rank).where("rank = 1").drop("rank")


def _link_similar_docs(
    docs: DataFrame, method: SetSimilarityMethod, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's node and digest, and each linked digest's link count and cluster root.

    If ``count_links`` is false, only the roots are exact.
    """
    docs = docs.select("doc_id", "text")
    signature_udf = make_text_udf(
        partial(_compute_signature, method),
        "struct<digest binary, buckets array<long>>",
    )
    signatures = materialize(
        docs.select(_node_key(docs), signature_udf("text").alias("set")).select(
            "node", "set.*"
        )
    )
    nodes = materialize(
        signatures.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            any_value("buckets").alias("buckets"),
        )
    )
    elements = make_text_udf(method.elements, "array<long>")("row.text").alias(
        "elements"
    )
    families = materialize(_assign_families(nodes))
    prefiltered, _ = split_by_bloom_filter(
        _with_node_key(docs), families.select("node")
    )
    candidate_docs = _dedupe_nodes(prefiltered).join(families, "node")
    candidates = materialize(candidate_docs.select(*families.columns, elements))
    grouped = materialize(_group_candidates(candidates, method.threshold, count_links))
    edges = _verify_candidates(candidates, grouped, method.threshold)
    roots = connected_components(
        edges.select(col("node").alias("a"), col("peer").alias("b"))
    )
    duplicate_links = nodes.where("copies > 1").select(
        "node", (col("copies") - 1).alias("n_links")
    )
    clusters = (
        edges.select("node", "n_links")
        .unionByName(duplicate_links)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("n_links").alias("n_links"),
            coalesce(F.min("root"), "node").alias("root"),
        )
        .join(nodes.select("node", "digest"), "node")
    )
    return signatures.select("node", "digest"), materialize(clusters)


def _compute_signature(
    method: SetSimilarityMethod, text: str | None
) -> tuple[bytes | None, np.ndarray | None]:
    elements = method.elements(text or "")
    if not len(elements):
        return None, None
    return xxhash.xxh3_128_digest(elements), method.buckets(elements)


def _assign_families(nodes: DataFrame) -> DataFrame:
    """Return the copy count, shared buckets and family of each node that shares a bucket.

    A node's family is the largest bucket containing either it or a node it shares a bucket with.
    The larger a bucket is, the fewer families its nodes can be spread across.
    """
    members = nodes.select("node", "copies", explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    largest_bucket = F.max(struct("count", "bucket")).over(Window.partitionBy("node"))
    prefiltered, _ = split_by_bloom_filter(members, shared_buckets.select("bucket"))
    members = lookup_join(materialize(prefiltered), shared_buckets, ["bucket"], "inner")
    members = materialize(
        members.select("node", "copies", "bucket", largest_bucket.alias("largest"))
    )
    bucket_families = materialize(
        members.groupBy("bucket").agg(F.max("largest").alias("family"))
    )
    return (
        lookup_join(members.drop("largest"), bucket_families, ["bucket"], "inner")
        .groupBy("node", "copies")
        .agg(F.max("family").alias("family"), collect_list("bucket").alias("buckets"))
    )


def _verify_candidates(
    candidates: DataFrame, grouped: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (node, peer, n_links) that span each component of linked nodes.

    Summing n_links by node gives its number of links to other nodes' rows.
    """
    required_blocks = greatest(count("*") / BLOCK_NODES, F.sum("size") / BLOCK_ELEMENTS)
    group_stats = grouped.groupBy("group").agg(
        least(ceil(required_blocks), count("*")).alias("n_blocks"),
        F.sum("copies").alias("all_copies"),
        F.min("node").alias("peer"),
    )
    nodes_with_stats = materialize(
        lookup_join(grouped, materialize(group_stats), ["group"], "inner")
    )
    core_edges = nodes_with_stats.where("group.is_core").select(
        "node", "peer", (col("all_copies") - col("copies")).alias("n_links")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tile_edges = (
        _tiles(nodes_with_stats)
        .join(candidates.select("node", "copies", "elements"), "node")
        .groupBy("tile")
        .applyInArrow(verify_tile, core_edges.schema)
    )
    return materialize(tile_edges.unionByName(core_edges))


def _group_candidates(
    candidates: DataFrame, threshold: float, count_links: bool
) -> DataFrame:
    """Assign each node to the core or non-core group of its family.

    A family's centroid is the set of elements found in most of its sampled nodes. A poor centroid
    hurts performance but loses no links.
    """
    n_nodes = col("family.count")
    is_sampled = pmod(xxhash64("node"), n_nodes) < CENTRE_SAMPLE
    centroids = materialize(
        candidates.where((n_nodes > BLOCK_NODES) & is_sampled)
        .select("family", explode("elements").alias("element"))
        .groupBy("family", "element")
        .count()
        .where(col("count") > CENTRE_SAMPLE // 2)
        .groupBy("family")
        .agg(collect_list("element").alias("centre"))
    )
    similarity = jaccard("elements", "centre")
    if not count_links:
        members = lookup_join(candidates, centroids, ["family"], "inner")
        nearest_set = max_by("elements", struct(similarity, "node")).alias("centre")
        centroids = materialize(members.groupBy("family").agg(nearest_set))
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    is_core = isnotnull("centre") & (similarity >= core_threshold)
    return lookup_join(candidates, centroids, ["family"]).select(
        "node",
        "copies",
        "buckets",
        size("elements").alias("size"),
        struct(col("family.bucket").alias("family"), is_core.alias("is_core")).alias(
            "group"
        ),
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each node to every tile that needs it, flagged as left side, right side or both."""
    members = placed.select(
        "node", "group", "n_blocks", explode("buckets").alias("bucket")
    )
    bucket_groups = members.select(
        "bucket", col("group").alias("other"), col("n_blocks").alias("other_blocks")
    ).distinct()
    own_block = struct("group", pmod(F.hash("node"), "n_blocks").alias("block"))
    other_block = struct(col("other").alias("group"), "block")
    return (
        lookup_join(members, bucket_groups, ["bucket"], "inner")
        .where("group != other OR NOT group.is_core")
        .drop("bucket")
        .distinct()
        .withColumn("block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            "node",
            struct(
                least(own_block, other_block).alias("a"),
                greatest(own_block, other_block).alias("b"),
            ).alias("tile"),
            (own_block <= other_block).alias("is_left"),
            (own_block >= other_block).alias("is_right"),
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's component root (minimum node) and link count within a tile."""
    tile = tile.take(pc.sort_indices(pc.struct_field(tile["node"], "doc_id")))
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    sets = tile["elements"].combine_chunks()
    copies = tile["copies"].to_numpy()
    sizes = sets.value_lengths().to_numpy()
    intersection = _intersection_sizes(sets.flatten().to_numpy(), sizes, left, right)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    union = sizes[left, None] + sizes[right] - intersection
    adjacency[np.ix_(left, right)] = intersection >= (threshold - SLACK) * union
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    labels, prev_labels = np.arange(len(tile)), None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = labels[np.where(adjacency, labels, labels[:, None]).min(axis=1)]
    edges = {
        "node": tile["node"],
        "peer": tile["node"].take(labels),
        "n_links": adjacency @ copies,
    }
    return pa.table(edges).filter(adjacency.any(axis=1))


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets indexed by ``left`` and ``right``."""
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((len(left), len(right)))
    chunk_width = max(MATRIX_CELLS // len(sizes), 1)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_width):
        lo, hi = np.searchsorted(columns, (start, start + chunk_width))
        incidence = np.zeros((len(sizes), columns[hi - 1] + 1 - start), np.float32)
        incidence[set_ids[lo:hi], columns[lo:hi] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts
