"""Near-duplicate detection with MinHash LSH and hub-and-spoke comparisons within each bucket.

Bucket members are compared with a hub instead of with each other, so a group of n copies costs n
comparisons. This star pattern misses a match between two members that both differ from the hub.
Documents whose buckets still span several components are therefore re-bucketed by their rarest
shingles. This prefix filter guarantees that every matching pair shares a bucket (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). Comparison rounds continue until
every bucket is resolved.

These rounds use a bucket's most representative members as hubs, which connects a cluster of edited
copies in one pass. Pairs within the bucket's largest component are skipped, and members with no
possible match are pruned.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.llm.corpus import located_rows, located_texts, locator, sha256, whole_text
from weekbeat.llm.shingles import (
    banded_signature,
    hashed_shingles,
    count_shared_shingles,
)
from weekbeat.operators.components import connected_components
from weekbeat.operators.joins import join_lookup
from weekbeat.operators.ranking import first_row, top_rows
from weekbeat.sources.datasets import create_empty_df
from weekbeat.workspace import release_materialized, materialize, replace_materialized

# The number of hubs per bucket grows by this factor each round, up to _MAX_HUBS.
_HUB_GROWTH = 16
_MAX_HUBS = 1024

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A pair with similarity s shares no band with probability ``(1 - s**band_rows) ** bands``. With
    the defaults that is 5 in a million at the threshold; lower thresholds need fewer ``band_rows``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def surplus(self, overlap: str, size: str, other_size: str) -> Column:
        """Return the scaled margin of ``overlap`` above the threshold for sets of these sizes."""
        total_size = f"({size} + {other_size})"
        return F.expr(
            f"{100 + self.percent}L * {overlap} - {self.percent} * {total_size}"
        )

    def suffices(self, overlap: str, size: str, other_size: str) -> Column:
        """Return whether ``overlap`` meets the similarity threshold for sets of these sizes."""
        return self.surplus(overlap, size, other_size) >= 0


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id``, ``locator`` and ``keeper``.

    Every match is verified on the full shingle sets. ``keeper`` is the locator of the smallest id
    in the connected component, and ``component_id`` is that id; it is null only if no document in
    the component has an id. Documents without words never match.
    """
    text = whole_text()
    signature = banded_signature(
        text, similarity.shingle_words, similarity.bands, similarity.band_rows
    )
    signatures = documents.select(
        locator(), sha256(text).alias("digest"), signature.alias("signature")
    )
    node = F.monotonically_increasing_id().alias("node")
    signatures = materialize(
        signatures.select(node, "locator", "digest", "signature.*")
    )

    # Collapse exact duplicates into a single node.
    non_empty_docs = signatures.filter("size > 0")
    components = _find_components(
        first_row(non_empty_docs, ["digest"], ["node"]), documents, similarity
    )
    digest_components = _with_component_ids(
        non_empty_docs.groupBy("digest").agg(F.min("node").alias("node")), components
    )
    doc_components = join_lookup(
        non_empty_docs.select("locator", "digest", "size"),
        digest_components,
        ["digest"],
    )

    sort_key = F.struct(F.isnull("locator.doc_id"), "locator")
    canonical_docs = doc_components.groupBy("component").agg(
        F.min(sort_key)["locator"].alias("keeper")
    )
    clustered_docs = join_lookup(doc_components, canonical_docs, ["component"]).select(
        "locator", "size", "keeper"
    )
    empty_docs = signatures.filter("size = 0").selectExpr(
        "locator", "size", "locator AS keeper"
    )
    return clustered_docs.union(empty_docs).selectExpr(
        "locator.doc_id",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "locator",
        "keeper",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``find_near_duplicates``."""
    return located_rows(
        documents,
        find_near_duplicates(documents, similarity).filter("locator = keeper"),
    )


def _find_components(
    nodes: DataFrame, documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting those root nodes.

    A bucket member's ``reach`` is an upper bound on its shingle overlap with another member.
    ``inside`` flags the members known to belong to the bucket's largest component.
    """
    members = nodes.selectExpr("explode(buckets) AS bucket", "node", "size")
    initial_cols = {
        "reach": F.col("size"),
        "inside": F.lit(False),
        "component": F.col("node"),
    }
    members = materialize(_filter_unresolved_buckets(members.withColumns(initial_cols)))

    candidate_nodes = materialize(
        nodes.join(members, "node", "left_semi").drop("digest", "buckets")
    )
    texts = located_texts(documents, candidate_nodes).join(candidate_nodes, "locator")
    texts = replace_materialized(candidate_nodes, texts.select("node", "size", "text"))

    components = create_empty_df(
        documents.sparkSession, "node bigint, component bigint"
    )
    hub_count, is_lsh_round = 1, True
    while not members.isEmpty():
        log.info(
            "comparing the members of undecided buckets with %d hubs each", hub_count
        )
        stars = _with_hubs(members, hub_count, similarity)
        edges = materialize(_confirmed(_spokes(stars, similarity), texts, similarity))
        if not edges.isEmpty():
            components = _merged(components, edges)
        remaining = stars.filter("NOT is_hub").select("bucket", "node", "size", "reach")
        if is_lsh_round:
            unresolved_nodes = (
                _filter_unresolved_buckets(_with_component_ids(remaining, components))
                .select("node")
                .distinct()
            )
            texts = replace_materialized(texts, texts.join(unresolved_nodes, "node"))
            remaining = _bucket_by_rare_shingles(texts, similarity)
            is_lsh_round = False
        else:
            hub_count = min(hub_count * _HUB_GROWTH, _MAX_HUBS)
        remaining = replace_materialized(
            members, _with_component_ids(remaining, components)
        )
        members = replace_materialized(
            remaining, _filter_candidates(remaining, similarity)
        )
        release_materialized(edges)
    release_materialized(members, texts)
    return components


def _with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(rows.drop("component"), components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that still span more than one component."""
    is_unresolved = F.expr("min(component) != max(component) AS mixed")
    buckets = (
        members.groupBy("bucket").agg(is_unresolved).filter("mixed").select("bucket")
    )
    return join_lookup(members, buckets, ["bucket"])


def _filter_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep members whose size and ``reach`` allow a cross-component match, and add ``inside``.

    The smaller set of a matching pair must be a ``leader``: its ``reach`` meets the threshold for
    a set of its own size. One of the two must also be outside the largest component. Per-bucket
    minima and maxima are therefore enough to prune members, without enumerating pairs.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("count"),
        F.min("size").alias("smallest"),
        F.min(
            F.when(similarity.suffices("reach", "size", "size"), F.col("size"))
        ).alias("leader"),
        F.max(similarity.surplus("reach", "size", "0")).alias("room"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.expr("max(struct(count, component)).component AS largest"),
        F.min("leader").alias("smallest_leader"),
    )
    outside_stats = join_lookup(component_stats, bucket_stats, ["bucket"]).filter(
        "component != largest"
    )
    outside_stats = outside_stats.groupBy(*bucket_stats.columns).agg(
        F.min("smallest").alias("smallest"), F.max("room").alias("room")
    )
    candidates = join_lookup(members, outside_stats, ["bucket"])
    candidates = candidates.filter(
        similarity.suffices("reach", "size", "smallest_leader")
    )
    in_largest = F.col("component") == F.col("largest")
    within_size_bound = F.col("room") >= similarity.percent * F.col("size")
    candidates = candidates.filter(
        ~in_largest
        | within_size_bound & similarity.suffices("reach", "size", "smallest")
    )
    return candidates.select(*members.columns, in_largest.alias("inside"))


def _with_hubs(
    members: DataFrame, hub_count: int, similarity: SimilarityConfig
) -> DataFrame:
    """Add the ``hubs`` to compare each member with, and an ``is_hub`` flag.

    Hubs are the members with the highest overlap margin, chosen separately inside and outside the
    bucket's largest component. Inside hubs are compared only with outside members. After its
    round, a hub has been compared with all of its possible matches.
    """
    margin = similarity.surplus("reach", "size", "size")
    members = members.withColumn("rank", F.struct((-margin).alias("lack"), "node"))
    hubs = top_rows(members, ["bucket", "inside"], ["rank.lack", "node"], hub_count)
    hub = F.struct("size", "node", "reach", "component")
    hubs_by_side = hubs.withColumn("side", F.expr("explode(array(false, true))"))
    hubs_by_side = hubs_by_side.groupBy("bucket", "side").agg(
        F.collect_list(F.when(F.expr("NOT (inside AND side)"), hub)).alias("hubs"),
        F.expr("max(rank) FILTER (WHERE inside = side) AS last"),
    )
    stars = join_lookup(
        members, hubs_by_side.withColumnRenamed("side", "inside"), ["bucket", "inside"]
    )
    return stars.withColumn("is_hub", F.col("rank") <= F.col("last")).drop(
        "rank", "last"
    )


def _spokes(stars: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct hub-member pairs that are in different components and could match."""
    can_match = similarity.suffices("least(reach, hub.reach)", "size", "hub.size")
    spokes = stars.withColumn("hub", F.explode("hubs")).filter(
        "NOT is_hub OR node > hub.node"
    )
    spokes = spokes.filter(can_match).filter("component != hub.component")
    return spokes.selectExpr(
        "node", "component", "hub.node hub", "hub.component other"
    ).distinct()


def _confirmed(
    spokes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs on their full shingle sets and return the edges between components."""
    pairs = join_lookup(spokes, texts, ["node"])
    pairs = join_lookup(pairs, texts.toDF("hub", "hub_size", "hub_text"), ["hub"])
    overlap = count_shared_shingles(
        F.col("text"), F.col("hub_text"), similarity.shingle_words
    )
    is_match = similarity.suffices("shared", "size", "hub_size")
    return (
        pairs.withColumn("shared", overlap)
        .filter(is_match)
        .select("component", "other")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars to save connected-components iterations."""
    if edges := [np.stack(batch.columns) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        roots, prev_roots = np.arange(len(nodes)), None
        while not np.array_equal(roots, prev_roots):
            prev_roots = roots.copy()
            np.minimum.at(
                roots,
                prev_roots[endpoints].max(axis=0),
                prev_roots[endpoints].min(axis=0),
            )
            roots = roots[roots]
        yield pa.record_batch({"component": nodes, "other": nodes[roots]})


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    stars = edges.hint("rebalance", "other").mapInArrow(_contract_edges, edges.schema)
    component_mapping = connected_components(stars, "component", "other")
    relabeled = join_lookup(
        components, component_mapping.toDF("component", "merged"), ["component"], "left"
    )
    relabeled = relabeled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    merged = materialize(relabeled.union(component_mapping))
    release_materialized(components, component_mapping)
    return merged


def _bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest one it shares with a match.

    Boilerplate ranks last by rarity, so it creates no buckets of otherwise dissimilar documents.
    """
    hashes = hashed_shingles(F.col("text"), similarity.shingle_words)
    shingles = texts.select(F.explode_outer(hashes).alias("bucket"), "node", "size")
    shared_shingles = shingles.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    members = join_lookup(shingles, shared_shingles, ["bucket"])
    members = members.withColumn("reach", F.row_number().over(frequency_window)).drop(
        "count"
    )
    return members.filter(f"100L * reach >= {similarity.percent} * size")
