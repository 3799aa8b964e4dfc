"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Exact duplicates are first collapsed into one node. Nodes whose signatures match on an entire band
share a bucket. Each bucket's most representative node becomes its leader, and all buckets with the
same leader form a candidate group. Similarities within each group are then computed exactly, so
LSH can cause false negatives but not false positives. Clusters are the connected components of
the similarity graph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.corpus import document_key, text_or_empty, pack_row
from tallyhouse.llm.darts import dart_minhash_signatures
from tallyhouse.llm.hashing import combine_hashes, mix64
from tallyhouse.llm.lists import Lists
from tallyhouse.llm.near_links import SimilarityConfig, build_spanning_edges
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.skew import hot_keys_from_counts
from tallyhouse.sources.scratch import Scratch, materialize


@dataclass(frozen=True)
class LshConfig:
    """LSH banding parameters. The defaults miss one in 20,000 pairs with similarity 0.8."""

    bands: int = 25
    rows: int = 5

    def buckets(self, elements: Lists, weights: np.ndarray) -> Lists:
        """Return one bucket per band for each weighted set; empty sets get no buckets."""
        signatures = dart_minhash_signatures(elements, weights, self.bands * self.rows)
        buckets = mix64(np.arange(self.bands))
        for row in range(self.rows):
            buckets = combine_hashes(buckets, signatures[:, row :: self.rows])
        all_buckets = Lists(buckets.ravel(), np.arange(len(elements) + 1) * self.bands)
        return all_buckets.where(all_buckets.for_each_value(elements.sizes() > 0))


def cluster_near_duplicates(
    documents: DataFrame,
    similarity_config: SimilarityConfig = SimilarityConfig(),
    lsh_config: LshConfig = LshConfig(),
) -> DataFrame:
    """Return each row's `key`, its cluster's `class_id` and `class_size`, and a `kept` flag.

    The document with the smallest id is kept, and its id becomes the cluster id. Words are split
    on whitespace and compared after ASCII lowercasing. A text shorter than the shingle size is
    treated as a single shingle, and texts are never truncated.

    Null texts are treated as empty, and texts without words cluster only with exact duplicates.
    Null ids sort last, and ties on id are broken by text hash. Duplicate rows are all counted and
    get the same result. Other columns are ignored, and empty input produces empty output.
    """

    def compute_buckets(texts: pa.Array) -> Lists:
        return lsh_config.buckets(*similarity_config.weighted_shingles(texts))

    with Scratch(documents.sparkSession) as scratch:
        sketches_df = scratch.keep(
            documents.select(
                document_key(),
                F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
                F.octet_length(text_or_empty()).alias("bytes"),
                make_text_udf(compute_buckets, "array<long>")("text").alias("buckets"),
            )
        )
        nodes_df = scratch.keep(_build_text_nodes(sketches_df))
        members_df = scratch.keep(_build_candidate_groups(nodes_df, scratch))
        candidates_df = nodes_df.select("node", "first.key").join(
            members_df, "node", "semi"
        )
        texts_df = _deduplicate_by_key(documents.select(document_key(), "text")).join(
            candidates_df, "key"
        )
        edges_df = build_spanning_edges(
            members_df, texts_df.select("node", "text"), similarity_config, scratch
        )
        clusters_df = scratch.keep(
            _assign_clusters(nodes_df, connected_components(edges_df, scratch), scratch)
        )
        hot_digests = hot_keys_from_counts(nodes_df, ["digest"], "copies")
        joined_df = salted_join(
            sketches_df.select("key", "digest"),
            clusters_df,
            ["digest"],
            hot=hot_digests,
        )
        return materialize(
            joined_df.selectExpr(
                "key", "head.doc_id AS class_id", "class_size", "key = head AS kept"
            )
        )


def drop_near_duplicates(documents: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Return one document per cluster in `clusters_df`, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    deduplicated_df = _deduplicate_by_key(documents.select(document_key(), pack_row()))
    return deduplicated_df.join(clusters_df.where("kept"), "key", "semi").select(
        "row.*"
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    hashed_df = df.withColumn("content", content_hash)
    return top_per_group(hashed_df, ["key"], ["content"], 1, "rank").select(df.columns)


def _build_text_nodes(sketches_df: DataFrame) -> DataFrame:
    """Return a `node` id, the number of `copies` and the `first` document per distinct text."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_texts_df = sketches_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.first("bytes").alias("bytes"),
        F.first("buckets").alias("buckets"),
    )
    return distinct_texts_df.withColumn("node", F.monotonically_increasing_id())


def _build_candidate_groups(nodes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (`leader`, `node`, `bytes`) rows such that any two nodes in a bucket share a leader.

    The leader is the node whose shared buckets have the largest total size. Among edited copies
    this favours the original, which most of the others match.
    """
    node_buckets_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets_df = scratch.keep(
        node_buckets_df.groupBy("bucket").count().where("count > 1")
    )
    hot_buckets = hot_keys_from_counts(shared_buckets_df, ["bucket"], "count")
    members_df = salted_join(
        node_buckets_df, shared_buckets_df, ["bucket"], hot=hot_buckets
    )
    members_df = members_df.join(
        nodes_df.select("node", "bytes", F.xxhash64("digest").alias("lot")), "node"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members_df = scratch.keep(
        members_df.select("bucket", "node", "bytes", "lot", total_bucket_size)
    )
    leader = F.max_by("node", F.struct("company", "lot")).alias("leader")
    leaders_df = scratch.keep(members_df.groupBy("bucket").agg(leader))
    groups_df = salted_join(members_df, leaders_df, ["bucket"], hot=hot_buckets)
    return groups_df.select("leader", "node", "bytes").distinct()


def _assign_clusters(
    nodes_df: DataFrame, components_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Map each `digest` to its cluster's canonical document key (`head`) and `class_size`."""
    assignments_df = nodes_df.join(components_df, "node", "left").select(
        "digest", "first", "copies", F.coalesce("component", "node").alias("component")
    )
    assignments_df = scratch.keep(assignments_df)
    cluster_stats_df = scratch.keep(
        assignments_df.groupBy("component").agg(
            F.min("first")["key"].alias("head"), F.sum("copies").alias("class_size")
        )
    )
    hot_components = hot_keys_from_counts(cluster_stats_df, ["component"], "class_size")
    joined_df = salted_join(
        assignments_df.select("digest", "component"),
        cluster_stats_df,
        ["component"],
        hot=hot_components,
    )
    return joined_df.drop("component")
