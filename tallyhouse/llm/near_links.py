"""Verify near-duplicate candidates by exact similarity, without materialising a table of pairs.

Candidates are grouped by leader. Each task takes one block of a candidate group, computes all
pairwise similarities by matrix multiplication, and returns only a spanning forest of the matches.

A group that is too large for one block is hash-partitioned into several, with the leader
replicated to each. Nodes connected to the leader are already in the same cluster and need no
cross-block comparison. The remaining unmatched nodes are pruned if they have too many unshared
shingles to reach the similarity threshold, and only the rest are compared against every block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import blocks, make_text_udf
from tallyhouse.llm.hashing import NOT_SPACE, combine_hashes, hash_words, shingles
from tallyhouse.llm.lists import Lists
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch

BLOCK_TEXTS = 1024
BLOCK_TEXT_BYTES = 2 * 1024 * 1024

_SHINGLES_PER_PRODUCT = 2048
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Word shingle size and the count-weighted Jaccard `threshold` at which two texts match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def weighted_shingles(self, texts: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return each text's distinct shingles and their counts."""
        return shingles(hash_words(texts, NOT_SPACE), self.shingle_words).tally()

    def occurrences(self, texts: pa.Array) -> Lists:
        """Hash each shingle with its occurrence index, so set Jaccard equals weighted Jaccard."""
        unique_shingles, counts = self.weighted_shingles(texts)
        occurrence_indices = Lists.counting(counts)
        hashes = combine_hashes(
            occurrence_indices.for_each_value(unique_shingles.values),
            occurrence_indices.values,
        )
        return Lists(hashes, occurrence_indices.bounds[unique_shingles.bounds])

    def links(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the adjacency matrix of matching texts in a block, and their shingle counts."""
        chunks = [self.occurrences(texts[block]) for block in blocks(texts)]
        sizes = np.concatenate([chunk.sizes() for chunk in chunks])
        intersections = _pairwise_intersections(
            np.concatenate([chunk.values for chunk in chunks]), sizes
        )
        unions = sizes[:, None] + sizes - intersections
        return intersections >= (self.threshold - _EPSILON) * unions, sizes


def build_spanning_edges(
    members_df: DataFrame,
    texts_df: DataFrame,
    similarity_config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect all matching texts within each candidate group.

    `members_df` has (`leader`, `node`, `bytes`) rows, including one for the leader itself, and
    `texts_df` has the `text` of each `node`. The result reads from `scratch`.
    """
    block_counts_df = scratch.keep(
        _block_counts(members_df, "blocks").where("blocks > 1")
    )
    member_texts_df = scratch.keep(
        lookup_join(members_df, block_counts_df, ["leader"]).join(texts_df, "node")
    )
    block_ids = (
        F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
        .when(F.col("node") == F.col("leader"), _all_block_ids("blocks"))
        .otherwise(F.array(_assign_block("blocks")))
    )
    blocks_df = member_texts_df.withColumn("block", F.explode(block_ids))
    forests_df = scratch.keep(
        _find_block_components(blocks_df, ["block"], similarity_config)
    )
    if not block_counts_df.isEmpty():
        large_groups_df = member_texts_df.where("blocks IS NOT NULL")
        candidates_df = _filter_unmatched_candidates(
            large_groups_df, forests_df, similarity_config
        )
        unmatched_df = scratch.keep(
            large_groups_df.join(candidates_df, ["leader", "node"], "semi")
        )
        forests_df = forests_df.union(
            _link_across_blocks(
                unmatched_df, large_groups_df, similarity_config, scratch
            )
        )
    return forests_df.where("node != root").select("node", "root")


def _link_across_blocks(
    unmatched_df: DataFrame,
    large_groups_df: DataFrame,
    similarity_config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Pair each block of unmatched nodes with every block of its group; return spanning forests."""
    block_counts_df = scratch.keep(_block_counts(unmatched_df, "stray_blocks"))
    unmatched_blocks_df = lookup_join(
        unmatched_df, block_counts_df, ["leader"], "inner"
    ).withColumns(
        {
            "stray_block": _assign_block("stray_blocks"),
            "block": F.explode(_all_block_ids("blocks")),
        }
    )
    group_blocks_df = lookup_join(
        large_groups_df, block_counts_df, ["leader"], "inner"
    ).withColumns(
        {
            "stray_block": F.explode(_all_block_ids("stray_blocks")),
            "block": _assign_block("blocks"),
        }
    )
    return _find_block_components(
        unmatched_blocks_df.unionByName(group_blocks_df),
        ["block", "stray_block"],
        similarity_config,
    )


def _filter_unmatched_candidates(
    large_groups_df: DataFrame,
    forests_df: DataFrame,
    similarity_config: SimilarityConfig,
) -> DataFrame:
    """Return the unmatched (`leader`, `node`) rows that could still match another group member.

    The upper bound on similarity assumes that one member has all of the node's shared shingles
    and is otherwise as small as the smallest text in the group.
    """
    occurrences_udf = make_text_udf(similarity_config.occurrences, "array<long>")
    shingles_df = large_groups_df.select(
        "leader", "node", F.explode(occurrences_udf("text")).alias("shingle")
    )
    sole_node = F.when(F.count("*") == 1, F.min("node")).alias("node")
    unshared_counts_df = (
        shingles_df.groupBy("leader", "shingle")
        .agg(sole_node)
        .groupBy("leader", "node")
        .count()
    )
    min_sizes_df = forests_df.groupBy("leader").agg(F.min("size").alias("smallest"))
    unmatched_df = lookup_join(
        forests_df.where("root != leader"), min_sizes_df, ["leader"]
    )
    max_intersection = F.col("size") - F.coalesce("count", F.lit(0))
    min_union = F.col("size") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    joined_df = unmatched_df.join(unshared_counts_df, ["leader", "node"], "left")
    return joined_df.where(
        max_intersection >= (similarity_config.threshold - _EPSILON) * min_union
    )


def _find_block_components(
    blocks_df: DataFrame, block: list[str], similarity_config: SimilarityConfig
) -> DataFrame:
    """Return each node's shingle count (`size`) and its component's `root` within each block.

    The leader is always the root of the component that contains it.
    """

    def build_spanning_forest(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        leaders = group["leader"].to_numpy()
        adjacency, sizes = similarity_config.links(group["text"].combine_chunks())
        roots = _find_component_roots(
            adjacency, np.argsort(nodes != leaders, kind="stable")
        )
        return pa.table(
            {"leader": leaders, "node": nodes, "root": nodes[roots], "size": sizes}
        )

    grouped = blocks_df.select("leader", *block, "node", "text").groupBy(
        "leader", *block
    )
    return grouped.applyInArrow(
        build_spanning_forest, "leader long, node long, root long, size long"
    )


def _block_counts(members_df: DataFrame, name: str) -> DataFrame:
    size_in_blocks = F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_TEXT_BYTES
    )
    num_blocks = F.least(F.ceil(size_in_blocks), F.ceil(F.count("*") / 2))
    return members_df.groupBy("leader").agg(num_blocks.cast("int").alias(name))


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "node"), F.col(num_blocks_col)).cast("int")


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)


def _pairwise_intersections(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of different sets concatenated in `elements`."""
    sort_indices = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[sort_indices]
    _, counts = np.unique(elements, return_counts=True)
    postings = Lists.counting(counts[counts > 1]).holding(
        set_indices[np.repeat(counts > 1, counts)]
    )
    columns = postings.owners()
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(postings), _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, len(postings))
        entries = slice(postings.bounds[start], postings.bounds[end])
        incidence = np.zeros((len(sizes), end - start), np.float32)
        incidence[postings.values[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each node's root: the node of its connected component that comes first in `order`."""
    roots = np.full(len(adjacency), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
