"""PageRank on a co-membership graph, such as actors linked by the films they share.

The edge count is quadratic in group size, so PageRank takes the memberships as input:
distinct rows of non-null `member` and `group`, which should be materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import grid_join, lookup_join, salted_join
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.scratch import Scratch

# Only groups up to this size are expanded into pairwise edges; larger groups are aggregated.
MAX_LISTED_GROUP = 128
MAX_LARGE_GROUPS_PER_MEMBER = 512


def page_rank(
    memberships: DataFrame,
    scratch: Scratch,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Return each `member` with its degree (`neighbours`) and its PageRank `score`.

    Isolated members distribute their score uniformly. They all have the same score, so it is
    tracked as a single scalar.
    """
    graph = _NeighbourAggregator(memberships, scratch)
    members = memberships.select("member").distinct()
    degrees = graph.sum(members.withColumn("value", F.lit(0.0))).drop("total")
    degrees = scratch.keep(
        members.join(degrees, "member", "left").fillna(0, ["neighbours"])
    )
    num_members, num_isolated = degrees.agg(
        F.count("*"), F.count_if(F.col("neighbours") == 0)
    ).first()
    uniform_score = base_score = 1 / max(num_members, 1)
    scores = degrees.where("neighbours > 0").withColumn("score", F.lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % graph.steps_per_plan == 0:
            scores = scratch.keep(scores)
        base_score = (1 - damping + damping * num_isolated * base_score) * uniform_score
        contributions = graph.sum(
            scores.selectExpr("member", "score / neighbours AS value")
        )
        score = base_score + damping * F.col("total")
        scores = contributions.select("member", "neighbours", score.alias("score"))
    isolated_scores = degrees.where("neighbours = 0").withColumn(
        "score", F.lit(base_score)
    )
    return scores.unionByName(isolated_scores)


class _SignedEdges:
    """An edge list of (`source`, `target`, `sign`), where the sign adds or subtracts a message.

    Edges are partitioned by source once, so each iteration shuffles only the totals.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch):
        stored_edges = scratch.keep(edges.toDF("source", "target", "sign"))
        self._hot = find_hot_keys(stored_edges, ["source"])
        self._keys = ["source"]
        if self._hot:
            stored_edges = self._hot.scatter(stored_edges, "lane")
            self._keys = ["source", "lane"]
        self._routes = scratch.arrange(stored_edges, self._keys)

    def send(self, totals: DataFrame) -> DataFrame:
        """Propagate (`source`, `total`, `neighbours`) rows to their targets as signed messages."""
        sources = self._hot.replicate(totals, "lane") if self._hot else totals
        return self._routes.join(sources, self._keys).selectExpr(
            "target AS source",
            "sign * total AS total",
            "sign * neighbours AS neighbours",
        )


class _NeighbourAggregator:
    """Computes an exact sum over each member's distinct neighbours, for groups of any size.

    Neighbours that share only small groups get direct edges. Those that share a large group are
    counted once, in their largest shared group: a member receives the group total, minus members
    already counted in a larger group. A group's members with the same set of larger groups form a
    subgroup (`part`), and the correction is applied between subgroups. The largest group has one
    subgroup and the k-th at most 2 ** (k - 1), regardless of size. The rare member that exceeds
    `MAX_LARGE_GROUPS_PER_MEMBER` is in no subgroup and gets direct edges to all its neighbours.
    """

    def __init__(self, memberships: DataFrame, scratch: Scratch):
        large_groups = scratch.keep(
            _filter_by_group_size(MAX_LISTED_GROUP, memberships, "group")
        )
        if large_groups.isEmpty():
            self._listed = _SignedEdges(
                _to_signed_pairs(_small_group_pairs(memberships)), scratch
            )
            self._through_parts: list[_SignedEdges] = []
            self.steps_per_plan = 5
            return
        large_memberships = lookup_join(memberships, large_groups, ["group"], "inner")
        hubs = scratch.keep(
            _filter_by_group_size(
                MAX_LARGE_GROUPS_PER_MEMBER, large_memberships, "member"
            )
        )
        groups_by_size = F.sort_array(
            F.collect_list(F.struct(-F.col("size"), "group"))
        )["group"]
        non_hub_memberships = lookup_join(large_memberships, hubs, ["member"], "anti")
        member_groups = scratch.keep(
            non_hub_memberships.groupBy("member").agg(
                groups_by_size.alias("large_groups")
            )
        )
        small_memberships = lookup_join(memberships, large_groups, ["group"], "anti")
        pairs = _small_group_pairs(
            salted_join(small_memberships, member_groups, ["member"], "left")
        )
        if not hubs.isEmpty():
            pairs = pairs.union(
                _pairs_for_members(hubs, large_memberships.select("member", "group"))
            )
        # Subtract each member's own value, which is included in its largest group's total.
        self_corrections = member_groups.select("member", "member", F.lit(-1))
        self._listed = _SignedEdges(
            _to_signed_pairs(pairs).union(self_corrections), scratch
        )
        self._through_parts = _build_large_group_edges(member_groups, scratch)
        # Each iteration now reads its input twice, doubling the plan size unless materialized.
        self.steps_per_plan = 1

    def sum(self, values: DataFrame) -> DataFrame:
        """Return the neighbour sum (`total`) and degree (`neighbours`) of non-isolated members."""
        sources = values.selectExpr(
            "member AS source", "value AS total", "1L AS neighbours"
        )
        messages = self._listed.send(sources)
        if self._through_parts:
            gather_edges, correction_edges, scatter_edges = self._through_parts
            subgroup_totals = _sum_messages(
                correction_edges.send(_sum_messages(gather_edges.send(sources)))
            )
            messages = messages.unionByName(scatter_edges.send(subgroup_totals))
        return _sum_messages(messages).withColumnRenamed("source", "member")


def _sum_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy("source").agg(
        F.sum("total").alias("total"), F.sum("neighbours").alias("neighbours")
    )


def _filter_by_group_size(
    threshold: int, memberships: DataFrame, column: str
) -> DataFrame:
    sizes = memberships.groupBy(column).agg(F.count("*").alias("size"))
    return sizes.where(F.col("size") > threshold)


def _to_signed_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.distinct().withColumn("sign", F.lit(1))


def _small_group_pairs(memberships: DataFrame) -> DataFrame:
    """Pair the members of each small group, in both directions, unless they share a large group."""
    others = memberships.withColumnsRenamed(
        {"member": "other", "large_groups": "other_groups"}
    )
    pairs = memberships.join(others, "group").where("member != other")
    if "large_groups" in memberships.columns:
        pairs = pairs.where("arrays_overlap(large_groups, other_groups) IS NOT TRUE")
    return pairs.select("member", "other")


def _pairs_for_members(members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pair a small set of `members` with the other members of their groups, in both directions."""
    selected = lookup_join(memberships, members, ["member"], "semi").withColumnRenamed(
        "member", "other"
    )
    pairs = grid_join(memberships, selected, ["group"]).where("member != other")
    return pairs.selectExpr("stack(2, member, other, other, member)")


def _build_large_group_edges(
    member_groups: DataFrame, scratch: Scratch
) -> list[_SignedEdges]:
    """Build three hops: members to subgroups and groups, those to subgroups, then to members."""

    def hash_columns(*columns: str) -> Column:
        return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))

    memberships = (
        member_groups.select("*", F.posexplode("large_groups").alias("place", "group"))
        .withColumn("larger_groups", F.slice("large_groups", 1, F.col("place")))
        .withColumns(
            {
                "whole": hash_columns("group"),
                "part": hash_columns("group", "larger_groups"),
            }
        )
    )
    subgroups = scratch.keep(
        memberships.select("whole", "part", "group", "larger_groups").distinct()
    )
    exploded = subgroups.select(
        "part", "group", F.explode("larger_groups").alias("met_in")
    )
    overlaps = grid_join(
        exploded, exploded.withColumnRenamed("part", "other"), ["group", "met_in"]
    )
    corrections = overlaps.select("other", "part", F.lit(-1)).distinct()
    hops = [
        memberships.select("member", F.explode(F.array("part", "whole")), F.lit(1)),
        subgroups.select("whole", "part", F.lit(1)).union(corrections),
        memberships.select("part", "member", F.lit(1)),
    ]
    return [_SignedEdges(hop, scratch) for hop in hops]
