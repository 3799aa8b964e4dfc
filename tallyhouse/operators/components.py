"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into a nearby leader, chosen by a hash with a new seed, and shrinks
the graph by a constant factor. A chain takes a logarithmic number of iterations, a star graph takes
one, and the total cost is a small multiple of the cost of the first iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `component` of each `node` linked to another node in the two-column `edges`.

    The component ID is an arbitrary node of that component. The result reads from `scratch`.
    """
    leader_mappings: list[DataFrame] = []
    current_edges = scratch.keep(_symmetrize_edges(edges))
    while not current_edges.isEmpty():
        hot_nodes = find_hot_keys(current_edges, ["node"])
        leader_mappings.append(
            scratch.keep(
                _choose_leaders(current_edges, hot_nodes, seed=len(leader_mappings))
            )
        )
        current_edges = scratch.keep(
            _symmetrize_edges(
                _contract_edges(current_edges, leader_mappings[-1], hot_nodes)
            )
        )
    components = (leader_mappings.pop() if leader_mappings else current_edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        joined_df = salted_join(
            leaders, components.toDF("leader", "component"), ["leader"], "left"
        )
        components = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _choose_leaders(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    """Assign each node a `leader`, using a seeded hash as the priority.

    The leader is the node's highest-priority neighbour, or that neighbour's own highest-priority
    neighbour if it ranks higher.
    """

    def hash_priority(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    top_neighbours = edges.groupBy("node").agg(
        F.max_by("neighbour", hash_priority("neighbour"))
    )
    two_hop_paths = salted_join(
        top_neighbours.toDF("follower", "node"),
        top_neighbours.toDF("node", "beyond"),
        ["node"],
        hot=hot_nodes,
    )
    leader = F.when(
        hash_priority("beyond") > hash_priority("node"), F.col("beyond")
    ).otherwise(F.col("node"))
    return two_hop_paths.select(F.col("follower").alias("node"), leader.alias("leader"))


def _contract_edges(
    symmetric_edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace both endpoints with their leaders; each pass relabels one and reverses the edge."""
    edges = symmetric_edges.where("node < neighbour")
    for _ in range(2):
        joined_df = salted_join(edges, leaders, ["node"], hot=hot_nodes)
        edges = joined_df.selectExpr("neighbour AS node", "leader AS neighbour")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, drop self-loops and emit each edge in both directions."""
    low = F.least(*edges.columns).alias("low")
    high = F.greatest(*edges.columns).alias("high")
    distinct_edges = edges.select(low, high).where("low < high").distinct()
    return distinct_edges.selectExpr(
        "stack(2, low, high, high, low) AS (node, neighbour)"
    )
