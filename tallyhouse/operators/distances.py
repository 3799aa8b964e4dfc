"""Breadth-first search over a bipartite graph of members and groups.

Large frontiers are materialized as tables. Long chains produce many small frontiers, though, and
each would cost a scan and a write. Small frontiers are therefore collected into a list and pushed
down as a filter on the sorted memberships, which lets the scan skip nearly all of the data.
"""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.sources.scratch import Scratch

MAX_LISTED_FRONTIER = 200
_LISTED_ROWS_PER_WRITE = 100_000

Frontier = list | DataFrame


def compute_shortest_distances(
    memberships: DataFrame, origins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the minimum hop count, as `distance`, to every `member` reachable from `origins`.

    `memberships` must contain distinct, non-null (`member`, `group`) pairs. The search has no
    depth limit, and the result reads from `scratch`.
    """
    member_to_groups = _AdjacencyIndex(memberships, "member", "group", scratch)
    group_to_members = _AdjacencyIndex(memberships, "group", "member", scratch)
    members, groups = origins.select("member"), []
    distances = scratch.growing(members.withColumn("distance", F.lit(0)).schema)
    buffer = []
    for distance in itertools.count():
        if isinstance(members, DataFrame):
            distances.add(members.withColumn("distance", F.lit(distance)))
        else:
            buffer += [{"member": member, "distance": distance} for member in members]
        if buffer and (members == [] or len(buffer) >= _LISTED_ROWS_PER_WRITE):
            distances.add(
                memberships.sparkSession.createDataFrame(pa.Table.from_pylist(buffer))
            )
            buffer = []
        if members == []:
            return distances.read()
        groups = member_to_groups.follow(members, behind=groups)
        members = group_to_members.follow(groups, behind=members)


class _AdjacencyIndex:
    """Memberships materialized in `source` order, for traversal from `source` to `target`."""

    def __init__(
        self, memberships: DataFrame, source: str, target: str, scratch: Scratch
    ):
        sorted_df = memberships.repartitionByRange(source, target).sortWithinPartitions(
            source
        )
        self._rows = scratch.keep(sorted_df)
        self._hot = find_hot_keys(self._rows, [source])
        self._source = source
        self._target = target
        self._scratch = scratch

    def follow(self, frontier: Frontier, behind: Frontier) -> Frontier:
        """Return the unvisited neighbours of `frontier`; all visited ones must be in `behind`."""
        if isinstance(frontier, list):
            neighbours_df = self._rows.where(F.col(self._source).isin(frontier))
        else:
            neighbours_df = salted_join(
                self._rows, frontier, [self._source], "semi", hot=self._hot
            )
        neighbours_df = neighbours_df.select(self._target)
        if isinstance(behind, DataFrame):
            unvisited_df = neighbours_df.distinct().join(behind, self._target, "anti")
        else:
            unvisited_df = neighbours_df.where(~F.col(self._target).isin(behind))
            if (
                isinstance(frontier, list)
                and (values := _listed(unvisited_df)) is not None
            ):
                return values
        materialized_df = self._scratch.keep(unvisited_df.distinct())
        return (
            materialized_df if (values := _listed(materialized_df)) is None else values
        )


def _listed(df: DataFrame) -> list | None:
    """Collect the distinct values, or return None if `df` exceeds `MAX_LISTED_FRONTIER` rows."""
    rows = df.take(MAX_LISTED_FRONTIER + 1)
    return (
        list({value for (value,) in rows}) if len(rows) <= MAX_LISTED_FRONTIER else None
    )
