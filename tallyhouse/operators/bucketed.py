"""Joins between co-bucketed tables that avoid bucket skew from hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import grid_join
from tallyhouse.operators.rows import RowCounter, union_all
from tallyhouse.operators.skew import find_top_skewed_keys
from tallyhouse.session import scoped_settings
from tallyhouse.sources.scratch import materialize

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

MAX_BUCKETS = 65_536
ROWS_PER_JOIN_TASK = 200_000

# Allows bucketed joins on the bucket column plus other keys. Must be set while the action runs.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Lets actions that do not benefit from bucketing split bucket files like any other files.
DISABLE_BUCKETING_CONF = {"spark.sql.sources.bucketing.enabled": "false"}


class CoBucketedTables:
    """Tables bucketed on the same `column`, with hot-key rows processed separately.

    A bucketed join needs no shuffle, but each bucket is a single task that adaptive execution
    cannot split. Hot keys are therefore filtered out of the bucketed scan, which can skip them
    because the files are sorted, and joined in a separate salted shuffle. A key is hot based on
    its input row count or its join output size. Up to `MAX_BUCKETS` keys are isolated, so no
    remaining key is larger than the average bucket.

    If `bucketed` is false, the tables are repartitioned on `column` once for all joins.
    """

    def __init__(self, column: str, *tables: DataFrame, bucketed: bool = True):
        key = F.col(column)
        counters = (
            [] if bucketed else [RowCounter(table, key.isNotNull()) for table in tables]
        )
        scan_dfs = tables if bucketed else [counter.rows for counter in counters]
        with scoped_settings(tables[0].sparkSession, DISABLE_BUCKETING_CONF):
            key_counts = find_top_skewed_keys(scan_dfs, column, MAX_BUCKETS)
            hot_keys = [value for value in key_counts if value is not None]
            hot_dfs = (
                [materialize(table.where(key.isin(hot_keys))) for table in tables]
                if hot_keys
                else []
            )
        regular_dfs = (
            [table.where(key.isNull() | ~key.isin(hot_keys)) for table in tables]
            if hot_keys
            else tables
        )
        if not bucketed:
            regular_dfs = _co_partition(
                regular_dfs, column, sum(counter.total() for counter in counters)
            )
        self._parts: list[tuple[Join, Sequence[DataFrame]]] = [
            (_merge_join, regular_dfs)
        ]
        if hot_keys:
            self._parts.append((grid_join, hot_dfs))

    def run(self, transform: Callable[..., DataFrame]) -> DataFrame:
        """Apply `transform(join, *tables)` to the regular and hot-key rows and union the results.

        `transform` must process each key value independently. `join(left, right, keys)` is the
        inner join implementation suited to the tables passed with it.
        """
        return union_all(transform(join, *tables) for join, tables in self._parts)


def _co_partition(
    tables: Sequence[DataFrame], column: str, rows: int
) -> list[DataFrame]:
    """Hash-partition the tables on `column`, with enough partitions for `rows` total rows."""
    if rows <= ROWS_PER_JOIN_TASK:
        return [table.repartition(column) for table in tables]
    # With fewer partitions than the session setting, a join would reshuffle on all of its keys.
    min_partitions = int(
        tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min_partitions, min(rows // ROWS_PER_JOIN_TASK + 1, MAX_BUCKETS)
    )
    return [table.repartition(num_partitions, column) for table in tables]


def _merge_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right.hint("merge"), list(keys))
