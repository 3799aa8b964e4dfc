"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, eq

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.skew import HotKeys, find_hot_keys, find_join_hot_keys
from tallyhouse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_LISTED_VALUES = 500

_BYTES_PER_ROW, _BYTES_PER_FIELD = 16, 8
_LEFT_LANE = "_left_lane"
_RIGHT_LANE = "_right_lane"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    return _join(
        left,
        right,
        keys,
        how,
        lambda left_key, right_key: left_key.eqNullSafe(right_key),
    )


def join_for_window(
    rows: DataFrame, per_key_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return a null-safe inner join and a window over its keys that needs no extra shuffle.

    Spark does not recognize that a null-safe join leaves rows partitioned by its keys. Both the
    join and the window therefore use a struct of the keys, preceded by their hash to sort faster.
    """
    key_exprs = {"_key_hash": F.xxhash64(*keys), "_key": F.struct(*keys)}
    joined_df = rows.withColumns(key_exprs).join(
        per_key_df.withColumns(key_exprs).drop(*keys), list(key_exprs)
    )
    return joined_df, Window.partitionBy(*key_exprs)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left` across tasks.

    `right` should have few rows per key, as they are replicated for each salt value. Pass `hot`
    if the hot keys are already known. Falls back to a plain join if there are none.
    """
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return _join(left, right, keys, how, eq, condition)
    right = hot.replicate(_align_key_types(left, right, keys), _LEFT_LANE)
    left = hot.scatter(left, _LEFT_LANE)
    return _join(left, right, [*keys, _LEFT_LANE], how, eq, condition).drop(_LEFT_LANE)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join that handles hot keys on either or both sides.

    Each side's hot keys are salted, and each pair of salt values is joined in its own task.
    """
    right = _align_key_types(left, right, keys)
    hot_left, hot_right = find_join_hot_keys(left, right, keys)
    salt_cols = []
    if hot_left:
        left, right = hot_left.scatter(left, _LEFT_LANE), hot_left.replicate(
            right, _LEFT_LANE
        )
        salt_cols.append(_LEFT_LANE)
    if hot_right:
        left, right = hot_right.replicate(left, _RIGHT_LANE), hot_right.scatter(
            right, _RIGHT_LANE
        )
        salt_cols.append(_RIGHT_LANE)
    if salt_cols:
        # Adaptive execution would coalesce small salted partitions regardless of their output size.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a lookup table, broadcasting it if its measured size allows, else salting."""
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), keys, how, eq)
    return salted_join(facts, lookup, keys, how)


def prefilter_by_keys(stored: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Filter `stored` to the `column` values in `wanted`, if there are few enough to push down.

    Otherwise `stored` is returned unfiltered. Predicate pushdown lets a small batch skip the
    buckets and row groups that it cannot match.
    """
    values = _collect_if_small(wanted.select(column).distinct())
    return stored if values is None else stored.where(F.col(column).isin(values))


def rows_among(stored: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Semi-join `stored` to `wanted` on `column`, using a pushdown filter if `wanted` is small."""
    if (values := _collect_if_small(wanted.select(column))) is None:
        return lookup_join(stored, wanted.select(column), [column], "semi")
    return stored.where(F.col(column).isin(values))


def split_by_key_size(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into (regular rows, hot-key rows); the second part is None if there are no hot keys.

    Counts are exact, so each regular key has at most `ROWS_PER_LANE` rows and fits in one task.
    """
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    key_counts = hashed_df.groupBy("_key").agg(F.count("*").alias("rows"))
    hot_keys_df = key_counts.where(F.col("rows") > skew.ROWS_PER_LANE).select("_key")
    if (hot_hashes := _collect_if_small(hot_keys_df)) is not None:
        is_hot = F.xxhash64(*keys).isin(hot_hashes)
        return (rows.where(~is_hot), rows.where(is_hot)) if hot_hashes else (rows, None)
    flagged_df = lookup_join(
        hashed_df, materialize(hot_keys_df).withColumn("_heavy", F.lit(True)), ["_key"]
    )
    return tuple(
        flagged_df.where(predicate).select(rows.columns)
        for predicate in ["_heavy IS NULL", "_heavy"]
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of `rows` is at most `MAX_BROADCAST_BYTES`.

    Only variable-length columns are read.
    """
    row_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(rows.columns)).cast(
        "bigint"
    )
    for index, (_, dtype) in enumerate(rows.dtypes):
        if dtype in ("string", "binary") or dtype.endswith(">"):
            value = F.to_json(rows[index]) if dtype.endswith(">") else rows[index]
            row_bytes += F.coalesce(F.octet_length(value), F.lit(0))
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0]
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _collect_if_small(df: DataFrame) -> list | None:
    """Collect a single column's values, or return None if there are over `MAX_LISTED_VALUES`."""
    # Sorting forces a single parallel pass; a bare `take` would scan a few partitions at a time.
    rows = df.orderBy(df.columns).take(MAX_LISTED_VALUES + 1)
    return [value for (value,) in rows] if len(rows) <= MAX_LISTED_VALUES else None


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    keys_equal: Callable[[Column, Column], Column],
    condition: Column | None = None,
) -> DataFrame:
    right_aliases = {key: f"_joined_{key}" for key in keys}
    predicates = [
        keys_equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), reduce(and_, predicates), how
    )
    return joined_df.drop(*right_aliases.values())


def _align_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of `right` to their types in `left`.

    Hot keys are identified by hash, and equal values only hash the same if their types match.
    """
    return right.withColumns(
        {key: F.col(key).try_cast(left.schema[key].dataType) for key in keys}
    )
