"""Hot key detection and salting for skewed data."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_all

ROWS_PER_LANE = 50_000
# In a join, a salt bucket's output row limit is this multiple of its input row limit.
FAN_OUT_PER_SALT = 100
MAX_SALT_BUCKETS = 16_384
MAX_HOT_KEYS = 1_000

# With this many counters, the error of an estimated count is below this fraction of all rows.
_SKETCH_COUNTERS, FREQUENCY_ERROR = 10_000, 0.0003


def frequent_values(expr: Column, top: int) -> Column:
    """Aggregate the `top` most frequent values as (`item`, `count`), using a fixed-size sketch."""
    return F.call_function("approx_top_k", expr, F.lit(top), F.lit(_SKETCH_COUNTERS))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of `columns`; `lanes` maps each key's hash to its number of salt buckets.

    Salting only affects where a row is processed, so an undetected hot key or a hash collision
    does not change the result.
    """

    columns: Sequence[str]
    lanes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def contains_row(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.lanes))

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The hash includes the input partition id so that duplicate rows are spread too. Unlike a
        random salt, it does not depend on row order, so a retried task assigns the same buckets.
        """
        hashable_cols = [
            name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
        return rows.withColumn(
            salt_col, F.pmod(row_hash, self._lane_count()).cast("int")
        )

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
        )

    def _lane_count(self) -> Column:
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.lanes.items()
        )
        num_buckets = F.expr(f"map({entries})")[F.xxhash64(*self.columns)]
        return F.when(self.contains_row(), num_buckets).otherwise(1)


def find_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect the hot keys of `columns`, using the thresholds of `find_hot_values`."""
    return _allocate_salt_buckets(columns, find_hot_values(rows, F.xxhash64(*columns)))


def hot_keys_from_counts(
    counts: DataFrame, columns: Sequence[str], count_col: str
) -> HotKeys:
    """Select the hottest keys of `columns` from precomputed row counts."""
    hot_counts = counts.where(F.col(count_col) > ROWS_PER_LANE).select(
        F.xxhash64(*columns), count_col
    )
    return _allocate_salt_buckets(
        columns, dict(hot_counts.orderBy(F.desc(count_col)).take(MAX_HOT_KEYS))
    )


def find_join_hot_keys(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> list[HotKeys]:
    """Allocate salt buckets for both join sides, bounding each bucket pair's input and output."""
    hashed_dfs = [
        df.select(F.xxhash64(*join_keys).alias("key")) for df in (left, right)
    ]
    max_output_rows = ROWS_PER_LANE * FAN_OUT_PER_SALT
    bucket_counts = [{}, {}]
    for key, counts in find_top_skewed_keys(hashed_dfs, "key", MAX_HOT_KEYS).items():
        for side, (side_count, other_count) in enumerate([counts, counts[::-1]]):
            rows_per_bucket = min(
                ROWS_PER_LANE,
                max_output_rows / min(max(other_count, 1), math.sqrt(max_output_rows)),
            )
            if side_count > rows_per_bucket:
                bucket_counts[side][key] = min(
                    math.ceil(side_count / rows_per_bucket), MAX_SALT_BUCKETS
                )
    return [HotKeys(join_keys, side_buckets) for side_buckets in bucket_counts]


def find_top_skewed_keys(
    dfs: Sequence[DataFrame], column: str, top: int
) -> dict[Any, list[int]]:
    """Return per-input row counts for the `top` keys over a bucket's input or join output limit."""
    tagged = union_all(
        df.select(column, F.lit(i).alias("_side")) for i, df in enumerate(dfs)
    )
    input_counts = [F.count_if(F.col("_side") == i) for i in range(len(dfs))]
    output_count = math.prod(count.cast("double") for count in input_counts)
    load = F.greatest(sum(input_counts), output_count / FAN_OUT_PER_SALT)
    key_loads = tagged.groupBy(column).agg(F.array(*input_counts), load.alias("_load"))
    skewed_keys = (
        key_loads.where(F.col("_load") > ROWS_PER_LANE)
        .orderBy(F.desc("_load"))
        .take(top)
    )
    return {key: counts for key, counts, _ in skewed_keys}


def find_hot_values(rows: DataFrame, expr: Column) -> dict[Any, int]:
    """Estimate row counts for values that exceed both `ROWS_PER_LANE` rows and 0.1% of all rows.

    This scans the data once and shuffles only sketches. At most 1,000 values can qualify; milder
    skew is left to adaptive query execution (AQE).
    """
    total_rows, top_values = rows.agg(
        F.count("*"), frequent_values(expr, MAX_HOT_KEYS)
    ).first()
    threshold = max(ROWS_PER_LANE, total_rows / MAX_HOT_KEYS)
    return {item: count for item, count in top_values if count > threshold}


def _allocate_salt_buckets(
    columns: Sequence[str], counts: Mapping[int, int]
) -> HotKeys:
    bucket_counts = {
        key: min(math.ceil(count / ROWS_PER_LANE), MAX_SALT_BUCKETS)
        for key, count in counts.items()
    }
    return HotKeys(columns, bucket_counts)
