"""Distributed running maximum for window partitions that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_for_window

# Bits of the ordering column consumed by each block level; the top level gets the remaining 25.
BLOCK_BITS = (15, 24)


def with_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    result: str,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add `result`: the maximum `value_col` over the key's preceding rows, or null if none.

    Rows are ordered by `order_col`, an integer that must be unique within a key. They are bucketed
    into contiguous blocks, each with its own window; the maximum over earlier blocks is computed
    recursively from the block maxima. `block_bits` bounds the size of every window, whether
    `order_col` is dense or sparse. `df` is read more than once, so materialize it if it is costly.
    """

    def preceding_max(window: WindowSpec) -> Column:
        return F.max(value_col).over(
            window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        )

    if not block_bits:
        return df.withColumn(result, preceding_max(Window.partitionBy(*keys)))
    block_col = f"_block_{len(block_bits)}"
    carry_col = f"_carried_{len(block_bits)}"
    block_keys = [*keys, block_col]
    bucketed = df.withColumn(block_col, F.shiftright(order_col, block_bits[0]))
    block_maxima = bucketed.groupBy(*block_keys).agg(F.max(value_col).alias(value_col))
    prefix_maxima = with_max_before(
        block_maxima, keys, block_col, value_col, carry_col, block_bits[1:]
    )
    joined, block_window = join_for_window(
        bucketed, prefix_maxima.select(*block_keys, carry_col), block_keys
    )
    return joined.select(
        *df.columns, F.greatest(carry_col, preceding_max(block_window)).alias(result)
    )
