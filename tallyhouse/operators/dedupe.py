"""Deterministic deduplication: an explicit ordering always decides which row is kept.

Null key values compare as equal. Duplicates are reduced within each input partition before the
shuffle, so even a heavily duplicated row does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, rows_among
from tallyhouse.operators.ranking import top_per_group


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to `order_by`."""
    return top_per_group(df, key_cols, order_by, 1, "_position").drop("_position")


def deduplicate_with_counts(
    df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the lowest `order_col` per key, adding the key's row count as `copies`."""
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated_df = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*value_cols), order_col).alias("_first"),
        F.count("*").alias("copies"),
    )
    return deduplicated_df.select(*key_cols, "_first.*", "copies").select(
        *df.columns, "copies"
    )


def flag_duplicates(
    df: DataFrame, scope_df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `is_repeat`: true if a row is in scope and another with its key has a lower `order_col`.

    `scope_df` lists the in-scope values of one key column and may contain duplicates.
    The input rows are not shuffled as long as there are few duplicate keys.
    """
    keyed_df = df.withColumn("_key", F.struct(*key_cols))
    in_scope_df = rows_among(keyed_df, scope_df, *scope_df.columns)
    bounds_df = in_scope_df.groupBy("_key").agg(
        F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
    )
    joined_df = lookup_join(keyed_df, bounds_df.where("_first < _last"), ["_key"])
    is_duplicate = F.coalesce(F.col(order_col) > F.col("_first"), F.lit(False))
    return joined_df.select(*df.columns, is_duplicate.alias("is_repeat"))
