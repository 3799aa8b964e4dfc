"""Upserts: insert rows with new keys and update rows with existing keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join

UpdateRule = Callable[[Column, Column], Column]


def take_incoming(stored: Column, incoming: Column) -> Column:
    """Overwrite the stored value with the incoming value, even if that is null."""
    return incoming


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    update_rules: Mapping[str, UpdateRule],
) -> DataFrame:
    """Upsert `incoming` into `stored`; the key must be unique and non-null on both sides.

    Rows with new keys are inserted in full. For existing keys, each column in `update_rules` is
    set to `rule(stored value, incoming value)` and other columns are unchanged. Duplicate keys in
    `incoming` remain in the output, so that the table's constraints reject the load.
    """
    value_cols = [name for name in stored.columns if name not in key_cols]
    old, new = F.col("_stored"), F.col("_incoming")

    def merge_column(name: str) -> Column:
        value = F.when(old.isNull(), new[name])
        if name in update_rules:
            value = value.when(
                new.isNotNull(), update_rules[name](old[name], new[name])
            )
        return value.otherwise(old[name]).alias(name)

    return (
        stored.select(*key_cols, F.struct(*value_cols).alias("_stored"))
        .join(
            incoming.select(*key_cols, F.struct(*value_cols).alias("_incoming")),
            list(key_cols),
            "full",
        )
        .select(
            *(
                name if name in key_cols else merge_column(name)
                for name in stored.columns
            )
        )
    )


def apply_corrections(
    stored: DataFrame, corrections: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert into a fact table with non-unique keys, labelling each row with its `merge_action`.

    `corrections` must have one row per key. Its non-key columns overwrite those of every matching
    stored row (`updated`). Unmatched corrections are `inserted`, with nulls for missing columns.
    All other rows are `kept`.
    """
    value_cols = [name for name in corrections.columns if name not in key_cols]
    correction = F.col("_correction")
    has_correction = correction.isNotNull()
    updates = {
        name: F.when(has_correction, correction[name]).otherwise(F.col(name))
        for name in value_cols
    }
    updates["merge_action"] = F.when(has_correction, "updated").otherwise("kept")
    packed_df = corrections.select(
        *key_cols, F.struct(*value_cols).alias("_correction")
    )
    existing_df = (
        salted_join(stored, packed_df, key_cols, "left")
        .withColumns(updates)
        .drop("_correction")
    )
    unmatched_df = corrections.join(
        stored.select(*key_cols).distinct(), list(key_cols), "anti"
    )
    inserted_df = unmatched_df.withColumn("merge_action", F.lit("inserted"))
    return existing_df.unionByName(inserted_df, allowMissingColumns=True)
