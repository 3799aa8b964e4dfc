"""Ordered array aggregations and position-indexed metric arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_structs(fields: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate rows into a sorted array of structs of `fields`, preserving duplicates.

    `order_by` lists the same fields in sort priority. Sorting is ascending, with nulls last.
    """
    keys = [
        key
        for name in order_by
        for key in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    records = F.sort_array(F.collect_list(F.struct(*keys)))
    return F.transform(
        records, lambda row: F.struct(*(row[name].alias(name) for name in fields))
    )


def collect_ordered(
    value: Column, *order_by: Column, descending: bool = False
) -> Column:
    """Aggregate values into an array sorted by `order_by`, preserving duplicates."""
    keys = [key.alias(f"key_{position}") for position, key in enumerate(order_by)]
    records = F.collect_list(F.struct(*keys, value.alias("value")))
    return F.sort_array(records, asc=not descending).getField("value")


def collect_by_position(
    position: Column, value: Column, length: Column | None = None
) -> Column:
    """Aggregate values into an array, placing each at its 1-based `position`.

    Positions must be unique within a group, and missing positions are null. The array ends at the
    highest position unless `length` is given.
    """
    value_map = F.map_from_entries(F.collect_list(F.struct(position, value)))
    positions = F.sequence(F.lit(1), F.max(position) if length is None else length)
    # Passing the map as a lambda argument builds it once per group instead of once per position.
    return F.transform(
        F.array(value_map), lambda m: F.transform(positions, lambda i: m[i])
    )[0]


def overlay_slots(stored: Column, restated: Column) -> Column:
    """Overwrite `stored` with the non-null elements of `restated`, extending it as needed."""
    return F.zip_with(stored, restated, lambda old, new: F.coalesce(new, old))


def fill_nulls_with_zero(values: Column) -> Column:
    """Replace null array elements with 0."""
    return F.transform(values, lambda value: F.coalesce(value, F.lit(0)))
