"""Exact means and mean-based tier classification."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(value: Column | str) -> Column:
    """Sum the group's values, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def two_decimal_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded half up to two decimal places, or null if `count` is 0.

    Doubles round exact halves such as 201 / 200 incorrectly, and Spark's decimal `avg` loses
    precision before the final rounding, so the division uses high-precision decimals.
    """
    mean = F.try_divide(total.cast("decimal(20,0)"), count.cast("decimal(20,0)"))
    return mean.cast("decimal(20,2)")


def classify_mean_tier(
    total: Column, count: Column, tiers: Sequence[tuple[int, str]], default: str
) -> Column:
    """Return the label of the first tier whose threshold the mean exceeds, without dividing."""
    labels = [
        F.when(total > count * threshold, F.lit(label)) for threshold, label in tiers
    ]
    return F.coalesce(*labels, F.lit(default))
