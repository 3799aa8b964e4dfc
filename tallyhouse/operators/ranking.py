"""Global rankings and top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(metric_col: str, tiebreak_col: str) -> list[Column]:
    """Return the sort order `metric_col` descending, `tiebreak_col` ascending, both nulls last."""
    return [F.desc_nulls_last(metric_col), F.asc_nulls_last(tiebreak_col)]


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the `row_number` limit within each input partition before the shuffle, so a
    group's task receives at most `top_n` rows per partition, regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= top_n)
