"""DataFrame helpers for unions, projections, null filtering and row counts."""

from collections.abc import Iterable
from contextlib import suppress
from functools import reduce
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_OBSERVATION_TIMEOUT_SECONDS = 60


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_column_no_inline(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, without inlining its expression into later filters.

    Predicate pushdown copies a projected expression into each filter that uses it, so expensive
    work such as parsing would run several times per row. A generator blocks that pushdown.
    """
    return rows.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null; unlike `dropna`, this pushes down to the scan."""
    return rows.where(
        reduce(Column.__and__, (F.col(name).isNotNull() for name in columns))
    )


class RowCounter:
    """Counts rows matching a condition with an `Observation`, avoiding a second scan.

    Build the load on `rows` and run it in the same Spark session before calling `total`. Use the
    count for logs and alerts only: rows recomputed after an executor is lost are counted twice.
    """

    def __init__(self, rows: DataFrame, condition: Column):
        self._matching = rows.where(condition)
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation, F.count_if(condition).alias("total")
        )

    def total(self) -> int:
        """Return the count. Call this only after an action on `rows` has finished."""
        metrics = {}

        def await_observation() -> None:
            with suppress(Py4JJavaError):
                metrics.update(self._observation.get)

        # Spark drops an observation when it prunes an empty branch of the plan, and never delivers
        # it if the listener queue overflows. Only in those cases do we fall back to a second scan.
        thread = Thread(target=await_observation, daemon=True)
        thread.start()
        thread.join(_OBSERVATION_TIMEOUT_SECONDS)
        return metrics["total"] if metrics else self._matching.count()
