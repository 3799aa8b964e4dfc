"""The warehouse directory where jobs store tables, reports, models and checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.operators.rows import union_all
from tallyhouse.sources import files, scratch
from tallyhouse.sources.tables import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    """A root directory on storage accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in the shared scratch directory, for an isolated run."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return files.join_path(self.root, *parts)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating an empty one if it does not exist."""
        return Table(self.spark, self.path(spec.name), spec).create()

    def checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return self.path("checkpoints", spec.name)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the plain Parquet directory `name` and return the rows read back from it."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_sorted_report(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[Column],
        single_file: bool = False,
    ) -> DataFrame:
        """Like `write_report`, but sorted by `order_by` across part files and in the result.

        The sort is always distributed. With `single_file`, one task then concatenates its output.
        """
        if not single_file:
            return _read_in_file_order(self.write_report(name, df.sort(*order_by)))
        with scratch.Scratch(self.spark) as scratch_space:
            sorted_df = _read_in_file_order(scratch_space.keep(df.sort(*order_by)))
            return self.write_report(name, sorted_df.coalesce(1))


def _read_in_file_order(df: DataFrame) -> DataFrame:
    """Read the input files of `df` in filename order; by default Spark reads the largest first."""
    reader = df.sparkSession.read.schema(df.schema)
    return union_all(
        [reader.parquet(unquote(file)) for file in sorted(df.inputFiles())]
    )
