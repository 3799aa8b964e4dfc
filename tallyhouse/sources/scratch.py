"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, survives executor loss, and gives the optimizer
accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files

_materialized_paths: list[str] = []


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below the folder named by `spark.checkpoint.dir`."""
    return files.join_path(
        _get_scratch_root(spark), f"tallyhouse-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, for results the caller evaluates later."""
    _materialized_paths.append(path := new_scratch_path(df.sparkSession, "rows"))
    return _write_and_read(df, path)


@contextmanager
def whole_job(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote within this context."""
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            _remove_own(spark, _materialized_paths.pop())


@dataclass(frozen=True)
class AppendableScratchTable:
    """An intermediate result that is appended to incrementally and read as a single table."""

    spark: SparkSession
    path: str
    schema: StructType

    def add(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        df.to(self.schema.toNullable()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows appended so far. Requires at least one prior call to `add`."""
        return self.spark.read.schema(self.schema).parquet(self.path)


class Scratch:
    """Context manager for a temporary folder of intermediate results, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._kept = 0
        self._arranged: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the scratch folder; the result is valid until the context exits."""
        return _write_and_read(df, self._next_path())

    def arrange(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition, sort and persist a materialized `df` for repeated joins on `keys`.

        Partitions are cached on executor disks and recomputed from `df` if an executor is lost.
        """
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        self._arranged.append(partitioned.persist(StorageLevel.DISK_ONLY))
        return partitioned

    def growing(self, schema: StructType) -> AppendableScratchTable:
        """Create an appendable table that is valid until the context exits."""
        return AppendableScratchTable(self._spark, self._next_path(), schema)

    def _next_path(self) -> str:
        self._kept += 1
        return files.join_path(self._folder, str(self._kept))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        for df in self._arranged:
            df.unpersist()
        if self._kept:
            _remove_own(self._spark, self._folder)


def _remove_own(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
