"""Versioned Parquet tables that follow the write-audit-publish pattern.

Parquet files are immutable, and an interrupted overwrite destroys the target directory. Each load
therefore stages its rows in a separate directory, validates them against the table's constraints,
and only then commits them by creating a small version file that lists the table's directories.
Commits are atomic for readers. Concurrent writers are not supported.

A process deletes only the loads it staged itself: immediately if they are rejected, or after a
retention period if they are superseded.
"""

import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch

APPENDS_PER_MERGE = 100
# How long superseded loads are retained for queries that are still reading an older version.
RETENTION = timedelta(hours=6)

# Load directories use Hive-style partition names so Spark can read any subset as one table.
_WRITTEN = "table_load=written"
_APPENDED = "table_load=appended"

# Loads staged by this process: table path -> load name -> time superseded (None if active).
_own_loads: dict[str, dict[str, float | None]] = defaultdict(dict)


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    `columns` is a DDL schema string and `defaults` holds SQL expressions for columns that a load
    omits. `partition_by` names a non-null column with bounded cardinality.

    `fold` merges rows appended for the same key by different loads, using each row's `load_number`.
    It is applied as merge-on-read, so loads need not rewrite existing data. `view` transforms
    stored rows into the rows exposed to readers, for tables with internal metadata.
    """

    name: str
    columns: str
    constraints: Constraints = field(default_factory=Constraints)
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    view: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Batch:
    """A sequentially numbered batch from a source; a table commits each batch at most once."""

    source: str
    number: int


@dataclass(frozen=True)
class _TableVersion:
    number: int
    columns: str
    folders: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class Table:
    """A versioned table. Writing an already committed `batch` is a no-op that returns False."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def create(self) -> "Table":
        """Create an empty table with the declared schema if it does not exist."""
        if not files.exists(self.spark, self._version_file(0)):
            self._publish(_TableVersion(0, self.spec.columns))
        return self

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Return the committed rows, optionally limited to the given partition values."""
        df = self.stored(partitions)
        return self.spec.view(df) if self.spec.view else df

    def stored(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Like `read`, but return rows in the storage schema, without applying `spec.view`."""
        version = self._current()
        folders = version.folders
        if partitions is not None:
            selected = self._partition_names(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_name(folder) in selected
            ]
        return self._folded(version.columns, folders)

    def columns(self) -> list[str]:
        """Return the names of the stored columns."""
        return StructType.fromDDL(self._current().columns).names

    def partitions_of(self, rows: DataFrame) -> list[object]:
        """Return the distinct partition values in `rows`."""
        return [
            row[0] for row in rows.select(self.spec.partition_by).distinct().collect()
        ]

    def is_empty(self) -> bool:
        """Return whether the current version has no data directories."""
        return not self._current().folders

    def holds(self, batch: Batch | None) -> bool:
        """Return whether `batch` has been committed."""
        return self._current().holds(batch)

    def last_batch(self, source: str) -> int | None:
        """Return the last committed batch number for `source`, if any."""
        return self._current().batches.get(source)

    def overwrite(self, rows: DataFrame, batch: Batch | None = None) -> bool:
        """Replace all rows. `rows` may be computed from the table itself."""
        return self._write(self._current(), rows, batch)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> bool:
        """Append rows, validating constraints on the new rows only.

        A live stream appends every few seconds, so its small files are compacted periodically.
        """
        base_version = self._current()
        if not self._write(
            base_version, rows, batch, kept=base_version.folders, prefix=_APPENDED
        ):
            return False
        version = self._current()
        append_folders = [
            folder for folder in version.folders if folder.startswith(_APPENDED)
        ]
        if len(set(map(_parse_load_name, append_folders))) > APPENDS_PER_MERGE:
            base_folders = [
                folder for folder in version.folders if not folder.startswith(_APPENDED)
            ]
            compacted_df = self._folded(version.columns, append_folders).hint(
                "rebalance"
            )
            self._write(version, compacted_df, batch=None, kept=base_folders)
        return True

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[object] = (),
        batch: Batch | None = None,
    ) -> bool:
        """Overwrite only the partitions present in `rows` or listed in `partitions`."""
        base_version = self._current()
        retained = _exclude_partitions(
            base_version.folders, self._partition_names(partitions)
        )
        return self._write(
            base_version, rows, batch, kept=retained, replace_partitions=True
        )

    def replace_and_append(
        self, rows: DataFrame, partitions: Iterable[object], batch: Batch | None = None
    ) -> bool:
        """Atomically truncate `partitions` and append `rows`, which may belong to any partition."""
        base_version = self._current()
        retained = _exclude_partitions(
            base_version.folders, self._partition_names(partitions)
        )
        return self._write(base_version, rows, batch, retained)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> bool:
        """Write `merge_fn(target_df, source_df)`, rewriting only the partitions in `source_df`."""
        if self.holds(batch):
            return False
        if self.spec.partition_by is None or self.is_empty():
            return self.overwrite(merge_fn(self.stored(), source_df), batch)
        with Scratch(self.spark) as scratch:
            source_df = scratch.keep(source_df)
            if affected := self.partitions_of(source_df):
                self.overwrite_partitions(
                    merge_fn(self.stored(affected), source_df), affected, batch
                )
        return True

    def append_missing(
        self, source_df: DataFrame, batch: Batch | None = None, near: str | None = None
    ) -> bool:
        """Append rows not already in a partitioned table, scanning only the matching partitions.

        Set `near` to a non-null column that increases across loads to also skip files outside
        that column's min/max range in `source_df`.
        """
        if self.holds(batch):
            return False
        if self.is_empty():
            return self.append(source_df, batch)
        with Scratch(self.spark) as scratch:
            source_df = scratch.keep(source_df)
            target_df = self.stored(self.partitions_of(source_df))
            if near:
                min_value, max_value = source_df.agg(F.min(near), F.max(near)).first()
                target_df = target_df.where(F.col(near).between(min_value, max_value))
            # Semi-join first so a small batch can filter the target rows without shuffling them.
            matched_df = join_null_safe(target_df, source_df, source_df.columns, "semi")
            return self.append(
                join_null_safe(source_df, matched_df, source_df.columns, "anti"), batch
            )

    def add_column(self, name: str, data_type: str, value: Column) -> None:
        """Add a column if it does not exist, and backfill every row with `value`."""
        version = self._current()
        existing_df = self._folded(version.columns, version.folders)
        if name not in existing_df.columns:
            version = replace(version, columns=f"{version.columns}, {name} {data_type}")
        if version.folders:
            self._write(version, existing_df.withColumn(name, value), batch=None)
        else:
            self._publish(replace(version, number=version.number + 1))

    def compact(self) -> None:
        """Rewrite the whole table into as few files as its size requires."""
        self.overwrite(self.stored().hint("rebalance"))

    def expire(self, retention: timedelta) -> None:
        """Delete this process's loads that have been superseded for at least `retention`."""
        self._expire(self._current().folders, retention)

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or aborted loads, for external cleanup."""
        active_loads = set(map(_parse_load_name, self._current().folders))
        names = files.list_names(self.spark, self.path)
        return [
            files.join_path(self.path, name)
            for name in names
            if name not in active_loads
        ]

    def _write(
        self,
        base: _TableVersion,
        rows: DataFrame,
        batch: Batch | None,
        kept: Sequence[str] = (),
        replace_partitions: bool = False,
        prefix: str = _WRITTEN,
    ) -> bool:
        """Stage and validate `rows`, then commit them and the `kept` folders as a new version."""
        if base.holds(batch):
            return False
        load = f"{prefix}-{base.number + 1}-{uuid.uuid4().hex[:12]}"
        _own_loads[self.path][load] = None
        try:
            staged = self._stage(self._conform(rows, base.columns), load)
            if self.spec.constraints:
                self.spec.constraints.enforce(
                    self._scan(base.columns, staged), self.spec.name
                )
        except Exception:
            self._remove_own(load)
            raise
        batches = (
            {**base.batches, batch.source: batch.number} if batch else base.batches
        )
        if replace_partitions:
            kept = _exclude_partitions(kept, set(map(_parse_partition_name, staged)))
        self._publish(
            _TableVersion(base.number + 1, base.columns, [*kept, *staged], batches)
        )
        self._expire([*kept, *staged], RETENTION)
        return True

    def _expire(self, active_folders: Sequence[str], retention: timedelta) -> None:
        superseded_at = _own_loads[self.path]
        now = time.monotonic()
        for load in superseded_at.keys() - set(map(_parse_load_name, active_folders)):
            superseded_at[load] = superseded_at[load] or now
            if now - superseded_at[load] >= retention.total_seconds():
                self._remove_own(load)

    def _remove_own(self, load: str) -> None:
        del _own_loads[self.path][load]
        fs, load_path = files.resolve_hadoop_path(
            self.spark, files.join_path(self.path, load)
        )
        fs.delete(load_path, True)

    def _conform(self, rows: DataFrame, columns: str) -> DataFrame:
        schema = StructType.fromDDL(columns)
        input_columns = rows.columns
        if unknown_columns := [
            name for name in input_columns if name not in schema.names
        ]:
            raise ValueError(f"{self.spec.name} has no columns {unknown_columns}")
        exprs = {**self.spec.defaults, **{name: f"`{name}`" for name in input_columns}}
        types = {column.name: column.dataType.simpleString() for column in schema}
        return rows.selectExpr(
            *(
                f"CAST({exprs.get(name, 'NULL')} AS {types[name]}) AS `{name}`"
                for name in types
            )
        )

    def _stage(self, rows: DataFrame, load: str) -> list[str]:
        path = files.join_path(self.path, load)
        partition_col = self.spec.partition_by
        if partition_col is None:
            rows.write.parquet(path)
            return [load]
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rows.hint("rebalance", F.col(partition_col)).write.partitionBy(
            partition_col
        ).parquet(path)
        return [f"{load}/{name}" for name in files.list_names(self.spark, path)]

    def _folded(self, columns: str, folders: Sequence[str]) -> DataFrame:
        if self.spec.fold is None or len(set(map(_parse_load_name, folders))) < 2:
            return self._scan(columns, folders)
        load_number = F.split("table_load", "-")[1].cast("bigint").alias("load_number")
        merged_df = self.spec.fold(self._scan(columns, folders, load_number))
        return merged_df.select(StructType.fromDDL(columns).names)

    def _scan(
        self, columns: str, folders: Sequence[str], *extra_columns: Column
    ) -> DataFrame:
        if not folders:
            null_struct = F.lit(None).cast(StructType.fromDDL(columns)).alias("row")
            return self.spark.range(1).select(null_struct).select("row.*").limit(0)
        reader = self.spark.read.schema(columns).option("basePath", self.path)
        df = reader.parquet(*(files.join_path(self.path, folder) for folder in folders))
        return df.select(*StructType.fromDDL(columns).names, *extra_columns)

    def _partition_names(self, values: Iterable[object]) -> set[str]:
        return {f"{self.spec.partition_by}={str(value).lower()}" for value in values}

    def _current(self) -> _TableVersion:
        return _TableVersion(
            **files.read_json(self.spark, self._version_file(self._latest_number()))
        )

    def _latest_number(self) -> int:
        """Find the latest version by galloping search; contiguous numbering avoids a listing."""
        number, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _publish(self, version: _TableVersion) -> None:
        files.create_json(
            self.spark, self._version_file(version.number), asdict(version)
        )

    def _version_file(self, number: int) -> str:
        return files.join_path(self.path, "_versions", f"{number:010d}.json")


def _exclude_partitions(folders: Sequence[str], partition_names: set[str]) -> list[str]:
    return [
        folder
        for folder in folders
        if _parse_partition_name(folder) not in partition_names
    ]


def _parse_load_name(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_name(folder: str) -> str:
    return folder.partition("/")[2]
