"""Cumulative tables of activity dates per user-device pair and per host.

Date lists are merged by set union, which handles late-arriving rows and makes each list
independent of load order and replays. Loads can therefore be append-only, with no rewrite of
existing files. The lists for each key are merged on read or during compaction.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.datelists import (
    collect_date_list,
    to_date_keys,
    union_date_lists,
)
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import UTC_NOW_SQL, timestamp_literal
from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.rows import RowCounter, filter_not_null
from tallyhouse.plans.web.hits import split_into_deliveries, with_event_time
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _merge_date_lists(loads: DataFrame) -> DataFrame:
    """Union the date lists per key (all string columns), keeping the last load's `updated_at`."""
    key_cols = [name for name, dtype in loads.dtypes if dtype == "string"]
    list_aggs = [
        union_date_lists(name).alias(name)
        for name, dtype in loads.dtypes
        if "array" in dtype
    ]
    return loads.groupBy(key_cols).agg(
        *list_aggs, F.max_by("updated_at", "load_number").alias("updated_at")
    )


USER_DEVICES_CUMULATED = TableSpec(
    "user_devices_cumulated",
    "user_id string, device_id string, device_activity_datelist array<date>, "
    "updated_at timestamp_ntz",
    Constraints.primary_key("user_id", "device_id"),
    defaults={"updated_at": UTC_NOW_SQL},
    fold=_merge_date_lists,
)
HOSTS_CUMULATED = TableSpec(
    "hosts_cumulated",
    "host string, host_activity_datelist array<date>, datelist_int array<int>, "
    "updated_at timestamp_ntz",
    Constraints.primary_key("host", required=["host_activity_datelist"]),
    defaults={"updated_at": UTC_NOW_SQL},
    fold=_merge_date_lists,
)


@dataclass(frozen=True)
class DateListTable:
    """A table with one list of activity dates per key.

    `key` names the hit columns to group by, stored as strings. `days` names the date list column.
    """

    spec: TableSpec
    key: Sequence[str]
    days: str

    def load(
        self,
        events: DataFrame,
        warehouse: Warehouse,
        run_at: datetime,
        batch: Batch | None = None,
    ) -> int:
        """Upsert one delivery of raw hits and return the number rejected for invalid timestamps.

        Sets `updated_at` to `run_at` for keys in the delivery and leaves other rows unchanged.
        """
        # A micro-batch has its own SparkSession, and its rows are only counted in that session.
        table = Warehouse(events.sparkSession, warehouse.root).table(self.spec)
        if table.holds(batch):
            return 0
        rejected_counter = RowCounter(
            with_event_time(events), F.isnull("event_timestamp")
        )
        incoming = (
            filter_not_null(rejected_counter.rows, *self.key, "event_timestamp")
            .groupBy(*self.key)
            .agg(collect_date_list("event_date").alias(self.days))
            .withColumns({name: F.col(name).cast("string") for name in self.key})
            .withColumn("updated_at", timestamp_literal(run_at))
        )
        if "datelist_int" in table.columns():
            incoming = incoming.withColumn(
                "datelist_int", to_date_keys(F.col(self.days))
            )
        table.append(incoming, batch)
        rejected_count = rejected_counter.total()
        log.info("%s: %d rows rejected for a bad time", self.spec.name, rejected_count)
        return rejected_count

    def add_integer_dates(self, warehouse: Warehouse) -> Table:
        """Add and backfill the `datelist_int` column. Subsequent loads keep it in sync."""
        table = warehouse.table(self.spec)
        table.add_column("datelist_int", "array<int>", to_date_keys(F.col(self.days)))
        return table


USER_DEVICES = DateListTable(
    USER_DEVICES_CUMULATED,
    key=["user_id", "device_id"],
    days="device_activity_datelist",
)
HOSTS = DateListTable(HOSTS_CUMULATED, key=["host"], days="host_activity_datelist")


def compact_date_lists(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Compact both tables to one row per key and return row and file statistics.

    Superseded loads written by this process are deleted after `retention`. Those written by other
    processes must be cleaned up by the storage owner; `Table.unused_folders` lists them.
    """
    spark = warehouse.spark
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}

    def get_file_stats(table: Table) -> tuple[int, int]:
        data_files = spark.read.load(table.path, "binaryFile", **read_options)
        return tuple(data_files.agg(F.count("*"), sum_or_zero("length")).first())

    def compact_table(date_list_table: DateListTable) -> dict[str, object]:
        table = warehouse.table(date_list_table.spec)
        files_before, bytes_before = get_file_stats(table)
        table.compact()
        table.expire(retention)
        files_after, bytes_after = get_file_stats(table)
        row_count, day_count = (
            table.read()
            .agg(F.count("*"), sum_or_zero(F.size(date_list_table.days)))
            .first()
        )
        stored_rows = spark.read.load(
            table.path, "parquet", date_list_table.spec.columns, **read_options
        )
        return {
            "table_name": date_list_table.spec.name,
            "row_count": row_count,
            "listed_days": day_count,
            "stored_rows": stored_rows.count(),
            "files_before": files_before,
            "files_after": files_after,
            "bytes_before": bytes_before,
            "bytes_after": bytes_after,
        }

    report = run_concurrently(spark, compact_table, [USER_DEVICES, HOSTS])
    return spark.createDataFrame(pa.Table.from_pylist(report))


def user_devices_cumulated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge two deliveries of hits into the active dates per user and device."""
    return _run_two_loads(USER_DEVICES, read_source(spark, sf_dir, "web_events"))


def hosts_cumulated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge two deliveries of hits into the active dates per host."""
    return _run_two_loads(HOSTS, read_source(spark, sf_dir, "web_events"))


def user_devices_datelist_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the active dates per user and device, then add and backfill `datelist_int`."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    USER_DEVICES.load(events, warehouse, run_at=datetime(2023, 4, 1))
    return USER_DEVICES.add_integer_dates(warehouse).read().drop("updated_at")


def web_tables_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Populate both date-list tables in three loads, compact them, and expire superseded loads."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    before_feb = F.col("load_date") < date(2023, 2, 1)
    after_feb = F.col("load_date") >= date(2023, 3, 1)

    def load_table(date_list_table: DateListTable) -> None:
        for month, predicate in enumerate(
            [before_feb, ~before_feb & ~after_feb, after_feb], start=2
        ):
            date_list_table.load(
                events.where(predicate), warehouse, run_at=datetime(2023, month, 1)
            )

    run_concurrently(spark, load_table, [USER_DEVICES, HOSTS])
    return compact_date_lists(warehouse, retention=timedelta(0))


def _run_two_loads(date_list_table: DateListTable, events: DataFrame) -> DataFrame:
    warehouse = Warehouse.fresh(events.sparkSession)
    for delivery in split_into_deliveries(events):
        date_list_table.load(delivery.events, warehouse, delivery.run_at)
    return warehouse.table(date_list_table.spec).read()
