"""Restartable catch-up job that updates all three cumulative web tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.plans.web.cumulated import HOSTS, USER_DEVICES
from tallyhouse.plans.web.hits import split_into_deliveries
from tallyhouse.plans.web.monthly import (
    ALIGNED_ARRAYS,
    compute_daily_metrics,
    restate_days,
    write_day_slots,
)
from tallyhouse.sources import files
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Batch, Table
from tallyhouse.sources.warehouse import Warehouse


def merge_late_delivery(
    delivery: DataFrame, events: DataFrame, warehouse: Warehouse, run_at: datetime
) -> DataFrame:
    """Merge `delivery` into both date lists and the day-aligned arrays, and report the changes.

    `events` contains all raw rows so far, including the delivery. `run_at` identifies the run.
    Each completed table is checkpointed in a journal, so retrying with the same value is
    idempotent: it resumes an interrupted run and returns the same report.
    """
    steps = {
        "user_devices_cumulated": (
            USER_DEVICES.spec,
            partial(USER_DEVICES.load, delivery),
        ),
        "hosts_cumulated": (HOSTS.spec, partial(HOSTS.load, delivery)),
        "host_activity_reduced": (
            ALIGNED_ARRAYS,
            partial(restate_days, delivery, events),
        ),
    }
    run_id = f"catch-up-{run_at:%Y%m%dT%H%M%S.%f}"

    def get_or_compute(entry_name: str, compute: Callable[[], Any]) -> Any:
        path = warehouse.path("journal", run_id, f"{entry_name}.json")
        return files.read_or_create_json(warehouse.spark, path, compute)

    def update_table(name: str) -> dict[str, Any]:
        spec, load = steps[name]
        table = warehouse.table(spec)
        rows_before = get_or_compute(f"{name}.started", table.read().count)
        load(warehouse, run_at, Batch(run_id, 0))
        return {"table_name": name, **_count_changes(table, rows_before, run_at)}

    report = [
        get_or_compute(f"{name}.finished", partial(update_table, name))
        for name in steps
    ]
    return warehouse.spark.createDataFrame(pa.Table.from_pylist(report))


def web_facts_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first delivery into all three tables, merge the second, and report the changes."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    first, second = split_into_deliveries(events)
    USER_DEVICES.load(first.events, warehouse, first.run_at)
    HOSTS.load(first.events, warehouse, first.run_at)
    write_day_slots(compute_daily_metrics(first.events), warehouse, first.run_at)
    return merge_late_delivery(second.events, events, warehouse, second.run_at)


def _count_changes(table: Table, rows_before: int, run_at: datetime) -> dict[str, int]:
    """Return the inserted, updated, untouched and total row counts for a run.

    Assumes that loads never delete rows and set `updated_at` on every row they upsert.
    """
    upserted_count = F.count_if(F.col("updated_at") == timestamp_literal(run_at))
    total, upserted = table.read().agg(F.count("*"), upserted_count).first()
    inserted = total - rows_before
    return {
        "inserted_rows": inserted,
        "updated_rows": upserted - inserted,
        "untouched_rows": total - upserted,
        "total_rows": total,
    }
