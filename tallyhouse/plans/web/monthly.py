"""Daily host metrics, aggregated into one row of arrays per host and month.

The table has two layouts. In the appended layout, each loaded day with hits adds an element, so
array positions follow load order. In the aligned layout, element d is day d of the month, so
late-arriving hits or a reprocessed day overwrite that day's slot.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import (
    collect_ordered,
    collect_by_position,
    overlay_slots,
    fill_nulls_with_zero,
)
from tallyhouse.functions.times import (
    UTC_NOW_SQL,
    days_in_month,
    month_start,
    timestamp_literal,
)
from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.merge import take_incoming, upsert
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.web.hits import (
    get_last_event_date,
    split_into_deliveries,
    filter_valid_hits,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

_MAX_DAY_RANGES = 64
_KEY = ["month_start", "host"]
_ARRAYS = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}

APPENDED_ARRAYS = TableSpec(
    "host_activity_reduced",
    "month_start date, host string, hit_array array<int>, unique_visitors_array array<int>, "
    "updated_at timestamp_ntz",
    Constraints.primary_key(*_KEY, required=list(_ARRAYS)),
    defaults={"updated_at": UTC_NOW_SQL},
    partition_by="month_start",
)
ALIGNED_ARRAYS = replace(APPENDED_ARRAYS, name="aligned/host_activity_reduced")


def compute_daily_metrics(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count hits and exact distinct visitors per host and day, optionally for `start <= day < end`.

    Anonymous hits count as hits but not as visitors.
    """
    return (
        filter_not_null(filter_valid_hits(events, start, end), "host")
        .groupBy("host", "event_date")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("user_id").alias("unique_visitors"),
        )
    )


def append_days(
    events: DataFrame,
    warehouse: Warehouse,
    start: date | None,
    end: date | None,
    run_at: datetime,
) -> Table:
    """Append metrics for `start <= day < end`, in date order, to the stored monthly arrays.

    Days without hits add no element. Not idempotent: a day loaded twice is appended twice.
    """
    array_aggs = [
        collect_ordered(F.col(metric).cast("int"), F.col("event_date")).alias(name)
        for name, metric in _ARRAYS.items()
    ]
    incoming = (
        compute_daily_metrics(events, start, end)
        .groupBy(month_start("event_date").alias("month_start"), "host")
        .agg(*array_aggs, timestamp_literal(run_at).alias("updated_at"))
    )
    updates = {**dict.fromkeys(_ARRAYS, F.concat), "updated_at": take_incoming}
    table = warehouse.table(APPENDED_ARRAYS)
    table.merge(incoming, lambda target, source: upsert(target, source, _KEY, updates))
    return table


def write_day_slots(
    metrics: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    batch: Batch | None = None,
) -> Table:
    """Upsert daily metrics into the day-aligned arrays, leaving all other slots unchanged.

    `metrics` must hold the complete `compute_daily_metrics` counts for each host and day it covers.
    """
    array_aggs = [
        collect_by_position(
            F.dayofmonth("event_date"), F.col(metric).cast("int")
        ).alias(name)
        for name, metric in _ARRAYS.items()
    ]
    incoming = metrics.groupBy(
        month_start("event_date").alias("month_start"), "host"
    ).agg(*array_aggs, timestamp_literal(run_at).alias("updated_at"))
    updates = {**dict.fromkeys(_ARRAYS, overlay_slots), "updated_at": take_incoming}
    zero_filled = {name: fill_nulls_with_zero(F.col(name)) for name in _ARRAYS}
    table = warehouse.table(ALIGNED_ARRAYS)
    table.merge(
        incoming,
        lambda target, source: upsert(target, source, _KEY, updates).withColumns(
            zero_filled
        ),
        batch,
    )
    return table


def restate_days(
    delivery: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    run_at: datetime,
    batch: Batch | None = None,
) -> Table:
    """Recompute each host and day affected by `delivery` from `events`, the full raw history.

    Distinct visitor counts are not additive across deliveries, so affected days are recomputed in
    full.
    """
    join_keys = ["host", "event_date"]
    with Scratch(warehouse.spark) as scratch:
        affected = scratch.keep(
            filter_valid_hits(delivery).select(join_keys).distinct()
        )
        metrics = compute_daily_metrics(
            events.where(_build_day_pushdown_filter(collect_event_dates(affected)))
        )
        return write_day_slots(
            metrics.join(affected, join_keys, "semi"), warehouse, run_at, batch
        )


def collect_event_dates(hits: DataFrame) -> Sequence[date]:
    """Collect distinct `event_date` values to the driver; at one per day, the result is small."""
    return [row.event_date for row in hits.select("event_date").distinct().collect()]


def aggregate_monthly_traffic(host_months: DataFrame) -> DataFrame:
    """Roll up day-aligned host arrays into total hits and active hosts per day of each month."""
    daily_totals = (
        host_months.select(
            "month_start", F.posexplode("hit_array").alias("offset", "hits")
        )
        .groupBy("month_start", "offset")
        .agg(F.sum("hits").alias("hits"), F.count_if(F.col("hits") > 0).alias("hosts"))
    )
    slot = F.col("offset") + 1
    length = days_in_month("month_start")
    peak_offset = F.min_by("offset", F.struct(-F.col("hits"), "offset"))
    return daily_totals.groupBy("month_start").agg(
        fill_nulls_with_zero(collect_by_position(slot, F.col("hits"), length)).alias(
            "hit_array"
        ),
        fill_nulls_with_zero(collect_by_position(slot, F.col("hosts"), length)).alias(
            "active_hosts_array"
        ),
        F.sum("hits").alias("total_hits"),
        F.date_add("month_start", peak_offset).alias("peak_date"),
    )


def host_daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hits and distinct visitors per host for every day."""
    return compute_daily_metrics(read_source(spark, sf_dir, "web_events"))


def host_activity_reduced_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the monthly arrays with all but the last day, then append that day incrementally."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    last_day = get_last_event_date(events) or date.min
    run_at = datetime(2023, 4, 1)
    append_days(events, warehouse, None, last_day, run_at)
    table = append_days(events, warehouse, last_day, None, run_at + timedelta(days=1))
    return table.read().drop("updated_at")


def host_activity_reduced_aligned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load day-aligned arrays from one delivery, then restate the days affected by a second."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    first, second = split_into_deliveries(events)
    write_day_slots(compute_daily_metrics(first.events), warehouse, first.run_at)
    return (
        restate_days(second.events, events, warehouse, second.run_at)
        .read()
        .drop("updated_at")
    )


def monthly_traffic_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store day-aligned host arrays and roll them up into overall daily traffic per month."""
    metrics = compute_daily_metrics(read_source(spark, sf_dir, "web_events"))
    table = write_day_slots(
        metrics, Warehouse.fresh(spark), run_at=datetime(2023, 4, 1)
    )
    return aggregate_monthly_traffic(table.read())


def _build_day_pushdown_filter(days: Sequence[date]) -> Column:
    """Build a pushdown predicate on the raw `event_time` that matches all hits on `days`.

    Each run of consecutive days becomes one string range. If there are more than
    `_MAX_DAY_RANGES`, the ranges separated by the shortest gaps are merged.
    """
    days = sorted(days)
    gaps = [
        (day - prev_day, i) for i, (prev_day, day) in enumerate(pairwise(days), start=1)
    ]
    split_indices = sorted(
        i for gap, i in sorted(gaps)[1 - _MAX_DAY_RANGES :] if gap.days > 1
    )
    event_time = F.col("event_time")
    ranges = [F.lit(False)]
    for start, end in pairwise([0, *split_indices, len(days)] if days else []):
        # Valid timestamps have a space after the date, and "!" sorts immediately after a space.
        ranges.append(
            (event_time >= str(days[start])) & (event_time < f"{days[end - 1]}!")
        )
    return reduce(or_, ranges)
