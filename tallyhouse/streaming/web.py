"""Incrementally update the cumulative web tables from logged hits. Late hits are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import date_literal, month_start
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.web.cumulated import USER_DEVICES
from tallyhouse.plans.web.hits import filter_valid_hits
from tallyhouse.plans.web.monthly import (
    ALIGNED_ARRAYS,
    collect_event_dates,
    write_day_slots,
)
from tallyhouse.sources.raw import read_deliveries, read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import replay_deliveries, run_stream, utc_now

HOST_VISITS = TableSpec(
    "host_daily_visits",
    "month_start date, event_date date, day int, host string, user_id bigint, hits bigint",
    defaults={"month_start": "trunc(event_date, 'month')", "day": "day(event_date)"},
    partition_by="month_start",
)


def maintain_user_devices(
    events: DataFrame, warehouse: Warehouse, live: bool = False
) -> Table:
    """Upsert each micro-batch into the date list and its integer encoding per user and device."""
    table = warehouse.table(USER_DEVICES.spec)
    if "datelist_int" not in table.columns():
        USER_DEVICES.add_integer_dates(warehouse)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        USER_DEVICES.load(batch_df, warehouse, utc_now(), batch)

    run_stream(events, upsert_batch, warehouse.checkpoint(table.spec), live)
    return table


def maintain_host_months(
    events: DataFrame, warehouse: Warehouse, live: bool = False
) -> Table:
    """Update the day-aligned arrays for the hosts and dates affected by each micro-batch.

    Exact distinct counts require the visitor history. An auxiliary table stores one row per host,
    date and visitor for each micro-batch, and the affected dates are recomputed from it.
    """
    visits_table = warehouse.table(HOST_VISITS)

    def recompute_daily_metrics(affected_keys: DataFrame) -> DataFrame:
        event_dates = collect_event_dates(affected_keys)
        stored_visits = visits_table.read(
            {event_date.replace(day=1) for event_date in event_dates}
        )
        # Parquet date filters miss the days skipped by the 1582 Gregorian calendar reform.
        stored_visits = stored_visits.where(
            F.col("day").isin({event_date.day for event_date in event_dates})
        )
        return (
            lookup_join(stored_visits, affected_keys, affected_keys.columns, "semi")
            .groupBy("host", "event_date")
            .agg(
                F.sum("hits").alias("hits"),
                F.count_distinct("user_id").alias("unique_visitors"),
            )
        )

    def update_daily_metrics(batch_df: DataFrame, batch: Batch) -> None:
        with Scratch(warehouse.spark) as scratch:
            hit_counts = scratch.keep(
                batch_df.groupBy(batch_df.columns).agg(F.count("*").alias("hits"))
            )
            visits_table.append(hit_counts, batch)
            metrics = recompute_daily_metrics(
                hit_counts.select("host", "event_date").distinct()
            )
            write_day_slots(metrics, warehouse, utc_now(), batch)

    hits = filter_not_null(filter_valid_hits(events), "host").select(
        "event_date", "host", "user_id"
    )
    run_stream(hits, update_daily_metrics, warehouse.checkpoint(ALIGNED_ARRAYS), live)
    return warehouse.table(ALIGNED_ARRAYS)


def stream_user_devices_cumulated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the hits, one load month at a time, into the activity dates per user and device."""
    warehouse = Warehouse.fresh(spark)
    for input_dir in replay_deliveries(
        _split_by_load_month(read_source(spark, sf_dir, "web_events")), warehouse
    ):
        table = maintain_user_devices(
            read_deliveries(spark, input_dir, "web_events"), warehouse
        )
    return table.read().drop("updated_at")


def stream_host_activity_reduced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the hits, one load month at a time, into the monthly host arrays."""
    warehouse = Warehouse.fresh(spark)
    for input_dir in replay_deliveries(
        _split_by_load_month(read_source(spark, sf_dir, "web_events")), warehouse
    ):
        table = maintain_host_months(
            read_deliveries(spark, input_dir, "web_events"), warehouse
        )
    return table.read().drop("updated_at")


def _split_by_load_month(events: DataFrame) -> list[DataFrame]:
    load_month = month_start("load_date")
    months = sorted(row[0] for row in events.select(load_month).distinct().collect())
    monthly_batches = [
        events.where(F.col("load_date").between(first_day, F.last_day(first_day)))
        for first_day in map(date_literal, months)
    ]
    return monthly_batches or [events]
