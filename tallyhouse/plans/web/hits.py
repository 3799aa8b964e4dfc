"""Parse raw web hits and load them into a deduplicated table."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import LOG_TIMESTAMP_PATTERN, parse_timestamp
from tallyhouse.operators.rows import with_column_no_inline, filter_not_null
from tallyhouse.sources.raw import SCHEMAS, read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

_HIT_KEY = ["user_id", "device_id", "host", "url", "event_timestamp", "event_date"]

WEB_HITS = TableSpec(
    "web_hits",
    "user_id bigint, device_id bigint, host string, url string, event_timestamp timestamp_ntz, "
    "event_date date, load_date date",
    partition_by="event_date",
)
QUARANTINED_HITS = TableSpec(
    "web_hits_quarantine", f"{SCHEMAS['web_events']}, copies bigint"
)


@dataclass(frozen=True)
class Delivery:
    """The raw events and run timestamp of a single load."""

    events: DataFrame
    run_at: datetime


def split_into_deliveries(events: DataFrame) -> tuple[Delivery, Delivery]:
    """Split events at load date 2023-03-01 into the two deliveries used by the built-in jobs."""
    before_cutoff = F.col("load_date") < date(2023, 3, 1)
    return (
        Delivery(events.where(before_cutoff), datetime(2023, 3, 1)),
        Delivery(events.where(~before_cutoff), datetime(2023, 4, 1)),
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add `event_timestamp` and `event_date`; both are null where `event_time` is invalid."""
    parsed = with_column_no_inline(
        events,
        "event_timestamp",
        parse_timestamp(F.col("event_time"), LOG_TIMESTAMP_PATTERN),
    )
    return parsed.withColumn("event_date", F.col("event_timestamp").cast("date"))


def filter_valid_hits(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return rows with a valid timestamp, optionally limited to the date range [`start`, `end`).

    Valid timestamps sort lexicographically, so the range filter uses the raw string column and is
    pushed down to the file scan.
    """
    if start is not None:
        events = events.where(F.col("event_time") >= start.isoformat())
    if end is not None:
        events = events.where(F.col("event_time") < end.isoformat())
    return filter_not_null(with_event_time(events), "event_timestamp")


def get_last_event_date(events: DataFrame) -> date | None:
    """Return the latest date with a valid timestamp, or None if there is none.

    Parses only timestamps with the latest valid date prefix, falling back to all rows if those
    timestamps are all invalid.
    """

    def get_max_date(df: DataFrame, start: date | None = None) -> date | None:
        return filter_valid_hits(df, start).agg(F.max("event_date")).first()[0]

    date_prefixes = events.select(
        F.substring("event_time", 1, 10).alias("day")
    ).distinct()
    candidate_date = get_max_date(
        date_prefixes.select(F.concat("day", F.lit(" 00:00:00")).alias("event_time"))
    )
    if candidate_date is None:
        return None
    return get_max_date(events, candidate_date) or get_max_date(events)


def load_hits(events: DataFrame, warehouse: Warehouse) -> Table:
    """Merge a delivery of complete load dates into the hits table and quarantine invalid rows.

    Hits are deduplicated, keeping the earliest load date, and partitioned by event date. Only the
    affected partitions are read and rewritten, and reruns are idempotent.
    """

    def deduplicate(hits: DataFrame) -> DataFrame:
        return hits.groupBy(*_HIT_KEY).agg(F.min("load_date").alias("load_date"))

    def merge_quarantined(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.unionByName(incoming)
        return combined.groupBy(*events.columns).agg(F.max("copies").alias("copies"))

    hits_table = warehouse.table(WEB_HITS)
    hits_table.merge(
        filter_valid_hits(events).select(*_HIT_KEY, "load_date"),
        lambda existing, incoming: deduplicate(existing.unionByName(incoming)),
    )
    invalid_events = with_event_time(events).where("event_timestamp IS NULL")
    invalid_counts = invalid_events.groupBy(*events.columns).agg(
        F.count("*").alias("copies")
    )
    warehouse.table(QUARANTINED_HITS).merge(invalid_counts, merge_quarantined)
    return hits_table


def reconcile_hits(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count source, stored and late rows per event date; quarantined rows have a null date."""
    raw = filter_valid_hits(events).select("event_date", F.lit(1).alias("source_rows"))
    quarantined = (
        warehouse.table(QUARANTINED_HITS).read().selectExpr("copies AS source_rows")
    )
    stored = warehouse.table(WEB_HITS).read()
    stored = stored.select(
        "event_date",
        F.lit(1).alias("stored_rows"),
        (F.col("load_date") > F.col("event_date")).cast("int").alias("late_rows"),
    )
    count_cols = ["source_rows", "stored_rows", "late_rows"]
    return (
        raw.unionByName(quarantined, allowMissingColumns=True)
        .unionByName(stored, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )


def web_events_daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw hits in two runs and reconcile daily row counts with the source."""
    events = read_source(spark, sf_dir, "web_events")
    warehouse = Warehouse.fresh(spark)
    for delivery in split_into_deliveries(events):
        load_hits(delivery.events, warehouse)
    return reconcile_hits(events, warehouse)
