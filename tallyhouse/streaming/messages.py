"""Streaming jobs for raw web messages: decoding, quarantine, deduplication and windowed counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    format_duration,
    from_instant,
    timestamp_literal,
    to_instant,
)
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.plans.sessions.messages import (
    WATERMARK_DELAY,
    decode_events,
    decode_messages,
)
from tallyhouse.sources.raw import read_deliveries, read_source, stream_source
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    replay_deliveries,
    run_stream,
    limit_state_partitions,
)

_PAYLOAD_FIELDS = ["ip", "referrer", "host", "url", "geodata"]
_PAYLOAD_COLUMNS_DDL = ", ".join(f"{name} string" for name in _PAYLOAD_FIELDS)
_EVENT_DEDUPE_KEY = ["ip", "host", "url", "event_timestamp"]

DECODED_EVENTS = TableSpec(
    "message_events",
    f"msg_id bigint, event_timestamp timestamp_ntz, {_PAYLOAD_COLUMNS_DDL}, event_date date",
    partition_by="event_date",
)
QUARANTINED_MESSAGES = TableSpec(
    "message_quarantine",
    f"msg_id bigint, reason string, value string, {_PAYLOAD_COLUMNS_DDL}",
)
DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    "ip string, host string, url string, event_timestamp timestamp_ntz, event_date date, "
    "minute_of_day int",
    partition_by="event_date",
    view=lambda df: df.drop("minute_of_day"),
)
WINDOW_HITS = TableSpec(
    "host_window_hits",
    "host string, window_start timestamp_ntz, window_end timestamp_ntz, hits bigint, "
    "num_events bigint, window_date date",
    partition_by="window_date",
)


def decode_to_tables(
    messages: DataFrame, warehouse: Warehouse, live: bool = False
) -> tuple[Table, Table]:
    """Append valid events to a typed table and quarantine invalid messages; return both tables."""
    events = warehouse.table(DECODED_EVENTS)
    quarantine = warehouse.table(QUARANTINED_MESSAGES)
    is_valid = F.col("status") == "ok"
    decoded_df = decode_messages(messages).select(
        "msg_id",
        "status",
        "event_timestamp",
        *_PAYLOAD_FIELDS,
        F.when(~is_valid, F.col("value")).alias("value"),
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df.persist()
        try:
            events.append(
                _with_event_date(batch_df.where(is_valid).drop("status", "value")),
                batch,
            )
            invalid_df = (
                batch_df.where(~is_valid)
                .drop("event_timestamp")
                .withColumnRenamed("status", "reason")
            )
            quarantine.append(invalid_df, batch)
        finally:
            batch_df.unpersist()

    run_stream(decoded_df, route_batch, warehouse.checkpoint(DECODED_EVENTS), live)
    return events, quarantine


def store_distinct_events(
    messages: DataFrame, warehouse: Warehouse, live: bool = False
) -> Table:
    """Append each distinct event once, no matter how often or how late duplicates arrive.

    Each micro-batch is deduplicated against the target table, pruned to the batch's dates and
    minute range. This avoids streaming state, which would have to expire or grow without bound.
    """
    table = warehouse.table(DISTINCT_EVENTS)

    def append_new_events(batch_df: DataFrame, batch: Batch) -> None:
        minute = F.hour("event_timestamp") * 60 + F.minute("event_timestamp")
        deduped_df = _with_event_date(batch_df.distinct()).withColumn(
            "minute_of_day", minute
        )
        table.append_missing(deduped_df, batch, near="minute_of_day")

    events = decode_events(messages).select(_EVENT_DEDUPE_KEY)
    run_stream(events, append_new_events, warehouse.checkpoint(DISTINCT_EVENTS), live)
    return table


def count_window_hits(
    messages: DataFrame,
    warehouse: Warehouse,
    live: bool = False,
    length: str = "5 minutes",
) -> Table:
    """Maintain hit counts per host and event-time window, including windows that are still open."""
    table = warehouse.table(WINDOW_HITS)
    window_start = from_instant(F.col("window.start"))
    counts = (
        decode_events(messages)
        .select("host", "url", to_instant(F.col("event_timestamp")).alias("instant"))
        .withWatermark("instant", format_duration(WATERMARK_DELAY))
        .groupBy("host", F.window("instant", length))
        .agg(F.count("*").alias("hits"), F.count("url").alias("num_events"))
        .select(
            "host",
            window_start.alias("window_start"),
            from_instant(F.col("window.end")).alias("window_end"),
            "hits",
            "num_events",
            window_start.cast("date").alias("window_date"),
        )
    )

    def merge_counts(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            target_df, updates_df, ["host", "window_start"], "anti"
        )
        return unchanged_df.unionByName(updates_df)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> bool:
        return table.merge(batch_df, merge_counts, batch)

    run_stream(
        counts,
        upsert_batch,
        warehouse.checkpoint(WINDOW_HITS),
        live,
        output_mode="update",
    )
    return table


def split_at_march(messages: DataFrame) -> list[DataFrame]:
    """Split messages into two deliveries: those received before March 2023, and the rest."""
    before_cutoff = F.col("received_at") < timestamp_literal(datetime(2023, 3, 1))
    return [messages.where(before_cutoff), messages.where(~before_cutoff)]


def stream_decode_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the streamed archive and return both valid and quarantined messages."""
    messages = stream_source(spark, sf_dir, "web_stream")
    events, quarantine = decode_to_tables(messages, Warehouse.fresh(spark))
    valid_df = events.read().selectExpr(
        "msg_id", "'ok' AS status", "event_timestamp", *_PAYLOAD_FIELDS
    )
    invalid_df = quarantine.read().selectExpr(
        "msg_id", "reason AS status", *_PAYLOAD_FIELDS
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def stream_message_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate events across a stream restart and return the distinct events."""
    warehouse = Warehouse.fresh(spark)
    for folder in replay_deliveries(
        split_at_march(read_source(spark, sf_dir, "web_stream")), warehouse
    ):
        table = store_distinct_events(
            read_deliveries(spark, folder, "web_stream"), warehouse
        )
    return table.read().select(_EVENT_DEDUPE_KEY)


def stream_host_window_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the streamed archive's hits per host in five-minute tumbling windows."""
    messages = stream_source(spark, sf_dir, "web_stream")
    with limit_state_partitions(read_source(spark, sf_dir, "web_stream")):
        return (
            count_window_hits(messages, Warehouse.fresh(spark))
            .read()
            .drop("window_date")
        )


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.col("event_timestamp").cast("date"))
