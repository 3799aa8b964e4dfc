"""Batch sessionization, which never drops late events."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import RowCounter, filter_not_null
from tallyhouse.operators.sessions import Aggregation, Sessionizer
from tallyhouse.plans.sessions.messages import (
    SESSION_GAP,
    decode_events,
    decode_messages,
)
from tallyhouse.plans.web.hits import filter_valid_hits
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import TableSpec
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IP_HOST_SESSIONIZER = Sessionizer(["ip", "host"], "event_timestamp", SESSION_GAP)
USER_SESSIONIZER = Sessionizer(["user_id"], "event_timestamp", SESSION_GAP)

SESSIONS = TableSpec(
    "sessions_by_ip_host",
    "ip string, host string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "num_events bigint",
)


def sessionize_by_ip_and_host(
    events: DataFrame, *first_event_columns: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize events by IP and host; `num_events` counts the events with a non-null url.

    `first_event_columns` are taken from each session's first event, ordered by time and `msg_id`.
    """
    measures = _page_view_measures()
    if first_event_columns:
        measures["opener"] = (
            F.min,
            F.struct("event_timestamp", "msg_id", *first_event_columns),
        )
    sessions = replace(IP_HOST_SESSIONIZER, gap=gap).sessions(events, measures)
    return sessions.select(
        "*", *(f"opener.{name}" for name in first_event_columns)
    ).drop("opener")


def sessionize_by_user(events: DataFrame) -> DataFrame:
    """Sessionize logged hits by user, counting the distinct hosts and devices in each session."""
    hits = filter_not_null(filter_valid_hits(events), "user_id")
    distinct_columns = {"hosts": "host", "devices": "device_id"}
    return USER_SESSIONIZER.sessions_with_distinct_counts(
        hits, _page_view_measures(), distinct_columns
    )


def assign_events_to_sessions(messages: DataFrame) -> DataFrame:
    """Label each event with its session start, position and time since the previous event."""
    events = decode_events(messages).select(
        "msg_id", "ip", "host", "url", "event_timestamp"
    )
    return IP_HOST_SESSIONIZER.number_events(events, tie_break="msg_id")


def backfill_sessions(messages: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the sessions table from archived messages; return how many were undecodable."""
    undecodable_counter = RowCounter(
        decode_messages(messages), F.isnull("event_timestamp")
    )
    events = filter_not_null(undecodable_counter.rows, "event_timestamp")
    warehouse.table(SESSIONS).overwrite(sessionize_by_ip_and_host(events))
    dropped_count = undecodable_counter.total()
    log.info("%s: %d undecodable messages dropped", SESSIONS.name, dropped_count)
    return dropped_count


def sessions_batch_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the sessions table in batch, recovering late events that the stream dropped."""
    warehouse = Warehouse.fresh(spark)
    backfill_sessions(read_source(spark, sf_dir, "web_stream"), warehouse)
    return warehouse.table(SESSIONS).read()


def user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the logged hits of every signed-in user, crawlers included."""
    return sessionize_by_user(read_source(spark, sf_dir, "web_events"))


def session_event_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every event with its session and position, for path and funnel analysis."""
    return assign_events_to_sessions(read_source(spark, sf_dir, "web_stream"))


def _page_view_measures() -> dict[str, Aggregation]:
    return {"num_events": (F.sum, F.col("url").isNotNull().cast("int"))}
