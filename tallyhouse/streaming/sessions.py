"""Sessionize the web message stream by IP address and host."""

import logging
import os
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallyhouse.functions.times import format_duration, from_instant, to_instant
from tallyhouse.plans.sessions.messages import (
    WATERMARK_DELAY,
    SESSION_GAP,
    decode_messages,
)
from tallyhouse.plans.sessions.reports import (
    summarize_host_totals,
    aggregate_host_totals,
    reconcile_sessions_by_host,
)
from tallyhouse.plans.sessions.visits import SESSIONS, sessions_batch_backfill
from tallyhouse.sources import files
from tallyhouse.sources.connectors import JdbcTable, KafkaTopic
from tallyhouse.sources.raw import (
    read_deliveries,
    read_source,
    build_source_glob,
    stream_source,
)
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.messages import split_at_march
from tallyhouse.streaming.runner import (
    Sink,
    replay_deliveries,
    run_stream,
    limit_state_partitions,
)

log = logging.getLogger(__name__)

HOST_SESSION_TOTALS = TableSpec(
    "host_session_totals",
    "host string, total_sessions bigint, total_events bigint, max_events_in_session bigint, "
    "min_events_in_session bigint",
)

_SETTINGS = {
    # Merge sessions before the shuffle so a hot IP sends a few sessions instead of all its events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Sessions close as soon as the watermark passes them, without waiting for more input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


@dataclass(frozen=True)
class Dropped:
    """Counts of messages dropped during sessionization."""

    undecodable: int = 0
    late: int = 0

    def __add__(self, other: "Dropped") -> "Dropped":
        return Dropped(self.undecodable + other.undecodable, self.late + other.late)


def sessionize_stream(
    messages: DataFrame,
    sink: Sink,
    checkpoint: str,
    live: bool = False,
    finish: bool = False,
) -> Dropped:
    """Emit each session to `sink` once the watermark (15-second delay) reaches the session end.

    An event is dropped as late if its timestamp plus the session gap is at or before the watermark.
    Sessions still open at the end of a run stay in the checkpoint for the next run. Set `finish`
    when no more input will arrive: open sessions are flushed and the checkpoint cannot be reused.

    Returns the dropped message counts for this run. Use `read_dropped_message_counts` for the
    counts of all runs, including live ones.
    """
    spark, finished_marker = messages.sparkSession, files.join_path(
        checkpoint, "finished.json"
    )
    if " " in checkpoint or "%" in checkpoint:
        raise ValueError(
            f"Spark cannot read state back from a path with ' ' or '%': {checkpoint}"
        )
    if files.exists(spark, finished_marker):
        raise ValueError(
            f"the stream at {checkpoint} is finished; resuming would repeat sessions"
        )
    event_time = F.col("event_timestamp")
    is_late = _is_behind_restored_watermark(spark, checkpoint)
    drop_metrics = F.count_if(event_time.isNull()).alias("undecodable"), F.count_if(
        is_late
    ).alias("late")
    sessions = (
        decode_messages(messages)
        .observe("dropped", *drop_metrics)
        .where(event_time.isNotNull() & ~is_late)
        .select("ip", "host", "url", to_instant(event_time).alias("instant"))
        .withWatermark("instant", format_duration(WATERMARK_DELAY))
        .groupBy(
            "ip", "host", F.session_window("instant", format_duration(SESSION_GAP))
        )
        .agg(F.count("url").alias("count"))
    )
    dropped = Dropped()

    def record_dropped_counts(progress: StreamingQueryProgress) -> None:
        nonlocal dropped
        if (batch_dropped := _get_dropped_counts(progress)) != Dropped():
            path = files.join_path(checkpoint, "dropped", f"{progress.batchId}.json")
            files.create_json(
                spark, path, {"batch": progress.batchId, **asdict(batch_dropped)}
            )
            dropped += batch_dropped

    query = run_stream(
        _flatten_session_windows(sessions),
        sink,
        checkpoint,
        live,
        settings=_SETTINGS,
        on_progress=record_dropped_counts,
    )
    if finish:
        if (open_sessions := read_open_sessions(spark, checkpoint)) is not None:
            sink(open_sessions, Batch(f"{query.id}-end", 0))
        files.create_json(spark, finished_marker, {"query": query.id})
    log.info(
        "dropped %d undecodable and %d late messages", dropped.undecodable, dropped.late
    )
    return dropped


def read_dropped_message_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the `undecodable` and `late` counts for each micro-batch that dropped messages."""
    dropped_dir = files.join_path(checkpoint, "dropped")
    schema = "batch long, undecodable long, late long"
    return spark.read.json(
        [dropped_dir] if files.exists(spark, dropped_dir) else [], schema
    )


def read_open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Return open sessions from the state store, or None if no micro-batch has committed."""
    if not files.list_names(spark, files.join_path(checkpoint, "commits")):
        return None
    return _flatten_session_windows(
        spark.read.format("statestore").load(checkpoint).select("value.*")
    )


def stream_sessions_to_table(
    spark: SparkSession,
    source_path: str,
    sink: str,
    checkpoint: str,
    live: bool = False,
    finish: bool = False,
) -> Dropped:
    """Sessionize message files arriving in `source_path` into the table at `sink`, exactly once."""
    table = Table(spark, sink, SESSIONS).create()
    messages = read_deliveries(spark, source_path, "web_stream")
    return sessionize_stream(messages, table.append, checkpoint, live, finish)


def stream_sessions_to_database(
    messages: DataFrame,
    table: JdbcTable,
    checkpoint: str,
    live: bool = False,
    finish: bool = False,
) -> Dropped:
    """Sessionize into a JDBC table. It has no key, so a retried micro-batch writes duplicates."""
    return sessionize_stream(
        messages, lambda batch_df, _: table.append(batch_df), checkpoint, live, finish
    )


def run_broker_to_database(
    spark: SparkSession, checkpoint: str, environment: Mapping[str, str] = os.environ
) -> Dropped:
    """Sessionize the web traffic Kafka topic into the reporting database until stopped."""
    topic = KafkaTopic.from_environment(environment)
    table = JdbcTable.from_environment(environment, SESSIONS.name)
    return stream_sessions_to_database(
        topic.stream(spark), table, checkpoint, live=True
    )


def maintain_host_totals(
    messages: DataFrame, warehouse: Warehouse, live: bool = False, finish: bool = False
) -> Table:
    """Incrementally merge closed sessions into the stored per-host totals."""
    table = warehouse.table(HOST_SESSION_TOTALS)
    aggregations = {
        "total_sessions": F.sum,
        "total_events": F.sum,
        "max_events_in_session": F.max,
        "min_events_in_session": F.min,
    }

    def merge_totals(sessions: DataFrame, batch: Batch) -> bool:
        combined = table.read().unionByName(aggregate_host_totals(sessions))
        totals = combined.groupBy("host").agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )
        return table.overwrite(totals, batch)

    sessionize_stream(
        messages, merge_totals, warehouse.checkpoint(table.spec), live, finish
    )
    return table


def stream_sessions_by_ip_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the message archive into the sessions table and return the table."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table(SESSIONS)
    checkpoint = warehouse.checkpoint(SESSIONS)
    archive_glob = build_source_glob(sf_dir, "web_stream")
    with limit_state_partitions(read_source(spark, sf_dir, "web_stream")):
        stream_sessions_to_table(
            spark, archive_glob, table.path, checkpoint, finish=True
        )
    return table.read()


def stream_sessions_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the session stream at the start of March, resume it, and return the sessions table."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table(SESSIONS)
    checkpoint = warehouse.checkpoint(SESSIONS)
    archive = read_source(spark, sf_dir, "web_stream")
    input_dirs = replay_deliveries(split_at_march(archive), warehouse)
    with limit_state_partitions(archive):
        stream_sessions_to_table(spark, next(input_dirs), table.path, checkpoint)
        stream_sessions_to_table(
            spark, next(input_dirs), table.path, checkpoint, finish=True
        )
    return table.read()


def stream_sessions_shortfall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the restarted stream's late-data loss per host, to show if a backfill is needed."""
    streamed_sessions = stream_sessions_restart(spark, sf_dir)
    return reconcile_sessions_by_host(
        streamed_sessions, complete=sessions_batch_backfill(spark, sf_dir)
    )


def stream_session_host_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the message archive into per-host session totals and return their summary."""
    messages = stream_source(spark, sf_dir, "web_stream")
    warehouse = Warehouse.fresh(spark)
    with limit_state_partitions(read_source(spark, sf_dir, "web_stream")):
        return summarize_host_totals(
            maintain_host_totals(messages, warehouse, finish=True).read()
        )


def _flatten_session_windows(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.select(
        "ip",
        "host",
        from_instant(F.col("session_window.start")).alias("session_start"),
        from_instant(F.col("session_window.end")).alias("session_end"),
        F.col("count").alias("num_events"),
    )


def _is_behind_restored_watermark(spark: SparkSession, checkpoint: str) -> Column:
    """Return a predicate for events that are late relative to the previous run's final watermark.

    Spark checks lateness only after merging adjacent events. In the backlog after a restart, it
    would count several late events as one, or accept those that merge with an on-time event.
    """
    if (open_sessions := read_open_sessions(spark, checkpoint)) is not None:
        # The latest event always belongs to an open session, which ends one session gap after it.
        (max_end_micros,) = open_sessions.agg(
            F.unix_micros(to_instant(F.max("session_end")))
        ).first()
        if max_end_micros is not None:
            offset_micros = (2 * SESSION_GAP + WATERMARK_DELAY) // timedelta(
                microseconds=1
            )
            return (
                F.unix_micros(to_instant(F.col("event_timestamp")))
                <= max_end_micros - offset_micros
            )
    return F.lit(False)


def _get_dropped_counts(progress: StreamingQueryProgress) -> Dropped:
    dropped_by_watermark = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    observed = progress.observedMetrics.get("dropped") or {"undecodable": 0, "late": 0}
    return Dropped(observed["undecodable"], dropped_by_watermark + observed["late"])
