"""Test streaming jobs with restarts, late data, failures and replayed micro-batches."""

import os
import time
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from threading import Event, Thread

import pytest

from tallyhouse.plans.actors.duckdb_sql import HISTORY_AFTER_2021
from tallyhouse.plans.sessions import duckdb_sql as sessions_sql
from tallyhouse.plans.sessions.reports import summarize_host_totals
from tallyhouse.plans.sessions.visits import SESSIONS, sessions_batch_backfill
from tallyhouse.plans.web.duckdb_sql import (
    ALIGNED_HOST_ARRAYS,
    USER_DEVICE_INTEGER_DATES,
)
from tallyhouse.session import scoped_settings
from tallyhouse.sources.raw import read_deliveries, read_source
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import (
    actors,
    arena,
    duckdb_sql,
    games,
    messages,
    sessions,
    web,
)
from tallyhouse.streaming.runner import replay_deliveries
from tests.compare import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.datasets import create_dataframe, message, write_source

START_TIME = datetime(2023, 3, 1)

# Dummy settings, never used to open a connection.
ENVIRONMENT = {
    "KAFKA_URL": "broker.invalid:9092",
    "KAFKA_TOPIC_PROCESSED": "traffic",
    "KAFKA_GROUP": "sessions",
    "KAFKA_WEB_TRAFFIC_KEY": "made-up-key",
    "KAFKA_WEB_TRAFFIC_SECRET": 'made"up\\secret',
    "POSTGRES_URL": "jdbc:postgresql://database.invalid/reports",
    "POSTGRES_USER": "made-up-user",
}


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def create_web_stream_df(spark, *events):
    rows = [
        (n, 0, START_TIME, message(at(seconds), ip))
        for n, (ip, seconds) in enumerate(events)
    ]
    return create_dataframe(spark, rows, "web_stream").coalesce(1)


def test_session_state_and_late_events_at_watermark_boundary(spark, warehouse):
    table = warehouse.table(SESSIONS)
    checkpoint = warehouse.checkpoint(SESSIONS)

    def run(*events, finish=False):
        (landing_dir,) = replay_deliveries(
            [create_web_stream_df(spark, *events)], warehouse
        )
        return sessions.stream_sessions_to_table(
            spark, landing_dir, table.path, checkpoint, finish=finish
        )

    # This run advances the watermark to 1000 seconds.
    run(("closed", 400), ("closed", 700), ("open", 700.001), ("newest", 1015))
    assert collect_sorted_rows(table.read()) == [("closed", "h", at(400), at(1000), 2)]
    assert collect_sorted_rows(
        sessions.read_open_sessions(spark, checkpoint), "ip"
    ) == [("newest",), ("open",)]
    late_events = [("closed", 700), ("closed", 700), ("open", 699)]
    dropped = run(*late_events, ("closed", 700.001), ("open", 1000.001), finish=True)
    assert dropped == sessions.Dropped(undecodable=0, late=3)
    assert collect_sorted_rows(table.read()) == [
        ("closed", "h", at(400), at(1000), 2),
        ("closed", "h", at(700.001), at(1000.001), 1),
        ("newest", "h", at(1015), at(1315), 1),
        ("open", "h", at(700.001), at(1300.001), 2),
    ]
    with pytest.raises(ValueError, match="is finished"):
        run(("open", 1100))


def test_dropped_messages_are_counted(spark, warehouse, awkward_source):
    deliveries = messages.split_at_march(
        read_source(spark, awkward_source, "web_stream")
    )
    sink = warehouse.path("sink")
    checkpoint = warehouse.path("checkpoint")
    drop_counts = [
        sessions.stream_sessions_to_table(spark, landing_dir, sink, checkpoint)
        for landing_dir in replay_deliveries(deliveries, warehouse)
    ]
    undecodable_sql = f"SELECT count(*) FROM ({sessions_sql.MESSAGES}) WHERE ts IS NULL"
    assert [(sum(counts.undecodable for counts in drop_counts),)] == fetch_sql_rows(
        awkward_source, undecodable_sql
    )
    assert [(drop_counts[1].late,)] == fetch_sql_rows(
        awkward_source, duckdb_sql.LATE_EVENTS_AFTER_RESTART
    )


def test_drop_counts_persist_beyond_progress_retention_and_across_restarts(
    spark, warehouse
):
    table = warehouse.table(SESSIONS)
    checkpoint = warehouse.checkpoint(SESSIONS)
    malformed_df = create_dataframe(
        spark, [(0, 0, START_TIME, "not a message")], "web_stream"
    ).coalesce(1)

    def run(num_files):
        *_, landing_dir = replay_deliveries([malformed_df] * num_files, warehouse)
        reader = spark.readStream.schema(malformed_df.schema).option(
            "maxFilesPerTrigger", 1
        )
        return sessions.sessionize_stream(
            reader.parquet(landing_dir), table.append, checkpoint
        )

    assert sessions.read_dropped_message_counts(spark, checkpoint).isEmpty()
    with scoped_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}):
        assert [run(4).undecodable, run(1).undecodable] == [4, 1]
    assert collect_sorted_rows(
        sessions.read_dropped_message_counts(spark, checkpoint)
    ) == [(n, 1, 0) for n in range(5)]


def test_loads_file_with_month_old_modification_time(spark, warehouse):
    seen_files = set()
    for landing_dir in replay_deliveries(
        [create_web_stream_df(spark, (ip, 0)) for ip in "ab"], warehouse
    ):
        new_files = set(Path(landing_dir).glob("*.parquet")) - seen_files
        for file in new_files if seen_files else ():
            os.utime(file, (time.time() - 30 * 86_400,) * 2)
        seen_files |= new_files
        stream = read_deliveries(spark, landing_dir, "web_stream")
        table = messages.store_distinct_events(stream, warehouse)
    assert collect_sorted_rows(table.read(), "ip") == [("a",), ("b",)]


def test_backlog_with_extreme_timestamps_matches_batch_result(spark, tmp_path):
    times = [
        datetime.min,
        datetime(1582, 10, 10),
        datetime(1969, 12, 31),
        datetime(9999, 1, 1),
    ]
    backlog = [
        (n, 0, START_TIME, message(event_time)) for n, event_time in enumerate(times)
    ]
    source = write_source(tmp_path, {"web_stream": backlog})
    streamed_df = sessions.stream_sessions_by_ip_host(spark, source)
    assert streamed_df.exceptAll(sessions_batch_backfill(spark, source)).isEmpty()
    assert sorted(streamed_df.toArrow()["session_start"].to_pylist()) == times
    windows = messages.stream_host_window_hits(spark, source)
    assert sorted(windows.toArrow()["window_start"].to_pylist()) == times


def test_json_with_trailing_text_is_quarantined_with_raw_value(spark, warehouse):
    valid_json = message(START_TIME, url="/a[0]}]")
    # Intentionally malformed payloads.
    malformed = [
        valid_json + '],"x":[1',
        valid_json + '],"complete":true}',
        'null],"content":[' + valid_json,
    ]
    rows = [
        (n, 0, START_TIME, value) for n, value in enumerate([*malformed, valid_json])
    ]
    (landing_dir,) = replay_deliveries(
        [create_dataframe(spark, rows, "web_stream")], warehouse
    )
    stream = read_deliveries(spark, landing_dir, "web_stream")
    events, quarantine = messages.decode_to_tables(stream, warehouse)
    assert collect_sorted_rows(events.read(), "url") == [("/a[0]}]",)]
    quarantined_rows = collect_sorted_rows(
        quarantine.read(), "msg_id", "value", "reason"
    )
    assert quarantined_rows == [
        (n, value, "bad_json") for n, value in enumerate(malformed)
    ]


@pytest.mark.parametrize("runs", [[2023], [2021, 2023], [2022, 2023, 2023]], ids=str)
def test_pending_credit_deliveries_are_applied_in_order(
    spark, warehouse, awkward_source, runs
):
    (landing_dir,) = replay_deliveries(
        [read_source(spark, awkward_source, "actor_films")], warehouse
    )
    for year in runs:
        credits = read_deliveries(spark, landing_dir, "actor_films")
        history = actors.ingest_yearly_delivery(credits, warehouse, year).read()
    versions = history.drop("actor_history_id")
    assert_matches_sql(versions, awkward_source, duckdb_sql.HISTORY_AFTER_2023)


def test_live_stream_runs_until_stopped(spark, warehouse):
    (landing_dir,) = replay_deliveries(
        [create_web_stream_df(spark, ("a", 0))], warehouse
    )
    first_batch_done = Event()

    def sink(batch_df, batch):
        batch_df.count()
        first_batch_done.set()

    stream = read_deliveries(spark, landing_dir, "web_stream")
    job = Thread(
        target=sessions.sessionize_stream,
        args=(stream, sink, warehouse.path("c"), True),
    )
    job.start()
    assert first_batch_done.wait(timeout=120)
    (query,) = spark.streams.active
    assert not query.awaitTermination(timeout=2)
    query.stop()
    job.join(timeout=120)
    assert not job.is_alive()


def test_window_counts_update_until_watermark_passes_window_end(spark, warehouse):
    delivery_offsets = [(10, 310), (20, 700), (30,)]
    deliveries = [
        create_web_stream_df(spark, *(("a", seconds) for seconds in offsets))
        for offsets in delivery_offsets
    ]
    for landing_dir in replay_deliveries(deliveries, warehouse):
        table = messages.count_window_hits(
            read_deliveries(spark, landing_dir, "web_stream"), warehouse
        )
    assert collect_sorted_rows(table.read(), "window_start", "hits") == [
        (at(0), 2),
        (at(300), 1),
        (at(600), 1),
    ]


@pytest.mark.parametrize("day", [date.min, date(1582, 10, 10)], ids=str)
def test_hits_with_sentinel_timestamps_are_counted(spark, warehouse, day):
    hit_df = create_dataframe(
        spark, [(1, 1, "h", "/", f"{day} 00:00:00", START_TIME.date())], "web_events"
    )
    for landing_dir in replay_deliveries([hit_df, hit_df], warehouse):
        table = web.maintain_host_months(
            read_deliveries(spark, landing_dir, "web_events"), warehouse
        )
    zero_padding = [0] * (day.day - 1)
    expected = (day.replace(day=1), "h", [*zero_padding, 2], [*zero_padding, 1])
    assert collect_sorted_rows(table.read().drop("updated_at")) == [expected]


def medal_counts(source, awards, warehouse):
    lookups = (
        read_source(warehouse.spark, source, name)
        for name in ["arena_matches", "medals"]
    )
    return arena.maintain_medal_counts(awards, *lookups, warehouse).read()


def host_months(source, events, warehouse):
    return web.maintain_host_months(events, warehouse).read().drop("updated_at")


def host_stats(source, stream, warehouse):
    return summarize_host_totals(
        sessions.maintain_host_totals(stream, warehouse, finish=True).read()
    )


def message_ids(source, stream, warehouse):
    events, quarantine = messages.decode_to_tables(stream, warehouse)
    return events.read().select("msg_id").union(quarantine.read().select("msg_id"))


def game_lines(source, details, warehouse):
    return games.maintain_game_lines(details, warehouse).read()


def session_rows(source, stream, warehouse):
    table = warehouse.table(SESSIONS)
    checkpoint = warehouse.checkpoint(SESSIONS)
    landing_dir = warehouse.path("landing")
    sessions.stream_sessions_to_table(
        warehouse.spark, landing_dir, table.path, checkpoint, finish=True
    )
    return table.read()


def distinct_events(source, stream, warehouse):
    return messages.store_distinct_events(stream, warehouse).read().drop("event_date")


def window_hits(source, stream, warehouse):
    return messages.count_window_hits(stream, warehouse).read().drop("window_date")


def user_devices(source, events, warehouse):
    return web.maintain_user_devices(events, warehouse).read().drop("updated_at")


def actor_history(source, credits, warehouse):
    return (
        actors.ingest_yearly_delivery(credits, warehouse, 2021)
        .read()
        .drop("actor_history_id")
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (medal_counts, "medals_matches_players", duckdb_sql.MEDALS_BY_MAP),
        (host_months, "web_events", ALIGNED_HOST_ARRAYS),
        (host_stats, "web_stream", sessions_sql.HOST_SUMMARY),
        (message_ids, "web_stream", "SELECT msg_id FROM web_stream"),
        (game_lines, "game_details", duckdb_sql.FIRST_LOADED_LINES),
        (session_rows, "web_stream", sessions_sql.SESSIONS),
        (distinct_events, "web_stream", duckdb_sql.DISTINCT_EVENTS),
        (window_hits, "web_stream", duckdb_sql.WINDOW_HITS),
        (user_devices, "web_events", USER_DEVICE_INTEGER_DATES),
        (actor_history, "actor_films", HISTORY_AFTER_2021),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_writes_are_exactly_once_with_failure_after_each_commit(
    spark, warehouse, awkward_source, monkeypatch, job, table, sql
):
    (landing_dir,) = replay_deliveries(
        [read_source(spark, awkward_source, table)], warehouse
    )
    run = partial(
        job, awkward_source, read_deliveries(spark, landing_dir, table), warehouse
    )
    injected_failures = set()
    original_publish = Table._publish

    def fail_once_per_table_and_batch(target, version):
        original_publish(target, version)
        commit_key = (target.path, *version.batches.items())
        if version.folders and commit_key not in injected_failures:
            injected_failures.add(commit_key)
            raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(Table, "_publish", fail_once_per_table_and_batch)
    while True:
        try:
            result = run()
            break
        except Exception as error:
            assert "stopped on purpose" in str(error)
    assert injected_failures
    assert_matches_sql(result, awkward_source, sql)
