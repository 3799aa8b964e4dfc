"""Tests for the stored web tables under replayed loads, late-arriving data and interruptions."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.plans.web import catch_up, duckdb_sql, hits, monthly, sketches
from tallyhouse.plans.web.cumulated import HOSTS, USER_DEVICES, compact_date_lists
from tallyhouse.session import scoped_settings
from tallyhouse.sources import tables
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table
from tallyhouse.streaming.runner import utc_now
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.datasets import create_dataframe

RUN_AT = datetime(2023, 4, 1)


def create_web_events_df(spark, *days, user=1, host="h"):
    rows = [
        (user, 1, host, "/", f"2023-01-{day:02d} 12:00:00", date(2023, 2, 1))
        for day in days
    ]
    return create_dataframe(spark, rows, "web_events")


def test_date_list_loads_are_idempotent_and_order_independent(
    spark, warehouse, awkward_source
):
    first, second = hits.split_into_deliveries(
        read_source(spark, awkward_source, "web_events")
    )
    for delivery in (second, first, second):
        HOSTS.load(delivery.events, warehouse, delivery.run_at)
    assert_matches_sql(
        warehouse.table(HOSTS.spec).read(), awkward_source, duckdb_sql.HOST_DATES
    )


def test_single_row_load_does_not_rewrite_existing_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_MERGE", 2)
    table = warehouse.table(HOSTS.spec)
    earlier_run_at = datetime(2023, 3, 1)
    HOSTS.load(
        create_web_events_df(spark, 2).union(
            create_web_events_df(spark, 1, host="idle")
        ),
        warehouse,
        RUN_AT,
    )
    existing_files = set(table.read().inputFiles())
    HOSTS.load(create_web_events_df(spark, 3), warehouse, RUN_AT)
    assert existing_files < set(table.read().inputFiles())
    for day in (1, 2):
        HOSTS.load(create_web_events_df(spark, day), warehouse, earlier_run_at)
        assert collect_sorted_rows(
            table.read(), "host", "datelist_int", "updated_at"
        ) == [
            ("h", [20230101, 20230102, 20230103], earlier_run_at),
            ("idle", [20230101], RUN_AT),
        ]


def test_compaction_preserves_rows_and_keeps_loads_within_retention(spark, warehouse):
    for day in (1, 2):
        HOSTS.load(create_web_events_df(spark, day), warehouse, datetime(2023, 2, day))
    rows_before = collect_sorted_rows(warehouse.table(HOSTS.spec).read())
    for retention, stored_rows in [(timedelta(days=1), 3), (timedelta(0), 1)]:
        report_df = compact_date_lists(warehouse, retention)
        assert collect_sorted_rows(report_df, "row_count", "stored_rows") == [
            (0, 0),
            (1, stored_rows),
        ]
        assert collect_sorted_rows(warehouse.table(HOSTS.spec).read()) == rows_before


def test_late_arriving_hit_rescans_only_its_event_date(
    spark, warehouse, awkward_source, monkeypatch
):
    monkeypatch.setattr(
        monthly, "write_day_slots", lambda metrics_df, *_: get_physical_plan(metrics_df)
    )
    events_df = read_source(spark, awkward_source, "web_events")
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = monthly.restate_days(
            create_web_events_df(spark, 1, 20, 21), events_df, warehouse, RUN_AT
        )
    for first_day, last_day in [("01", "01"), ("20", "21")]:
        start_filter = f"GreaterThanOrEqual(event_time,2023-01-{first_day})"
        assert f"And({start_filter},LessThan(event_time,2023-01-{last_day}!))" in plan


def test_load_counts_invalid_timestamps_even_without_valid_rows(spark, warehouse):
    assert (
        USER_DEVICES.load(create_web_events_df(spark, 32, 33), warehouse, RUN_AT) == 2
    )
    assert (
        USER_DEVICES.load(create_web_events_df(spark, 1, 2, 32), warehouse, RUN_AT) == 1
    )


def test_key_only_row_gets_current_timestamp_and_empty_integer_date_list(
    spark, warehouse
):
    keys_only_df = create_dataframe(
        spark, [("1", "2")], "user_id string, device_id string"
    )
    started_at = utc_now()
    warehouse.table(USER_DEVICES.spec).overwrite(keys_only_df)
    stored_df = USER_DEVICES.add_integer_dates(warehouse).read()
    assert collect_sorted_rows(stored_df.drop("updated_at")) == [("1", "2", None, [])]
    assert started_at <= stored_df.first().updated_at <= utc_now()


def test_replayed_day_is_duplicated_by_append_but_overwritten_by_restate(
    spark, warehouse
):
    events_df = create_web_events_df(spark, 1, 1, 3, 3, 3)
    for day in (1, 3, 3):
        start = date(2023, 1, day)
        end = date(2023, 1, day + 1)
        appended_table = monthly.append_days(events_df, warehouse, start, end, RUN_AT)
        aligned_table = monthly.restate_days(
            create_web_events_df(spark, day), events_df, warehouse, RUN_AT
        )
    array_columns = ["hit_array", "unique_visitors_array"]
    assert collect_sorted_rows(appended_table.read(), *array_columns) == [
        ([2, 3, 3], [1, 1, 1])
    ]
    assert collect_sorted_rows(aligned_table.read(), *array_columns) == [
        ([2, 0, 3], [1, 0, 1])
    ]


def test_updated_at_changes_only_for_affected_hosts(spark, warehouse):
    events_df = create_web_events_df(spark, 1, 2).union(
        create_web_events_df(spark, 1, host="quiet")
    )
    later_run_at = datetime(2023, 5, 1)
    monthly.append_days(events_df, warehouse, None, date(2023, 1, 2), RUN_AT)
    table = monthly.append_days(
        events_df, warehouse, date(2023, 1, 2), None, later_run_at
    )
    assert collect_sorted_rows(table.read(), "host", "updated_at") == [
        ("h", later_run_at),
        ("quiet", RUN_AT),
    ]


def test_date_range_filter_is_pushed_down_to_file_scan(spark, awkward_source):
    events_df = read_source(spark, awkward_source, "web_events").select("event_time")
    plan = get_physical_plan(hits.filter_valid_hits(events_df, end=date(2023, 3, 1)))
    assert "LessThan(event_time,2023-03-01)" in plan


def test_load_hits_is_idempotent_and_does_not_rewrite_other_partitions(
    spark, warehouse
):
    table = hits.load_hits(create_web_events_df(spark, 1, 2), warehouse)
    first_day_files = table.read([date(2023, 1, 1)]).inputFiles()
    late_events_df = create_web_events_df(spark, 2, 32, 32).union(
        create_web_events_df(spark, 2, user=None)
    )
    for _ in range(2):
        hits.load_hits(late_events_df, warehouse)
    assert collect_sorted_rows(
        table.read().selectExpr("day(event_date) AS day", "user_id")
    ) == [
        (1, 1),
        (2, None),
        (2, 1),
    ]
    assert collect_sorted_rows(
        warehouse.table(hits.QUARANTINED_HITS).read(), "copies"
    ) == [(2,)]
    assert table.read([date(2023, 1, 1)]).inputFiles() == first_day_files


def test_merge_late_delivery_resumes_after_interruption_without_reloading_tables(
    spark, warehouse, monkeypatch
):
    initial_events_df = create_web_events_df(spark, 1).union(
        create_web_events_df(spark, 1, host="idle")
    )
    HOSTS.load(initial_events_df, warehouse, datetime(2023, 1, 2))
    delivery_df = create_web_events_df(spark, 2).union(
        create_web_events_df(spark, 2, host="new")
    )
    published_specs = []
    original_publish = Table._publish

    def interrupt_after_publishing_hosts(table, version):
        original_publish(table, version)
        if version.folders:
            published_specs.append(table.spec)
            if table.spec == HOSTS.spec:
                raise InterruptedError

    monkeypatch.setattr(Table, "_publish", interrupt_after_publishing_hosts)
    with pytest.raises(InterruptedError):
        catch_up.merge_late_delivery(delivery_df, delivery_df, warehouse, RUN_AT)
    for _ in range(2):
        assert collect_sorted_rows(
            catch_up.merge_late_delivery(delivery_df, delivery_df, warehouse, RUN_AT)
        ) == [
            ("host_activity_reduced", 2, 0, 0, 2),
            ("hosts_cumulated", 1, 1, 1, 3),
            ("user_devices_cumulated", 1, 0, 0, 1),
        ]
    assert published_specs == [USER_DEVICES.spec, HOSTS.spec, monthly.ALIGNED_ARRAYS]


def test_recomputing_sketches_overwrites_only_the_requested_day(spark, warehouse):
    sketches.store_visitor_sketches(create_web_events_df(spark, 1, 2), warehouse)
    events_df = create_web_events_df(spark, 2).union(
        create_web_events_df(spark, 2, 3, user=2)
    )
    table = sketches.store_visitor_sketches(
        events_df, warehouse, date(2023, 1, 2), date(2023, 1, 3)
    )
    assert collect_sorted_rows(sketches.estimate_monthly_visitors(table.read())) == [
        (date(2023, 1, 1), "h", 3, 2)
    ]
