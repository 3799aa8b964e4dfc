"""Test the persisted actor dimension and SCD Type 2 history tables across multiple runs."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators import skew
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.plans.actors import dimension, history, snapshots
from tallyhouse.plans.actors.duckdb_sql import FULL_HISTORY
from tallyhouse.sources.raw import read_source
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.datasets import create_dataframe

ACTOR_STATE_SCHEMA = (
    "actor_id string, actor_name string, quality_class string, is_active boolean"
)
FIRST_RUN = date(2024, 1, 1)
SECOND_RUN = date(2024, 3, 1)


def test_scd2_merge_versions_changes_and_rejects_invalid_updates(spark, warehouse):
    def apply_snapshot(run_date, *actors):
        snapshot_df = create_dataframe(
            spark, [(*actor, True) for actor in actors], ACTOR_STATE_SCHEMA
        )
        return history.apply_actor_snapshot(snapshot_df, warehouse, run_date).read()

    initial_rows = collect_sorted_rows(
        apply_snapshot(
            FIRST_RUN, ("a", "A", "good"), ("b", "B", "bad"), ("c", "C", "bad")
        )
    )
    updates = [
        ("a", "A2", "star"),
        ("b", "Renamed", "bad"),
        ("d", "D", "bad"),
        ("e", None, "bad"),
    ]
    updated_df = apply_snapshot(SECOND_RUN, *updates)
    assert collect_sorted_rows(
        updated_df, "actor_id", "actor_name", "start_date", "end_date", "is_current"
    ) == [
        ("a", "A", FIRST_RUN, date(2024, 2, 29), False),
        ("a", "A2", SECOND_RUN, None, True),
        ("b", "B", FIRST_RUN, None, True),
        ("c", "C", FIRST_RUN, None, True),
        ("d", "D", SECOND_RUN, None, True),
    ]
    assert {row[:3] for row in initial_rows} <= {
        row[:3] for row in collect_sorted_rows(updated_df)
    }
    assert collect_sorted_rows(
        apply_snapshot(SECOND_RUN, *updates)
    ) == collect_sorted_rows(updated_df)
    rejects_df = warehouse.table(history.ACTORS_HISTORY_REJECTS).read()
    assert collect_sorted_rows(rejects_df, "run_date", "actor_id") == [
        (SECOND_RUN, "e")
    ]
    with pytest.raises(ConstraintViolation, match="dated on or before"):
        apply_snapshot(SECOND_RUN, ("a", "A2", "bad"))
    assert collect_sorted_rows(
        warehouse.table(history.ACTORS_HISTORY).read()
    ) == collect_sorted_rows(updated_df)


def test_incremental_run_after_backfill_matches_full_history(
    spark, warehouse, awkward_source
):
    credits = read_source(spark, awkward_source, "actor_films")
    history.backfill_actor_history(credits, warehouse, 2000, 2022)
    snapshot_df = snapshots.build_actor_snapshot(credits, 2023)
    table = history.apply_actor_snapshot(snapshot_df, warehouse, date(2023, 1, 1))
    assert_matches_sql(
        table.read().drop("actor_history_id"), awkward_source, FULL_HISTORY
    )


def test_closed_version_files_are_not_rewritten(spark, warehouse):
    closed_version_files = []
    for month, quality in enumerate(["bad", "good", "star"], start=1):
        snapshot_df = create_dataframe(
            spark, [("a", "A", quality, True)], ACTOR_STATE_SCHEMA
        )
        table = history.apply_actor_snapshot(
            snapshot_df, warehouse, date(2024, month, 1)
        )
        closed_version_files.append(set(table.read([False]).inputFiles()))
    assert closed_version_files[0] < closed_version_files[1] < closed_version_files[2]
    assert table.read().count() == 3


def test_restatement_preserves_ids_archives_old_versions_and_is_idempotent(
    spark, warehouse
):
    def create_credits(*ratings):
        rows = [
            ("A", "a", "F", "f", 2020 + n, 1, Decimal(r)) for n, r in enumerate(ratings)
        ]
        return create_dataframe(spark, rows, "actor_films")

    table = history.backfill_actor_history(
        create_credits("9.0", "5.0", "5.0"), warehouse, 2020, 2022
    )
    initial_rows = collect_sorted_rows(table.read())
    report = history.restate_history(
        create_credits("9.0", "9.0", "5.0"), warehouse, 2020, 2022
    )
    changes = [
        change for _, change in collect_sorted_rows(report, "start_date", "change_type")
    ]
    assert changes == ["changed", "removed", "added"]
    restated_rows = collect_sorted_rows(table.read())
    assert (
        restated_rows[0][:6] == initial_rows[0][:6]
        and restated_rows[1][0] > initial_rows[1][0]
    )
    rerun_report = history.restate_history(
        create_credits("9.0", "9.0", "5.0"), warehouse, 2020, 2022
    )
    assert (
        collect_sorted_rows(rerun_report, "change_type") == [("kept",)] * 2
        and collect_sorted_rows(table.read()) == restated_rows
    )
    assert (
        collect_sorted_rows(warehouse.table(history.ACTORS_HISTORY_RESTATED).read())
        == initial_rows
    )


def test_large_film_arrays_are_stored_in_bounded_chunks(
    spark, warehouse, awkward_source, at_scale
):
    credits = read_source(spark, awkward_source, "actor_films")
    table = dimension.build_actors(credits, warehouse, 2023)
    exceeds_limit = f"size(films) > {skew.ROWS_PER_LANE}"
    assert (
        table.stored().where(exceeds_limit).isEmpty()
        and not table.read().where(exceeds_limit).isEmpty()
    )
    assert "Exchange" not in get_physical_plan(
        dimension.explode_films_by_class(table.stored(), "star")
    )


def test_export_rerun_overwrites_previous_output(spark, tmp_path):
    for title in ("First", "Second"):
        credits = create_dataframe(
            spark, [("A", "a", title, "f", 2020, 1, None)], "actor_films"
        )
        dimension.export_films(
            snapshots.build_actor_snapshot(credits, 2020), str(tmp_path)
        )
    assert collect_sorted_rows(
        dimension.read_exported_films(spark, str(tmp_path)), "film"
    ) == [("Second",)]


def test_detects_scd2_timeline_violations(spark):
    def to_date(day):
        return day and date(2023, 1, day)

    timelines = {
        "sound": [(1, 4), (5, None)],
        "gap": [(1, 3), (5, None)],
        "overlap": [(1, 5), (5, None)],
        "two open": [(1, None), (5, None)],
        "repeat": [(1, None), (1, None)],
        "none open": [(1, 4)],
    }
    rows = [
        (actor, to_date(start), to_date(end), end is None)
        for actor, versions in timelines.items()
        for start, end in versions
    ]
    schema = "actor_id string, start_date date, end_date date, is_current boolean"
    versions = create_dataframe(spark, rows, schema)
    violations = history.ACTOR_SCD2.timeline_violations(versions)
    assert collect_sorted_rows(
        violations.selectExpr("get_json_object(key, '$.actor_id') AS actor", "problem")
    ) == [
        ("gap", "versions leave a gap"),
        ("none open", "only the last version must be current"),
        ("overlap", "versions overlap"),
        ("repeat", "(actor_id, start_date) is repeated"),
        ("two open", "only the last version must be current"),
    ]


def test_load_rejects_null_actor_id_and_is_idempotent(spark, warehouse):
    def load(*actor_ids):
        rows = [
            ("A", actor_id, "F", "f", 2020, 1, Decimal("9.0")) for actor_id in actor_ids
        ]
        return dimension.load_actors(
            create_dataframe(spark, rows, "actor_films"), warehouse, 2020
        ).read()

    initial_rows = collect_sorted_rows(load("a"))
    with pytest.raises(ConstraintViolation, match="actor_id is null"):
        load("b", None)
    assert collect_sorted_rows(load("a")) == initial_rows


def test_rerunning_a_year_replaces_only_that_year(spark, warehouse):
    def store_snapshots(rating, first_year, last_year):
        credits = create_dataframe(
            spark, [("A", "a", "F", "f", 2020, 1, Decimal(rating))], "actor_films"
        )
        return dimension.store_yearly_snapshots(
            credits, warehouse, first_year, last_year
        ).read()

    store_snapshots("9.0", 2019, 2022)
    quality_classes = collect_sorted_rows(
        store_snapshots("7.5", 2021, 2021), "snapshot_year", "quality_class"
    )
    assert quality_classes == [(2020, "star"), (2021, "good"), (2022, "star")]


def test_history_snapshots_prune_film_columns_and_push_down_year_filter(
    spark, awkward_source
):
    credits = read_source(spark, awkward_source, "actor_films")
    single_year_df = snapshots.build_actor_snapshot(credits, 2021)
    for snapshot_df in [
        single_year_df,
        snapshots.build_yearly_snapshots(credits, 2000, 2021),
    ]:
        plan = get_physical_plan(snapshot_df.drop("films"))
        assert "collect_list" not in plan and "votes" not in plan
        assert "LessThanOrEqual(year,2021)" in plan
