"""Tests for the CLI, invoking commands as a scheduler would."""

import subprocess
import sys
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.commands import get_registered_runs
from tallyhouse.plans.arena.tables import MatchTables
from tallyhouse.plans.web import duckdb_sql
from tallyhouse.plans.web.cumulated import USER_DEVICES
from tallyhouse.plans.web.monthly import ALIGNED_ARRAYS
from tallyhouse.sources.csv_files import write_csv
from tests.compare import assert_matches_sql


@pytest.fixture
def tallyhouse(spark, warehouse, awkward_source, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    path_args = ["--source", awkward_source, "--warehouse", warehouse.root]
    return lambda command_line: cli.main([*command_line.split(), *path_args])


def test_incremental_loads_accumulate(tallyhouse, warehouse, awkward_source):
    tallyhouse("load-date-lists --load-date 2000-01-01 --through 2023-02-28")
    tallyhouse("add-integer-dates")
    tallyhouse("load-date-lists --load-date 2023-03-01 --through 2030-01-01")
    stored_df = warehouse.table(USER_DEVICES.spec).read().drop("updated_at")
    assert_matches_sql(stored_df, awkward_source, duckdb_sql.USER_DEVICE_INTEGER_DATES)


def test_catch_up_runs_produce_same_arrays_as_full_recompute(
    tallyhouse, warehouse, awkward_source
):
    tallyhouse(
        "catch-up-web --load-date 2000-01-01 --through 2023-02-28 --run-at 2023-03-01"
    )
    tallyhouse(
        "catch-up-web --load-date 2023-03-01 --through 2030-01-01 --run-at 2030-01-02T04:00"
    )
    stored_df = warehouse.table(ALIGNED_ARRAYS).read().drop("updated_at")
    assert_matches_sql(stored_df, awkward_source, duckdb_sql.ALIGNED_HOST_ARRAYS)


def test_registered_run_writes_a_report(spark, tallyhouse, warehouse, awkward_source):
    tallyhouse("run --name host_quiet_spells")
    report_df = spark.read.parquet(warehouse.path("reports", "host_quiet_spells"))
    assert_matches_sql(report_df, awkward_source, duckdb_sql.INACTIVITY_GAPS)


def test_list_options_accept_multiple_values(tallyhouse, capsys):
    tallyhouse("backfill-sessions")
    tallyhouse("compact --table sessions_by_ip_host")
    tallyhouse(
        "report-sessions --host-pattern %.example --hosts tavo.example quillfen.example"
    )
    stdout = capsys.readouterr().out
    assert "|tavo.example " in stdout and "|quillfen.example|" in stdout


def test_actor_history_is_refreshed_and_audited_from_the_warehouse(tallyhouse, capsys):
    def count_stale_actors_after(command_line):
        tallyhouse(command_line)
        tallyhouse("audit-actor-history")
        return int(capsys.readouterr().out.split()[0])

    stale_before_refresh = count_stale_actors_after("load-actors --target-year 2021")
    stale_after_refresh = count_stale_actors_after(
        "refresh-actor-history --run-date 2024-01-01"
    )
    assert stale_after_refresh < stale_before_refresh
    assert stale_after_refresh < count_stale_actors_after(
        "load-actors --target-year 2022"
    )


def test_separate_process_can_report_on_ingested_tables(
    spark, tallyhouse, awkward_source, tmp_path
):
    tables = MatchTables.from_source(spark, awkward_source)
    roles = ["details", "matches", "awards", "medals"]
    for role in roles:
        write_csv(getattr(tables, role), str(tmp_path / role))
    database_args = f"--database handed_over --storage {tmp_path}"
    tallyhouse(
        f"ingest-matches {database_args} "
        + " ".join(f"--{r} {tmp_path / r}" for r in roles)
    )
    report_args = f"-m tallyhouse report-matches {database_args} --warehouse {tmp_path / 'reports'}"
    subprocess.run(
        [sys.executable, *report_args.split()],
        cwd=Path(cli.__file__).parents[1],
        check=True,
    )
    counts_df = spark.read.parquet(str(tmp_path / "reports" / "map_counts"))
    assert counts_df.groupBy().sum().first()[0] == tables.matches.count()


def test_missing_required_argument_exits(tallyhouse):
    with pytest.raises(SystemExit):
        tallyhouse("load-actors")


def test_every_registered_run_has_a_docstring():
    runs = get_registered_runs()
    assert "actors_dimension_build" in runs and all(
        run.__doc__ for run in runs.values()
    )
