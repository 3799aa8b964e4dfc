"""Scheduler entry points that connect each job to the source folder and the warehouse."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from types import FunctionType
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import plans, streaming
from tallyhouse.plans.actors import dimension, history, snapshots
from tallyhouse.plans.arena import corrections, match_reports, rankings, star
from tallyhouse.plans.arena.tables import DEFAULT_BUCKETS, MatchTables, ingest_csv
from tallyhouse.plans.games import lines, players
from tallyhouse.plans.sessions import reports, visits
from tallyhouse.plans.web import catch_up, cumulated, hits, monthly, sketches
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.raw import read_deliveries, read_source
from tallyhouse.sources.tables import RETENTION, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import actors as actor_streams
from tallyhouse.streaming import arena as arena_streams
from tallyhouse.streaming import games as game_streams
from tallyhouse.streaming import messages as message_streams
from tallyhouse.streaming import sessions as session_streams
from tallyhouse.streaming import web as web_streams
from tallyhouse.streaming.runner import utc_now

Member = TypeVar("Member")

COMMANDS: list[Callable[..., None]] = []


@dataclass(frozen=True)
class Context:
    """Execution context. Each command requires the source folder, the warehouse or both."""

    spark: SparkSession
    source_folder: str | None
    warehouse_folder: str | None

    @property
    def source(self) -> str:
        """The folder containing the raw tables."""
        return _require_option(self.source_folder, "--source")

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse containing the stored tables."""
        return Warehouse(
            self.spark, _require_option(self.warehouse_folder, "--warehouse")
        )

    def read(self, table: str) -> DataFrame:
        """Read a raw table from the source folder."""
        return read_source(self.spark, self.source, table)

    def hits_loaded(
        self, first_load_date: date, last_load_date: date | None
    ) -> DataFrame:
        """Read the raw web hits for a single load date or an inclusive range of load dates."""
        in_date_range = F.col("load_date").between(
            first_load_date, last_load_date or first_load_date
        )
        return self.read("web_events").where(in_date_range)


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand."""
    COMMANDS.append(function)
    return function


def get_registered_runs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job functions with the signature `(spark, sf_dir)`, keyed by name."""
    return {
        function.__name__: function
        for function in _find_job_members(FunctionType)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


@command
def list_runs(context: Context) -> None:
    """List the registered runs."""
    for name, function in sorted(get_registered_runs().items()):
        print(f"{name}: {inspect.getdoc(function)}")


@command
def run(context: Context, name: str) -> None:
    """Execute a registered run on the source folder and write its result as a report."""
    run_fn = _get_choice(get_registered_runs(), name)
    context.warehouse.write_report(
        f"reports/{name}", run_fn(context.spark, context.source)
    )


@command
def build_actors(context: Context, current_year: int) -> None:
    """Rebuild the actor dimension from all credits."""
    dimension.build_actors(context.read("actor_films"), context.warehouse, current_year)


@command
def load_actors(context: Context, target_year: int) -> None:
    """Upsert one year's snapshot into the actor dimension."""
    dimension.load_actors(context.read("actor_films"), context.warehouse, target_year)


@command
def store_actor_years(context: Context, first_year: int, last_year: int) -> None:
    """Write an actor dimension snapshot for each year in a range, overwriting only those years."""
    credits = context.read("actor_films")
    dimension.store_yearly_snapshots(credits, context.warehouse, first_year, last_year)


@command
def export_actor_films(context: Context, folder: str) -> None:
    """Export the stored actors' films as JSON Lines and print the output subfolder."""
    print(
        dimension.export_films(context.warehouse.table(dimension.ACTORS).read(), folder)
    )


@command
def update_actor_history(context: Context, year: int, run_date: date) -> None:
    """Apply one year's snapshot to the actor history, initializing the history if it is empty."""
    actors = snapshots.build_actor_snapshot(context.read("actor_films"), year)
    history.apply_actor_snapshot(actors, context.warehouse, run_date)


@command
def refresh_actor_history(context: Context, run_date: date) -> None:
    """Apply the stored actors table to the actor history, without reading raw credits."""
    history.refresh_history(context.warehouse, run_date)


@command
def audit_actor_history(context: Context) -> None:
    """Write a report comparing stored actors with their SCD versions and count the mismatches."""
    warehouse = context.warehouse
    audit = warehouse.write_report(
        "reports/actor_history", history.audit_stored_history(warehouse)
    )
    in_sync = "current_quality <=> scd_quality AND current_is_active <=> scd_is_active"
    mismatches = audit.where(f"is_current IS NOT FALSE AND NOT ({in_sync})")
    print(f"{mismatches.count()} actors differ from their current version or have none")


@command
def restate_actor_history(context: Context, first_year: int, last_year: int) -> None:
    """Restate the actor history from corrected credits and count versions by change type."""
    credits = context.read("actor_films")
    versions = history.restate_history(
        credits, context.warehouse, first_year, last_year
    )
    versions.groupBy("change_type").count().show()


@command
def backfill_actor_history(context: Context, first_year: int, last_year: int) -> None:
    """Rebuild the actor history over a range of years."""
    credits = context.read("actor_films")
    history.backfill_actor_history(credits, context.warehouse, first_year, last_year)


@command
def dedupe_games(context: Context, game_date: date | None = None) -> None:
    """Deduplicate player stat lines for one game date or for the full history."""
    details = context.read("game_details")
    if game_date is None:
        lines.dedupe_game_history(details, context.warehouse)
    else:
        lines.dedupe_game_day(
            details, context.read("games"), context.warehouse, game_date
        )


@command
def build_players(context: Context, current_season: int) -> None:
    """Rebuild the player dimension and the player team history."""
    details = context.read("game_details")
    games = context.read("games")
    players.rebuild_players_table(details, games, context.warehouse, current_season)
    players.rebuild_team_history_table(details, games, context.warehouse)


@command
def load_hits(context: Context, load_date: date, through: date | None = None) -> None:
    """Load raw hits for the given load dates into the typed, deduplicated hits table."""
    hits.load_hits(context.hits_loaded(load_date, through), context.warehouse)


@command
def load_date_lists(
    context: Context, load_date: date, through: date | None = None
) -> None:
    """Merge raw hits for the given load dates into the user and host date lists."""
    batch = context.hits_loaded(load_date, through)
    run_at = utc_now()
    for table in (cumulated.USER_DEVICES, cumulated.HOSTS):
        table.load(batch, context.warehouse, run_at)


@command
def add_integer_dates(context: Context) -> None:
    """Add integer date keys to the user devices table."""
    cumulated.USER_DEVICES.add_integer_dates(context.warehouse)


@command
def compact_date_lists(context: Context) -> None:
    """Compact both date-list tables and list their unused folders."""
    cumulated.compact_date_lists(context.warehouse, RETENTION).show(truncate=False)
    for table in (cumulated.USER_DEVICES, cumulated.HOSTS):
        print(*context.warehouse.table(table.spec).unused_folders(), sep="\n")


@command
def append_host_days(context: Context, start: date, end: date) -> None:
    """Append the days from start (inclusive) to end (exclusive) to the monthly host arrays."""
    monthly.append_days(
        context.read("web_events"), context.warehouse, start, end, utc_now()
    )


@command
def sketch_host_visitors(context: Context, start: date, end: date) -> None:
    """Write daily visitor sketches from start (inclusive) to end (exclusive)."""
    sketches.store_visitor_sketches(
        context.read("web_events"), context.warehouse, start, end
    )


@command
def catch_up_web(
    context: Context, run_at: datetime, load_date: date, through: date | None = None
) -> None:
    """Update the three cumulative web tables; reuse --run-at to resume an interrupted run."""
    batch = context.hits_loaded(load_date, through)
    hits_to_date = context.read("web_events").where(
        F.col("load_date") <= (through or load_date)
    )
    catch_up.merge_late_delivery(batch, hits_to_date, context.warehouse, run_at).show(
        truncate=False
    )


@command
def backfill_sessions(context: Context) -> None:
    """Rebuild the sessions table from the message archive."""
    visits.backfill_sessions(context.read("web_stream"), context.warehouse)


@command
def report_sessions(context: Context, host_pattern: str, hosts: list[str]) -> None:
    """Show the average session size for hosts matching a pattern and compare the given hosts."""
    sessions = context.warehouse.table(visits.SESSIONS).read()
    reports.compute_avg_session_size(sessions, host_pattern).show()
    reports.compare_hosts(sessions, hosts).show(len(hosts), truncate=False)


@command
def ingest_matches(
    context: Context,
    database: str,
    details: str,
    matches: str,
    awards: str,
    medals: str,
    maps: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    storage: str | None = None,
) -> None:
    """Load match CSV files into a database in a storage folder, bucketing fact tables by match."""
    target = Database.at(context.spark, storage, database)
    ingest_csv(target, details, matches, awards, medals, maps, buckets=buckets)


@command
def correct_match_details(
    context: Context, database: str, storage: str | None = None
) -> None:
    """Load incoming CSV lines, quarantine invalid records and merge the valid ones."""
    raw_lines = context.read("match_detail_csv")
    corrections.load_lines(raw_lines, context.warehouse)
    corrections.merge_lines(raw_lines, Database.at(context.spark, storage, database))


@command
def report_matches(
    context: Context,
    database: str,
    storage: str | None = None,
    medal: str = rankings.KILLING_SPREE,
    single_file: bool = True,
) -> None:
    """Write the four match reports from a match database."""
    source = Database.at(context.spark, storage, database)
    match_reports.write_match_reports(source, context.warehouse, medal, single_file)


@command
def compare_match_layouts(
    context: Context, database: str, storage: str | None = None, partitions: int = 16
) -> None:
    """Write the denormalized match fact table plus one copy per sort key and compare copy sizes."""
    tables = MatchTables.from_database(Database.at(context.spark, storage, database))
    fact = star.store_match_fact(tables, context.warehouse)
    sort_keys = star.SORT_KEY_CANDIDATES
    star.compare_sort_layouts(
        fact, sort_keys, context.warehouse, partitions, tables.medals
    ).show()


@command
def stream_sessions(
    context: Context, landing: str, live: bool = False, finish: bool = False
) -> None:
    """Sessionize message files from a landing folder into the sessions table."""
    sink = context.warehouse.path(visits.SESSIONS.name)
    checkpoint = context.warehouse.checkpoint(visits.SESSIONS)
    session_streams.stream_sessions_to_table(
        context.spark, landing, sink, checkpoint, live, finish
    )


@command
def show_dropped_messages(context: Context) -> None:
    """Count the undecodable and late messages that the session stream has dropped so far."""
    checkpoint = context.warehouse.checkpoint(visits.SESSIONS)
    dropped_counts = session_streams.read_dropped_message_counts(
        context.spark, checkpoint
    )
    dropped_counts.groupBy().sum("undecodable", "late").show()


@command
def stream_broker_sessions(context: Context, checkpoint: str) -> None:
    """Sessionize a Kafka topic into a database, both configured through environment variables."""
    session_streams.run_broker_to_database(context.spark, checkpoint)


@command
def stream_actors(
    context: Context,
    landing: str,
    year: int,
    first_year: int = actor_streams.FIRST_DELIVERY_YEAR,
) -> None:
    """Ingest new credit files and apply pending snapshots up to the given year."""
    credits = read_deliveries(context.spark, landing, "actor_films")
    actor_streams.ingest_yearly_delivery(credits, context.warehouse, year, first_year)


@command
def stream_medal_counts(context: Context, landing: str, live: bool = False) -> None:
    """Stream awards from a landing folder and count them by map and medal."""
    awards = read_deliveries(context.spark, landing, "medals_matches_players")
    matches = context.read("arena_matches")
    medals = context.read("medals")
    arena_streams.maintain_medal_counts(
        awards, matches, medals, context.warehouse, live
    )


@command
def stream(context: Context, job: str, landing: str, live: bool = False) -> None:
    """Run the named streaming job on files from a landing folder."""
    jobs = {
        "decode-messages": ("web_stream", message_streams.decode_to_tables),
        "distinct-events": ("web_stream", message_streams.store_distinct_events),
        "window-hits": ("web_stream", message_streams.count_window_hits),
        "host-session-totals": ("web_stream", session_streams.maintain_host_totals),
        "user-devices": ("web_events", web_streams.maintain_user_devices),
        "host-months": ("web_events", web_streams.maintain_host_months),
        "game-lines": ("game_details", game_streams.maintain_game_lines),
    }
    table, job_fn = _get_choice(jobs, job)
    job_fn(read_deliveries(context.spark, landing, table), context.warehouse, live)


@command
def compact(context: Context, table: str) -> None:
    """Compact a table's small files and list its unused folders. Requires no concurrent writers."""
    specs = {spec.name: spec for spec in _find_job_members(TableSpec)}
    target_table = context.warehouse.table(_get_choice(specs, table))
    target_table.compact()
    print(*target_table.unused_folders(), sep="\n")


def _find_job_members(member_type: type[Member]) -> Iterator[Member]:
    """Yield all module-level instances of `member_type` in the job modules."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name)).values()
            yield from [member for member in members if isinstance(member, member_type)]


def _get_choice(choices: Mapping[str, Member], name: str) -> Member:
    if name not in choices:
        raise SystemExit(f"{name} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def _require_option(value: str | None, option: str) -> str:
    if value is None:
        raise SystemExit(f"this command needs {option}")
    return value
