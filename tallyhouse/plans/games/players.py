"""Player dimensions derived from deduplicated game lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.operators.scd import Scd2
from tallyhouse.plans.games.lines import LINE_KEY, build_game_calendar
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

TEAM_SCD2 = Scd2(key="player_id", tracked=["team_id"])

PLAYERS = TableSpec(
    "players",
    "player_id bigint, player_name string, seasons array<struct<season:int,games_listed:bigint,"
    "games_played:bigint,pts:bigint,reb:bigint,ast:bigint>>, is_active boolean",
    Constraints.primary_key("player_id"),
)
PLAYER_TEAMS = TableSpec(
    "player_team_scd",
    "player_id bigint, team_id bigint, start_date date, end_date date, is_current boolean, "
    "game_days bigint",
    TEAM_SCD2.constraints(),
)


def build_player_dimension(
    details: DataFrame, games: DataFrame, current_season: int
) -> DataFrame:
    """Build one row per player with the latest loaded name and season totals, newest first."""
    versioned_name = F.when(
        F.col("player_name").isNotNull(), F.struct("load_seq", "player_name")
    )
    seasons = (
        _join_lines_to_calendar(details, games, "season")
        .groupBy("player_id", "season")
        .agg(
            F.max(versioned_name).alias("last_named"),
            F.count("*").alias("games_listed"),
            F.count("minutes_played").alias("games_played"),
            *(sum_or_zero(name).alias(name) for name in ["pts", "reb", "ast"]),
        )
    )
    totals = F.struct("season", "games_listed", "games_played", "pts", "reb", "ast")
    return seasons.groupBy("player_id").agg(
        F.max("last_named")["player_name"].alias("player_name"),
        F.sort_array(F.collect_list(totals), asc=False).alias("seasons"),
        F.bool_or(F.col("season") == current_season).alias("is_active"),
    )


def compute_team_history(details: DataFrame, games: DataFrame) -> DataFrame:
    """Build one SCD2 version per player and run of consecutive game dates with the same team.

    If a date has several teams, the last loaded line is used. Gaps between games close no version.
    """
    daily_teams = (
        filter_not_null(_join_lines_to_calendar(details, games, "game_date"), "team_id")
        .groupBy("player_id", "game_date")
        .agg(F.max_by("team_id", "load_seq").alias("team_id"))
    )
    versions = TEAM_SCD2.from_states(
        daily_teams, F.col("game_date"), count_as="game_days"
    )
    return versions.drop("game_date")


def rebuild_players_table(
    details: DataFrame, games: DataFrame, warehouse: Warehouse, current_season: int
) -> Table:
    """Rebuild the stored player dimension."""
    table = warehouse.table(PLAYERS)
    table.overwrite(build_player_dimension(details, games, current_season))
    return table


def rebuild_team_history_table(
    details: DataFrame, games: DataFrame, warehouse: Warehouse
) -> Table:
    """Rebuild the stored team history, enforcing one current version per player and no overlaps."""
    table = warehouse.table(PLAYER_TEAMS)
    table.overwrite(compute_team_history(details, games))
    return table


def player_seasons_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the player dimension with nested season totals, using 2022 as the current season."""
    details = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    return rebuild_players_table(
        details, games, Warehouse.fresh(spark), current_season=2022
    ).read()


def player_team_scd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the day-level history of each player's team."""
    details = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    return rebuild_team_history_table(details, games, Warehouse.fresh(spark)).read()


def _join_lines_to_calendar(
    details: DataFrame, games: DataFrame, calendar_column: str
) -> DataFrame:
    """Join `calendar_column` onto lines and deduplicate, dropping null keys and calendar values."""
    calendar = filter_not_null(build_game_calendar(games), calendar_column)
    calendar = calendar.select("game_id", calendar_column)
    joined = lookup_join(
        filter_not_null(details, *LINE_KEY), calendar, ["game_id"], "inner"
    )
    return first_per_key(joined, LINE_KEY, "load_seq")
