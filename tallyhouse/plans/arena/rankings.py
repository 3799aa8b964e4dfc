"""Rankings of players, playlists, maps and medals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.ranking import ranking_order, top_per_group
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.arena.star import with_map_name, with_medal_name
from tallyhouse.plans.arena.tables import PLAYER_MATCH_KEY, MatchTables
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.warehouse import Warehouse

KILLING_SPREE = "KillingSpree"


def compute_kill_averages(details: DataFrame) -> DataFrame:
    """Compute kills, games and average kills per player. Games with null kills still count."""
    total_kills = F.sum("player_total_kills")
    games_played = F.count("*")
    return details.groupBy("player_gamertag").agg(
        total_kills.alias("total_kills"),
        games_played.alias("games_played"),
        (total_kills / games_played).alias("avg_kills_per_game"),
    )


def times_played(matches: DataFrame, group_col: str) -> DataFrame:
    """Count the matches for each value of `group_col`."""
    return matches.groupBy(group_col).agg(F.count("match_id").alias("times_played"))


def filter_awards_by_medal_name(
    awards: DataFrame, medals: DataFrame, medal_name: str
) -> DataFrame:
    """Return the awards for all medals whose name exactly matches `medal_name`."""
    medal_ids = medals.where(F.col("name") == medal_name).select("medal_id")
    return lookup_join(awards, medal_ids, ["medal_id"], "semi")


def count_medals_by_map(tables: MatchTables, medal_name: str) -> DataFrame:
    """Count `medal_name` medals per map, once per performance row of the same player and match.

    Both fact tables are pre-aggregated by player and match, so duplicates multiply the counts
    without causing join fan-out.
    """
    medals_won = filter_awards_by_medal_name(tables.awards, tables.medals, medal_name)
    medals_won = medals_won.groupBy(*PLAYER_MATCH_KEY).agg(
        F.sum("count").alias("medals")
    )
    performance_counts = tables.details.groupBy(*PLAYER_MATCH_KEY).agg(
        F.count("*").alias("performances")
    )
    return (
        medals_won.join(performance_counts, PLAYER_MATCH_KEY)
        .groupBy("match_id")
        .agg(F.sum(F.col("medals") * F.col("performances")).alias("medals"))
        .join(tables.matches, "match_id")
        .groupBy("mapid")
        .agg(F.sum("medals").alias("num_spree_medals"))
    )


def rank_players_by_playlist(
    details: DataFrame, matches: DataFrame, top_n: int = 10, min_games: int = 3
) -> DataFrame:
    """Return each playlist's top players by average kills; break ties by most games, then gamertag."""
    performances = filter_not_null(details, "player_gamertag")
    performances = performances.select(*PLAYER_MATCH_KEY, "player_total_kills")
    total_kills = sum_or_zero("player_total_kills")
    games_played = F.count("*")
    player_stats = (
        salted_join(
            performances, matches.select("match_id", "playlist_id"), ["match_id"]
        )
        .groupBy("playlist_id", "player_gamertag")
        .agg(
            total_kills.alias("total_kills"),
            games_played.alias("games_played"),
            (total_kills / games_played).alias("avg_kills_per_game"),
        )
        .where(F.col("games_played") >= min_games)
    )
    sort_order = [
        F.desc("avg_kills_per_game"),
        F.desc("games_played"),
        "player_gamertag",
    ]
    top_players = top_per_group(
        player_stats, ["playlist_id"], sort_order, top_n, "player_rank"
    )
    return top_players.select("playlist_id", "player_rank", *player_stats.columns[1:])


def rank_medals_by_map(tables: MatchTables, top_n: int = 3) -> DataFrame:
    """Return each map's most awarded medals, with their average over all matches on that map."""
    matches = filter_not_null(tables.matches, "mapid").select("match_id", "mapid")
    awards = filter_not_null(tables.awards, "medal_id").select(
        "match_id", "medal_id", "count"
    )
    medal_totals = (
        salted_join(awards, matches, ["match_id"])
        .groupBy("mapid", "medal_id")
        .agg(sum_or_zero("count").alias("total_medals"))
    )
    sort_order = [F.desc("total_medals"), "medal_id"]
    top_medals = top_per_group(medal_totals, ["mapid"], sort_order, top_n, "medal_rank")
    enriched_df = with_map_name(with_medal_name(top_medals, tables.medals), tables.maps)
    return enriched_df.join(times_played(matches, "mapid"), "mapid").select(
        "mapid",
        "medal_rank",
        "map_name",
        "medal_id",
        "medal_name",
        "total_medals",
        (F.col("total_medals") / F.col("times_played")).alias("medals_per_match"),
    )


def publish_ranking(
    warehouse: Warehouse, name: str, report: DataFrame, single_file: bool = False
) -> DataFrame:
    """Overwrite and return a report, ranked by its last column with the first as tiebreaker."""
    sort_order = ranking_order(report.columns[-1], report.columns[0])
    return warehouse.write_sorted_report(name, report, sort_order, single_file)


def player_kill_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all players by average kills per game, counting each performance once."""
    report = compute_kill_averages(read_source(spark, sf_dir, "match_details"))
    return publish_ranking(Warehouse.fresh(spark), "avg_kills_per_player", report)


def playlist_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all playlists by how often they were played."""
    report = times_played(read_source(spark, sf_dir, "arena_matches"), "playlist_id")
    return publish_ranking(Warehouse.fresh(spark), "playlist_counts", report)


def map_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all maps by how often they were played."""
    report = times_played(read_source(spark, sf_dir, "arena_matches"), "mapid")
    return publish_ranking(Warehouse.fresh(spark), "map_counts", report)


def map_killing_spree_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank maps by the number of killing spree medals awarded."""
    report = count_medals_by_map(MatchTables.from_source(spark, sf_dir), KILLING_SPREE)
    return publish_ranking(Warehouse.fresh(spark), "map_killing_spree_counts", report)


def playlist_top_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top ten players by average kills in each playlist."""
    details = read_source(spark, sf_dir, "match_details")
    return rank_players_by_playlist(
        details, read_source(spark, sf_dir, "arena_matches")
    )


def map_top_medals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the three most awarded medals on each map."""
    return rank_medals_by_map(MatchTables.from_source(spark, sf_dir))
