"""Nested medal profiles and monthly array metrics per arena player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import (
    collect_ordered,
    collect_by_position,
    fill_nulls_with_zero,
)
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.times import days_in_month, month_start
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.arena.star import with_medal_name
from tallyhouse.plans.arena.tables import PLAYER_MATCH_KEY
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

PLAYER_MONTHS = TableSpec(
    "player_monthly_reduced",
    "month_start date, player_gamertag string, games_array array<bigint>, "
    "kills_array array<bigint>",
    partition_by="month_start",
)


def build_medal_profiles(
    details: DataFrame, awards: DataFrame, medals: DataFrame
) -> DataFrame:
    """Return one row per player with games, kills and an array of medal totals, highest first.

    Both fact tables are aggregated by player before the join to avoid fan-out.
    """
    player_totals = (
        filter_not_null(details, "player_gamertag")
        .groupBy("player_gamertag")
        .agg(
            F.count("*").alias("games_played"),
            F.sum("player_total_kills").alias("total_kills"),
        )
    )
    medal_totals = (
        filter_not_null(awards, "player_gamertag")
        .groupBy("player_gamertag", "medal_id")
        .agg(sum_or_zero("count").alias("total"))
    )
    medal_struct = F.struct("medal_id", F.col("medal_name").alias("name"), "total")
    sorted_medals = collect_ordered(medal_struct, -F.col("total"), F.col("medal_id"))
    player_medals = (
        with_medal_name(medal_totals, medals)
        .groupBy("player_gamertag")
        .agg(
            F.sum(F.when(F.col("medal_id").isNotNull(), F.col("total"))).alias(
                "total_medals"
            ),
            F.filter(sorted_medals, lambda medal: medal["medal_id"].isNotNull()).alias(
                "medal_list"
            ),
        )
    )
    return (
        player_totals.join(player_medals, "player_gamertag", "full")
        .fillna(0, ["games_played", "total_kills", "total_medals"])
        .withColumn("medal_list", F.coalesce("medal_list", F.array()))
    )


def build_monthly_arrays(details: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per player and month, with arrays of games and kills by calendar day."""
    performances = filter_not_null(details, "player_gamertag")
    performances = performances.select(*PLAYER_MATCH_KEY, "player_total_kills")
    match_dates = filter_not_null(matches, "completion_date")
    match_dates = match_dates.select(
        "match_id", F.col("completion_date").cast("date").alias("day")
    )
    daily_totals = (
        salted_join(performances, match_dates, ["match_id"])
        .groupBy("player_gamertag", "day")
        .agg(F.count("*").alias("games"), F.sum("player_total_kills").alias("kills"))
        .withColumn("month_start", month_start("day"))
    )
    day_of_month = F.dayofmonth("day")
    num_days = days_in_month("month_start")
    return daily_totals.groupBy("month_start", "player_gamertag").agg(
        fill_nulls_with_zero(
            collect_by_position(day_of_month, F.col("games"), num_days)
        ).alias("games_array"),
        fill_nulls_with_zero(
            collect_by_position(day_of_month, F.col("kills"), num_days)
        ).alias("kills_array"),
    )


def store_monthly_arrays(
    details: DataFrame, matches: DataFrame, warehouse: Warehouse
) -> Table:
    """Overwrite the monthly partitions covered by `matches`."""
    table = warehouse.table(PLAYER_MONTHS)
    table.overwrite_partitions(build_monthly_arrays(details, matches))
    return table


def player_medal_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one nested profile of kills and medals per player."""
    table_names = ["match_details", "medals_matches_players", "medals"]
    return build_medal_profiles(
        *(read_source(spark, sf_dir, name) for name in table_names)
    )


def player_monthly_reduced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate performances into daily arrays per player and month; return the stored table."""
    details = read_source(spark, sf_dir, "match_details")
    matches = read_source(spark, sf_dir, "arena_matches")
    return store_monthly_arrays(details, matches, Warehouse.fresh(spark)).read()
