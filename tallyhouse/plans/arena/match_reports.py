"""Build the four match reports in one job, joining the fact tables at match grain.

With `match_id` as the join key, each performance pairs with every award in its match, regardless
of player. Kills are therefore weighted by the match's award count, and medals by its performance
count. The fan-out is never materialized: rows are counted per match and the counts are applied as
weights. For metrics that count each performance once, see `rankings`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.bucketed import CoBucketedTables, Join
from tallyhouse.operators.ranking import ranking_order
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.arena.rankings import (
    KILLING_SPREE,
    filter_awards_by_medal_name,
    publish_ranking,
    times_played,
)
from tallyhouse.plans.arena.tables import MatchTables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source columns required by each report, grouped by table.
REPORT_REQUIRED_COLUMNS = {
    "avg_kills_per_player": {"details": ["player_gamertag", "player_total_kills"]},
    "playlist_counts": {"matches": ["playlist_id"]},
    "map_counts": {"matches": ["mapid"]},
    "map_killing_spree_counts": {
        "matches": ["mapid"],
        "awards": ["medal_id", "count"],
        "medals": ["medal_id", "name"],
    },
}


def write_match_reports(
    database: Database,
    warehouse: Warehouse,
    medal_name: str = KILLING_SPREE,
    single_file: bool = True,
) -> dict[str, DataFrame]:
    """Overwrite one sorted Parquet directory per report and return the stored reports by name.

    Reports with missing source columns are skipped. Disable `single_file` if there are too many
    players for one file.
    """
    tables = MatchTables.from_database(database)
    facts = CoBucketedTables("match_id", tables.details, tables.awards, tables.matches)
    builders = {
        "avg_kills_per_player": lambda: _aggregate_weighted_kills(facts),
        "playlist_counts": lambda: times_played(tables.matches, "playlist_id"),
        "map_counts": lambda: times_played(tables.matches, "mapid"),
        "map_killing_spree_counts": lambda: _aggregate_weighted_medals(
            facts, tables.medals, medal_name
        ),
    }
    for name, required_columns in REPORT_REQUIRED_COLUMNS.items():
        if missing := _find_missing_columns(tables, required_columns):
            log.warning("skipping %s: no column %s", name, ", ".join(missing))
            del builders[name]

    def publish_report(name: str) -> DataFrame:
        return publish_ranking(warehouse, name, builders[name](), single_file)

    return dict(
        zip(
            builders,
            run_concurrently(warehouse.spark, publish_report, builders),
            strict=True,
        )
    )


def write_and_summarize_match_reports(
    spark: SparkSession, storage_path: str, database_name: str, output_path: str
) -> DataFrame:
    """Write the reports for an existing database in `storage_path` and summarize each one.

    Returns one row per report with its group count, the sum of its measure and its top group.
    """
    reports = write_match_reports(
        Database.at(spark, storage_path, database_name), Warehouse(spark, output_path)
    )

    def summarize_report(name: str, report: DataFrame) -> DataFrame:
        group_col = report.columns[0]
        measure_col = report.columns[-1]
        measures = report.selectExpr(
            f"{group_col} AS leader", f"double({measure_col}) AS leader_measure"
        )
        top_group = measures.orderBy(ranking_order("leader_measure", "leader")).limit(1)
        totals = measures.agg(
            F.count("*").alias("group_count"),
            F.sum("leader_measure").alias("measure_sum"),
        )
        totals = totals.withColumn("first", top_group.select(F.struct("*")).scalar())
        return totals.select(
            F.lit(name).alias("report"), "group_count", "measure_sum", "first.*"
        )

    return union_all(summarize_report(name, report) for name, report in reports.items())


def match_reports_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the match database, write the four reports and return their union."""
    database = MatchTables.from_source(spark, sf_dir).store(Database.fresh(spark))
    reports = write_match_reports(database, Warehouse.fresh(spark))

    def align_schema(name: str, report: DataFrame) -> DataFrame:
        group_col, total_col, *extra_cols = report.columns
        null_cols = [
            "CAST(NULL AS bigint) games_played",
            "CAST(NULL AS double) avg_kills_per_game",
        ]
        return report.selectExpr(
            f"'{name}' AS report",
            f"{group_col} AS group_key",
            f"{total_col} AS total",
            *(extra_cols or null_cols),
        )

    return union_all(align_schema(name, report) for name, report in reports.items())


def _find_missing_columns(
    tables: MatchTables, required_columns: dict[str, list[str]]
) -> list[str]:
    return [
        f"{table_key}.{column}"
        for table_key, columns in required_columns.items()
        for column in columns
        if column not in getattr(tables, table_key).columns
    ]


def _aggregate_weighted_kills(facts: CoBucketedTables) -> DataFrame:
    def join_weights(
        join: Join, details: DataFrame, awards: DataFrame, matches: DataFrame
    ) -> DataFrame:
        weights = join(
            _count_rows_per_match(awards), matches.select("match_id"), ["match_id"]
        )
        performances = details.select(
            "match_id", "player_gamertag", "player_total_kills"
        )
        return join(performances, weights, ["match_id"])

    weighted_kills = F.sum(F.col("player_total_kills") * F.col("weight"))
    total_weight = F.sum("weight")
    return (
        facts.run(join_weights)
        .groupBy("player_gamertag")
        .agg(
            weighted_kills.alias("total_kills"),
            total_weight.alias("games_played"),
            (weighted_kills / total_weight).alias("avg_kills_per_game"),
        )
    )


def _aggregate_weighted_medals(
    facts: CoBucketedTables, medals: DataFrame, medal_name: str
) -> DataFrame:
    def join_weights(
        join: Join, details: DataFrame, awards: DataFrame, matches: DataFrame
    ) -> DataFrame:
        medals_won = filter_awards_by_medal_name(awards, medals, medal_name)
        medals_won = medals_won.groupBy("match_id").agg(F.sum("count").alias("medals"))
        with_weights = join(medals_won, _count_rows_per_match(details), ["match_id"])
        return join(with_weights, matches.select("match_id", "mapid"), ["match_id"])

    weighted_medals = F.sum(F.col("medals") * F.col("weight"))
    return (
        facts.run(join_weights)
        .groupBy("mapid")
        .agg(weighted_medals.alias("num_spree_medals"))
    )


def _count_rows_per_match(df: DataFrame) -> DataFrame:
    return df.groupBy("match_id").agg(F.count("*").alias("weight"))
