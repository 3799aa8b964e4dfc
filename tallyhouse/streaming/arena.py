"""Streaming aggregation of medal counts per map."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.plans.arena.star import with_medal_name
from tallyhouse.plans.arena.tables import choose_bucket_count
from tallyhouse.sources.catalog import Bucketing, Database
from tallyhouse.sources.raw import read_deliveries, read_source
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import replay_deliveries, run_stream

MAP_MEDAL_COUNTS = TableSpec(
    "map_medal_counts",
    "mapid string, medal_name string, award_rows bigint, total_medals bigint",
)


def maintain_medal_counts(
    awards: DataFrame,
    matches: DataFrame,
    medals: DataFrame,
    warehouse: Warehouse,
    live: bool = False,
) -> Table:
    """Add each micro-batch of awards to the stored counts per map and medal name.

    Awards for unknown matches are dropped. Awards are pre-aggregated before the join, so a match
    contributes at most one row per medal type. The match-to-map lookup is bucketed, so only the
    micro-batch is shuffled, and small batches benefit from bucket pruning.
    """
    table = warehouse.table(MAP_MEDAL_COUNTS)
    match_maps = load_match_map_lookup(matches, warehouse)

    def update_counts(batch_df: DataFrame, batch: Batch) -> None:
        match_counts = batch_df.groupBy("match_id", "medal_id").agg(
            F.count("*").alias("award_rows"), sum_or_zero("count").alias("total_medals")
        )
        target_df = table.read()
        joined_df = match_counts.join(
            prefilter_by_keys(match_maps, batch_df, "match_id"), "match_id"
        )
        new_counts = with_medal_name(joined_df, medals).select(target_df.columns)
        sums = [F.sum(name).alias(name) for name in ["award_rows", "total_medals"]]
        table.overwrite(
            target_df.unionByName(new_counts).groupBy("mapid", "medal_name").agg(*sums),
            batch,
        )

    run_stream(awards, update_counts, warehouse.checkpoint(MAP_MEDAL_COUNTS), live)
    return table


def load_match_map_lookup(matches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the bucketed match-to-map lookup, rebuilding it only if `matches` has changed."""

    def compute_fingerprint(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("match_id", "mapid"))).first()

    database_name = f"lookups_{uuid.uuid5(uuid.NAMESPACE_URL, warehouse.root).hex}"
    database = Database(warehouse.spark, database_name).create(
        warehouse.path("lookups")
    )
    source_df = matches.select("match_id", "mapid")
    target_df = database.read_optional("match_maps")
    if target_df is None or compute_fingerprint(target_df) != compute_fingerprint(
        source_df
    ):
        database.overwrite(
            "match_maps",
            source_df,
            Bucketing("match_id", choose_bucket_count(source_df)),
        )
    return database.read("match_maps")


def stream_map_medal_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all awards in two deliveries and return the stored counts."""
    awards = read_source(spark, sf_dir, "medals_matches_players")
    warehouse = Warehouse.fresh(spark)
    matches = read_source(spark, sf_dir, "arena_matches")
    medals = read_source(spark, sf_dir, "medals")
    first_half = F.xxhash64(*awards.columns) < 0
    for folder in replay_deliveries(
        [awards.where(first_half), awards.where(~first_half)], warehouse
    ):
        awards_stream = read_deliveries(spark, folder, "medals_matches_players")
        table = maintain_medal_counts(awards_stream, matches, medals, warehouse)
    return table.read()
