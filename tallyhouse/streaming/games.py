"""Streaming deduplication of new and reloaded lines in the game fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import join_null_safe, lookup_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.games.lines import LINE_KEY, game_range
from tallyhouse.sources.raw import SCHEMAS, read_deliveries, read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import replay_deliveries, run_stream

GAME_LINES = TableSpec(
    "game_lines",
    f"{SCHEMAS['game_details']}, game_range int",
    partition_by="game_range",
    view=lambda df: df.drop("game_range"),
)
QUARANTINED_GAME_LINES = TableSpec("game_lines_quarantine", SCHEMAS["game_details"])


def maintain_game_lines(
    details: DataFrame, warehouse: Warehouse, live: bool = False
) -> Table:
    """Upsert game lines, keeping the lowest `load_seq` per key regardless of arrival order.

    Rows with a null `game_id` are quarantined. Each micro-batch is compared only with the
    partitions containing its games. New lines are appended, and a partition is rewritten only when
    a duplicate of one of its lines arrives with a lower `load_seq`.
    """
    table = warehouse.table(GAME_LINES)
    quarantine = warehouse.table(QUARANTINED_GAME_LINES)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine.append(batch_df.where("game_id IS NULL"), batch)
        valid_df = filter_not_null(batch_df, "game_id")
        valid_df = valid_df.withColumn("game_range", game_range(table, valid_df))
        target_df = table.stored(table.partitions_of(valid_df))
        matched_df = lookup_join(
            target_df, valid_df.select("game_id").distinct(), ["game_id"], "semi"
        )
        existing_keys = matched_df.select(
            *LINE_KEY, F.col("load_seq").alias("displaces")
        )
        lines = join_null_safe(
            first_per_key(valid_df, LINE_KEY, "load_seq"),
            existing_keys,
            LINE_KEY,
            "left",
        )
        with Scratch(warehouse.spark) as scratch:
            upserts_df = scratch.keep(
                lines.where("displaces IS NULL OR load_seq < displaces")
            )
            updates_df = filter_not_null(upserts_df, "displaces")
            affected_partitions = table.partitions_of(updates_df)
            superseded_df = updates_df.selectExpr("displaces AS load_seq")
            unchanged_df = table.stored(affected_partitions).join(
                superseded_df, "load_seq", "anti"
            )
            if affected_partitions:
                merged_df = unchanged_df.unionByName(upserts_df.drop("displaces"))
                table.replace_and_append(merged_df, affected_partitions, batch)
            else:
                table.append(upserts_df.drop("displaces"), batch)

    run_stream(details, upsert_batch, warehouse.checkpoint(GAME_LINES), live)
    return table


def stream_game_details_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all game lines in two deliveries, out of load order, and return the stored table."""
    details = read_source(spark, sf_dir, "game_details")
    warehouse = Warehouse.fresh(spark)
    first_half = F.xxhash64("load_seq") < 0
    for folder in replay_deliveries(
        [details.where(first_half), details.where(~first_half)], warehouse
    ):
        table = maintain_game_lines(
            read_deliveries(spark, folder, "game_details"), warehouse
        )
    return table.read()
