"""Deduplication of the game fact table.

A line is one player's record in one game. Reloads duplicate lines, sometimes with different stats;
the row that was loaded first, with the lowest `load_seq`, is kept.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import deduplicate_with_counts, flag_duplicates
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.sources import files
from tallyhouse.sources.raw import SCHEMAS, read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

LINE_KEY = ["game_id", "player_id"]

ROWS_PER_GAME_RANGE = 5_000_000
MIN_GAMES_PER_RANGE = 1024
MAX_GAME_RANGES = 4096

# A deleted row keeps its `load_seq` as a tombstone, so that it is not re-ingested from the source.
GAME_DETAILS = TableSpec(
    "game_details",
    f"{SCHEMAS['game_details']}, is_deleted boolean, game_range int",
    partition_by="game_range",
    view=lambda df: df.where("NOT is_deleted").drop("is_deleted", "game_range"),
)
CLEANED_LINES = TableSpec(
    "game_details_cleaned", f"{SCHEMAS['game_details']}, copies bigint"
)
REMOVED_LINES = TableSpec("game_details_removed", SCHEMAS["game_details"])


def build_game_calendar(games: DataFrame) -> DataFrame:
    """Return one row per distinct game, with its earliest `game_date` and `season`."""
    return games.groupBy("game_id").agg(
        F.min("game_date_est").alias("game_date"), F.min("season").alias("season")
    )


def game_range(table: Table, initial_rows: DataFrame) -> Column:
    """Return an expression that maps `game_id` to its partition in `table`.

    Games on the same day have adjacent ids, so the table is partitioned by id range. The range
    width is computed once from `initial_rows`, and ranges wrap around to cap the partition count.
    """

    def compute_range_width() -> int:
        percentiles = F.percentile_approx("game_id", [0.01, 0.99])
        row_count, id_bounds = initial_rows.agg(F.count("*"), percentiles).first()
        num_ranges = min(math.ceil(row_count / ROWS_PER_GAME_RANGE), MAX_GAME_RANGES)
        return min(
            max(
                (id_bounds[1] - id_bounds[0]) // num_ranges if id_bounds else 0,
                MIN_GAMES_PER_RANGE,
            ),
            2**62,
        )

    width = files.read_or_create_json(
        table.spark, files.join_path(table.path, "_range.json"), compute_range_width
    )
    return F.expr(f"int(pmod(coalesce(game_id, 0) DIV {width}, {MAX_GAME_RANGES}))")


def dedupe_game_day(
    details: DataFrame, games: DataFrame, warehouse: Warehouse, game_date: date
) -> Table:
    """Delete the duplicate lines of one day's games from the stored fact table.

    New rows from `details` are ingested first; `details` itself is never modified.
    Only partitions that contain new rows or the day's games are rewritten.
    """
    table = warehouse.table(GAME_DETAILS)
    metadata_columns = {
        "is_deleted": F.lit(False),
        "game_range": game_range(table, details),
    }
    rows = details.withColumns(metadata_columns)
    target_games = games.where(F.col("game_date_est") == game_date).select("game_id")
    if not table.is_empty():
        changed_partitions = table.partitions_of(
            _find_changed_ranges(rows, table.stored())
        )
        stored = table.stored(
            [
                *changed_partitions,
                *table.partitions_of(target_games.withColumns(metadata_columns)),
            ]
        )
        new_rows = rows.where(F.col("game_range").isin(changed_partitions)).join(
            stored, "load_seq", "anti"
        )
        rows = stored.unionByName(new_rows)
    is_duplicate = F.col("is_repeat")
    nulled_columns = {
        name: F.when(~is_duplicate, F.col(name))
        for name in details.columns
        if name != "load_seq"
    }
    flagged = flag_duplicates(rows, target_games, LINE_KEY, "load_seq")
    cleaned = flagged.withColumns(
        {**nulled_columns, "is_deleted": F.col("is_deleted") | is_duplicate}
    )
    table.overwrite_partitions(cleaned.drop("is_repeat"))
    return table


def dedupe_game_history(details: DataFrame, warehouse: Warehouse) -> Table:
    """Write deduplicated lines with their `copies` count, and save the removed rows for audit.

    Rows with a null `game_id` cannot be identified as duplicates, so they are all kept.
    """
    lines = deduplicate_with_counts(
        filter_not_null(details, "game_id"), LINE_KEY, "load_seq"
    )
    null_game_rows = details.where("game_id IS NULL").withColumn("copies", F.lit(1))
    cleaned = warehouse.table(CLEANED_LINES)
    cleaned.overwrite(lines.unionByName(null_game_rows))
    warehouse.table(REMOVED_LINES).overwrite(
        details.join(cleaned.read(), "load_seq", "anti")
    )
    return cleaned


def count_duplicates_by_date(details: DataFrame, games: DataFrame) -> DataFrame:
    """Count rows and distinct, duplicated and conflicting lines per game date."""
    content = F.struct(
        *(name for name in details.columns if name not in [*LINE_KEY, "load_seq"])
    )
    lines = (
        filter_not_null(details, "game_id")
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("copies"),
            (F.min(content) != F.max(content)).alias("conflicts"),
        )
    )
    counts = {
        "total_rows": F.sum("copies"),
        "distinct_lines": F.count("*"),
        "surplus_rows": F.sum(F.col("copies") - 1),
        "repeated_lines": F.count_if(F.col("copies") > 1),
        "conflicting_lines": F.count_if("conflicts"),
    }
    return (
        lines.groupBy("game_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(build_game_calendar(games), "game_id", "left")
        .groupBy("game_date")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def game_details_dedupe_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the games of 2023-01-03 and return the whole stored fact table."""
    details = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    return dedupe_game_day(
        details, games, Warehouse.fresh(spark), date(2023, 1, 3)
    ).read()


def game_details_dedupe_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the whole game history and return the cleaned table."""
    details = read_source(spark, sf_dir, "game_details")
    return dedupe_game_history(details, Warehouse.fresh(spark)).read()


def game_details_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which game dates need deduplication, and whether their duplicates conflict."""
    details = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    return count_duplicates_by_date(details, games)


def _find_changed_ranges(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the source ranges that differ from `stored`, using an XOR checksum of `load_seq`."""
    combined = source.withColumn("is_source", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    differs = (F.bit_xor(F.xxhash64("load_seq")) != 0) & F.bool_or("is_source")
    return combined.groupBy("game_range").agg(differs.alias("differs")).where("differs")
