"""Primary-key and foreign-key checks on the raw tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import key_violations, find_orphan_keys
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.warehouse import Warehouse

EXPECTED_KEYS = {
    "actor_films": ("actorid", "filmid"),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "match_details": ("match_id", "player_gamertag"),
    "medals_matches_players": ("match_id", "player_gamertag", "medal_id"),
}

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("game_details", "game_id", "games"),
    ("match_details", "match_id", "arena_matches"),
    ("medals_matches_players", "match_id", "arena_matches"),
    ("medals_matches_players", "medal_id", "medals"),
    ("arena_matches", "mapid", "maps"),
)


def find_key_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per key that is duplicated or contains a null, across `EXPECTED_KEYS`."""
    max_key_columns = max(map(len, EXPECTED_KEYS.values()))

    def check_table(name: str, key: tuple[str, ...]) -> DataFrame:
        padded_key = [*map(F.col, key), *[F.lit(None)] * (max_key_columns - len(key))]
        return key_violations(read_table(name), key).select(
            F.lit(name).alias("table_name"),
            *(
                column.cast("string").alias(f"key_{i}")
                for i, column in enumerate(padded_key, 1)
            ),
            "violation",
            "row_count",
        )

    return union_all(check_table(name, key) for name, key in EXPECTED_KEYS.items())


def find_orphaned_foreign_keys(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per orphaned foreign-key value, which joins would drop or leave unmatched."""
    return union_all(
        find_orphan_keys(read_table(child), read_table(parent), column).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).cast("string").alias("missing_value"),
            "row_count",
        )
        for child, column, parent in FOREIGN_KEYS
    )


def source_constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the unique-key and not-null violations of the raw fact tables as a report."""
    violations = find_key_violations(partial(read_source, spark, sf_dir))
    return Warehouse.fresh(spark).write_report("key_violations", violations)


def source_orphan_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find games, matches, medals and maps referenced by facts but missing from parent tables."""
    return find_orphaned_foreign_keys(partial(read_source, spark, sf_dir))
