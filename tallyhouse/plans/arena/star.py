"""The denormalized match fact table, with reports on join fan-out and storage size by sort key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.bucketed import BUCKETED_JOIN_CONF, CoBucketedTables, Join
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.arena.tables import PLAYER_MATCH_KEY, MatchTables
from tallyhouse.session import scoped_settings, run_concurrently
from tallyhouse.sources.catalog import Database
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.warehouse import Warehouse

SORT_KEY_CANDIDATES = ("playlist_id", "mapid", "match_id", "player_gamertag")
ROWS_PER_SORTED_FILE = 250_000
MAX_SORTED_FILES = 100_000


def match_fact(tables: MatchTables, bucketed: bool = True) -> DataFrame:
    """Join performances to awards by player and match for known matches; add medal and map names.

    Rows whose medal or map is missing from the lookup tables are kept with a null name.
    """

    def join_facts(
        join: Join, details: DataFrame, awards: DataFrame, matches: DataFrame
    ) -> DataFrame:
        return join(join(details, awards, PLAYER_MATCH_KEY), matches, ["match_id"])

    fact_df = CoBucketedTables(
        "match_id",
        tables.details.select(*PLAYER_MATCH_KEY, "player_total_kills"),
        tables.awards.select(
            *PLAYER_MATCH_KEY, "medal_id", F.col("count").alias("medal_count")
        ),
        with_map_name(
            tables.matches.select("match_id", "playlist_id", "mapid"), tables.maps
        ),
        bucketed=bucketed,
    ).run(join_facts)
    columns = [*fact_df.drop("map_name").columns, "medal_name", "map_name"]
    return with_medal_name(fact_df, tables.medals).select(columns)


def with_medal_name(rows: DataFrame, medals: DataFrame) -> DataFrame:
    """Add `medal_name`, which is null for unknown medals."""
    return lookup_join(rows, _select_medal_names(medals), ["medal_id"])


def with_map_name(rows: DataFrame, maps: DataFrame | None) -> DataFrame:
    """Add `map_name`, which is null for unknown maps or when `maps` is None."""
    if maps is None:
        return rows.withColumn("map_name", F.lit(None).cast("string"))
    return lookup_join(rows, maps.selectExpr("mapid", "name AS map_name"), ["mapid"])


def store_match_fact(
    tables: MatchTables, warehouse: Warehouse, bucketed: bool = True
) -> DataFrame:
    """Write the denormalized fact table and return the stored rows.

    Inputs stored `bucketed` are joined without a shuffle; otherwise each is shuffled once.
    """
    with scoped_settings(warehouse.spark, BUCKETED_JOIN_CONF):
        return warehouse.write_report("match_fact", match_fact(tables, bucketed))


def compute_join_fanout(details: DataFrame, awards: DataFrame) -> DataFrame:
    """Compute output row counts per match for both candidate join keys, without joining."""
    tagged_df = union_all(
        df.select(*PLAYER_MATCH_KEY, F.lit(is_award).alias("is_award"))
        for df, is_award in [(details, False), (awards, True)]
    )
    player_counts = tagged_df.groupBy(*PLAYER_MATCH_KEY).agg(
        F.count_if(~F.col("is_award")).alias("details"),
        F.count_if("is_award").alias("awards"),
    )
    is_joinable = F.col("player_gamertag").isNotNull() & (F.col("details") > 0)
    joined_row_count = F.when(
        is_joinable, F.col("details") * F.col("awards")
    ).otherwise(0)
    return player_counts.groupBy("match_id").agg(
        F.sum("details").alias("detail_rows"),
        F.sum("awards").alias("award_rows"),
        (F.sum("details") * F.sum("awards")).alias("rows_on_match"),
        F.sum(joined_row_count).alias("rows_on_match_and_player"),
        F.sum(F.when(is_joinable, 0).otherwise(F.col("awards"))).alias(
            "awards_without_player"
        ),
    )


def compare_sort_layouts(
    rows: DataFrame,
    sort_keys: Sequence[str],
    warehouse: Warehouse,
    partitions: int = 16,
    medals: DataFrame | None = None,
) -> DataFrame:
    """Write `rows` to a `sorted_by_<key>` directory per sort key and report each copy's size.

    Each copy is hash-partitioned on its key into at most `partitions` subdirectories, each stably
    sorted by that key. `rows` is rescanned for every key, so pass a materialized DataFrame.

    If `medals`, the lookup table that supplied `medal_name`, is given, the column is dropped before
    each shuffle and rejoined after it, provided the lookup can be broadcast and has unique IDs.
    """
    if unknown_keys := [key for key in sort_keys if key not in rows.columns]:
        raise ValueError(
            f"cannot sort by {unknown_keys}: the columns are {rows.columns}"
        )
    num_files = min(rows.count() // ROWS_PER_SORTED_FILE + 1, MAX_SORTED_FILES)
    medal_names = (
        None
        if medals is None or "medal_name" in sort_keys
        else _get_rejoinable_medal_names(medals)
    )

    def evaluate_layout(key: str) -> DataFrame:
        path = warehouse.path(f"sorted_by_{key}")
        _write_sorted(rows, key, path, partitions, num_files, medal_names)
        return _measure_sorted_copy(rows, key, path)

    layout_stats = run_concurrently(warehouse.spark, evaluate_layout, sort_keys)
    min_bytes = F.array_min(F.col("copies.data_bytes")).alias("least_bytes")
    return (
        union_all(layout_stats)
        .agg(F.collect_list(F.struct("*")).alias("copies"))
        .select(F.inline("copies"), min_bytes)
        .withColumn("is_smallest", F.col("data_bytes") == F.col("least_bytes"))
        .drop("least_bytes")
    )


def match_star_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the fact tables bucketed by `match_id` and join them into one denormalized table."""
    database = MatchTables.from_source(spark, sf_dir).store(Database.fresh(spark))
    return store_match_fact(MatchTables.from_database(database), Warehouse.fresh(spark))


def match_join_fanout_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the fan-out of joining details to awards, to help choose the join key."""
    details = read_source(spark, sf_dir, "match_details")
    return compute_join_fanout(
        details, read_source(spark, sf_dir, "medals_matches_players")
    )


def sort_layout_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the sort key that minimizes the storage size of the denormalized fact table."""
    warehouse = Warehouse.fresh(spark)
    tables = MatchTables.from_source(spark, sf_dir)
    fact_df = store_match_fact(tables, warehouse, bucketed=False)
    return compare_sort_layouts(
        fact_df, SORT_KEY_CANDIDATES, warehouse, medals=tables.medals
    )


def _select_medal_names(medals: DataFrame) -> DataFrame:
    return medals.selectExpr("medal_id", "name AS medal_name")


def _get_rejoinable_medal_names(medals: DataFrame) -> DataFrame | None:
    """Return the broadcast medal names, or None if rejoining them would shuffle or fan out."""
    medal_names = _select_medal_names(medals)
    if not fits_broadcast(medal_names):
        return None
    duplicate_ids = medal_names.groupBy("medal_id").count().where(F.col("count") > 1)
    return F.broadcast(medal_names) if duplicate_ids.isEmpty() else None


def _write_sorted(
    rows: DataFrame,
    key: str,
    path: str,
    partitions: int,
    num_files: int,
    medal_names: DataFrame | None,
) -> None:
    """Write each partition as a sequence of sorted files, with row order independent of file count.

    Range boundaries can split rows with the same key, so a hot key is spread across tasks.
    """
    partition_id = F.pmod(F.hash(key), F.lit(partitions))
    row_id = F.monotonically_increasing_id()
    indexed_df = rows.withColumns({"partition": partition_id, "_place": row_id})
    sort_order = ["partition", key, "_place"]
    if medal_names is None:
        repartitioned_df = indexed_df.repartitionByRange(num_files, *sort_order)
    else:
        pruned_df = indexed_df.drop("medal_name").repartitionByRange(
            num_files, *sort_order
        )
        repartitioned_df = pruned_df.join(medal_names, "medal_id", "left").select(
            indexed_df.columns
        )
    sorted_df = repartitioned_df.sortWithinPartitions(sort_order).drop("_place")
    sorted_df.write.mode("overwrite").partitionBy("partition").parquet(
        path, compression="snappy"
    )


def _measure_sorted_copy(rows: DataFrame, key: str, path: str) -> DataFrame:
    spark = rows.sparkSession
    data_files = spark.read.load(path, "binaryFile", pathGlobFilter="*.parquet")
    total_bytes = data_files.agg(F.coalesce(F.sum("length"), F.lit(0))).scalar()
    counts = spark.read.schema(rows.schema).parquet(path)
    counts = counts.agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    )
    return counts.select(
        F.lit(key).alias("sort_key"), "*", total_bytes.alias("data_bytes")
    )
