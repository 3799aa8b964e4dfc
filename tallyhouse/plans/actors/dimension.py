"""Actor dimension jobs: full build, yearly upsert, yearly snapshots and JSON export."""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import collect_ordered
from tallyhouse.operators.constraints import Constraints
from tallyhouse.operators.joins import rows_among
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.actors import snapshots
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

FIRST_YEAR, CURRENT_YEAR = 2000, 2023


def _merge_actor_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per actor. Long film histories stay split until this step."""
    actor_cols = ["actor_name", "actor_id", "quality_class", "is_active"]
    films = F.flatten(collect_ordered(F.col("films"), F.col("part"))).alias("films")
    merged = parts.where("part IS NOT NULL").groupBy(actor_cols).agg(films)
    return parts.where("part IS NULL").drop("part", "latest_name").unionByName(merged)


# Rows are stored in the `snapshots.actor_parts` layout. `actor_name` comes from the actor's first
# load, and `latest_name` from the most recent one.
ACTORS = TableSpec(
    "actors",
    f"actor_name string, actor_id string, films {snapshots.FILMS_TYPE}, quality_class string, "
    "is_active boolean, part bigint, latest_name string",
    Constraints(unique=[("actor_id", "part")], required=["actor_id"]),
    defaults={"latest_name": "actor_name"},
    view=_merge_actor_parts,
)
ACTORS_BY_YEAR = TableSpec(
    "actors_by_year",
    f"actor_id string, snapshot_year int, films {snapshots.FILMS_TYPE}, quality_class string, "
    "is_active boolean, years_since_active int",
    partition_by="snapshot_year",
)


def build_actors(credits: DataFrame, warehouse: Warehouse, current_year: int) -> Table:
    """Rebuild the actors table from all credits."""
    actors = warehouse.table(ACTORS)
    actors.overwrite(snapshots.actor_parts(credits, current_year))
    return actors


def load_actors(credits: DataFrame, warehouse: Warehouse, target_year: int) -> Table:
    """Upsert the snapshot of `target_year` into the actors table.

    Existing actors keep their stored name, and actors missing from the snapshot are unchanged, so
    an earlier year can be rerun without losing actors who debuted later. The snapshot is joined
    only to the stored ids and names, not to the film arrays that it replaces.
    """
    actors = warehouse.table(ACTORS)
    credits_to_date = credits.where(F.col("year") <= target_year)
    if actors.is_empty():
        return build_actors(credits_to_date, warehouse, target_year)
    existing_names = get_actor_states(actors).select(
        "actor_id", F.struct("actor_name").alias("known")
    )

    def preserve_existing_name(states: DataFrame) -> DataFrame:
        name = F.expr("IF(known IS NULL, actor_name, known.actor_name)")
        name_cols = {"actor_name": name, "latest_name": F.col("actor_name")}
        return (
            states.join(existing_names, "actor_id", "left")
            .withColumns(name_cols)
            .drop("known")
        )

    snapshot_ids = credits_to_date.selectExpr("actorid AS actor_id").distinct()
    unmatched_ids = existing_names.select("actor_id").join(
        snapshot_ids, "actor_id", "anti"
    )
    build_upserts = partial(
        snapshots.actor_parts, credits_to_date, target_year, preserve_existing_name
    )
    get_unmatched_rows = partial(rows_among, actors.stored(), unmatched_ids, "actor_id")
    actors.overwrite(
        union_all(
            run_concurrently(warehouse.spark, call, [build_upserts, get_unmatched_rows])
        )
    )
    return actors


def get_actor_states(actors: Table) -> DataFrame:
    """Return one row per stored actor, excluding films, without a shuffle."""
    return actors.stored().where("part IS NULL OR part = 0").drop("films", "part")


def store_yearly_snapshots(
    credits: DataFrame, warehouse: Warehouse, first_year: int, last_year: int
) -> Table:
    """Write a dimension snapshot for each year in the range, overwriting only those partitions."""
    table = warehouse.table(ACTORS_BY_YEAR)
    snapshots_df = snapshots.build_yearly_snapshots_with_films(
        credits, first_year, last_year
    ).drop("actor_name")
    table.overwrite_partitions(snapshots_df, range(first_year, last_year + 1))
    return table


def explode_films_by_class(actors: DataFrame, quality_class: str) -> DataFrame:
    """Return one row per actor and film for a quality class, with the rating cast to string.

    Also accepts the table's `stored` rows, which avoids merging the parts of long film histories.
    """
    return (
        actors.where(F.col("quality_class") == quality_class)
        .select("actor_name", F.inline("films"))
        .select(
            "actor_name",
            F.col("film").alias("film_title"),
            F.col("rating").cast("string").alias("film_rating"),
        )
    )


def count_class_transitions(
    credits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count actors by year, previous year's quality class (or `new`) and that year's class."""
    actor_window = Window.partitionBy("actor_id").orderBy("snapshot_year")
    return (
        snapshots.build_yearly_snapshots(credits, first_year - 1, last_year)
        .withColumn(
            "from_class", F.lag("quality_class", default="new").over(actor_window)
        )
        .where(F.col("snapshot_year") >= first_year)
        .groupBy(
            "snapshot_year", "from_class", F.col("quality_class").alias("to_class")
        )
        .agg(
            F.count("*").alias("actors"), F.count_if("is_active").alias("active_actors")
        )
    )


def export_films(actors: DataFrame, export_dir: str) -> str:
    """Write one JSON line per actor, keeping null fields, and return the output path.

    Each export gets the next numbered subdirectory, so a rerun is safe while the last one is read.
    """
    output_path = files.get_next_numbered_path(actors.sparkSession, export_dir)
    actors.select("actor_id", "films").write.json(output_path, ignoreNullFields=False)
    return output_path


def read_exported_films(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest completed export as one row per film object, with its fields as strings."""
    export_paths = [
        files.join_path(export_dir, name)
        for name in files.list_names(spark, export_dir)
    ]
    completed_paths = [
        path
        for path in export_paths
        if files.exists(spark, files.join_path(path, "_SUCCESS"))
    ]
    if not completed_paths:
        raise FileNotFoundError(f"{export_dir} holds no finished export")
    records = spark.read.json(
        completed_paths[-1],
        "actor_id string, films array<map<string,string>>",
        mode="FAILFAST",
    )
    film_fields = F.col("members")
    return records.select(
        "actor_id", F.posexplode("films").alias("index", "members")
    ).select(
        "actor_id",
        (F.col("index") + 1).alias("film_position"),
        *(
            film_fields[name].alias(name)
            for name in ["film", "votes", "rating", "filmid"]
        ),
        F.size(film_fields).alias("member_count"),
    )


def actors_dimension_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the actors table, with nested films, class and active flag, and return its rows."""
    credits = read_source(spark, sf_dir, "actor_films")
    return build_actors(credits, Warehouse.fresh(spark), CURRENT_YEAR).read()


def actors_cumulative_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load 2020 and 2022 into an empty actors table, rerun 2021, and return the table."""
    credits = read_source(spark, sf_dir, "actor_films")
    warehouse = Warehouse.fresh(spark)
    for year in (2020, 2022, 2021):
        actors = load_actors(credits, warehouse, year)
    return actors.read()


def star_actor_films(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every film and rating of the star actors, from the stored dimension."""
    credits = read_source(spark, sf_dir, "actor_films")
    actors = build_actors(credits, Warehouse.fresh(spark), CURRENT_YEAR)
    return explode_films_by_class(actors.stored(), "star")


def actors_yearly_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a dimension snapshot for each year since 2000, so past years can be read directly."""
    credits = read_source(spark, sf_dir, "actor_films")
    return store_yearly_snapshots(
        credits, Warehouse.fresh(spark), FIRST_YEAR, CURRENT_YEAR
    ).read()


def actor_class_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count year-over-year transitions between quality classes."""
    credits = read_source(spark, sf_dir, "actor_films")
    return count_class_transitions(credits, FIRST_YEAR + 1, CURRENT_YEAR)


def actors_films_json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export every actor's films as JSON and read the export back."""
    credits = read_source(spark, sf_dir, "actor_films")
    export_dir = Warehouse.fresh(spark).path("actor_films_json")
    export_films(snapshots.build_actor_dimension(credits, CURRENT_YEAR), export_dir)
    return read_exported_films(spark, export_dir)
