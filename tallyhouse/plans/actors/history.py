"""SCD Type 2 actor history, tracking changes to quality class and active status."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import year_start
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.operators.scd import Scd2, with_surrogate_ids
from tallyhouse.plans.actors import dimension, snapshots
from tallyhouse.plans.actors.dimension import ACTORS, CURRENT_YEAR, FIRST_YEAR
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

ACTOR_SCD2 = Scd2(key="actor_id", tracked=["quality_class", "is_active"])

_SURROGATE_KEY = "actor_history_id"
_STATE_COLUMNS = ["actor_id", "actor_name", "quality_class", "is_active"]

ACTORS_HISTORY = TableSpec(
    "actors_history_scd",
    "actor_history_id bigint, actor_id string, actor_name string, quality_class string, "
    "is_active boolean, start_date date, end_date date, is_current boolean",
    ACTOR_SCD2.constraints(surrogate=_SURROGATE_KEY, required=["actor_name"]),
    defaults={"is_current": "true"},
    partition_by="is_current",
)
ACTORS_HISTORY_RESTATED = TableSpec("actors_history_restated", ACTORS_HISTORY.columns)
ACTORS_HISTORY_REJECTS = TableSpec(
    "actors_history_rejects",
    "run_date date, actor_id string, quality_class string, is_active boolean",
    partition_by="run_date",
)


def apply_actor_snapshot(
    actors: DataFrame, warehouse: Warehouse, run_date: date, batch: Batch | None = None
) -> Table:
    """Merge the dimension snapshot taken on `run_date` into the SCD2 history table.

    The initial load opens a version for every actor. Later runs close changed versions and insert
    new ones in a single commit. Reapplying a snapshot is idempotent, and a change dated on or
    before the current version's start is rejected. Actors with a null name go to a reject table
    because `actor_name` is required. Files holding previously closed versions are not rewritten.
    """
    history = warehouse.table(ACTORS_HISTORY)
    with Scratch(warehouse.spark) as scratch:
        states = scratch.keep(actors.select(_STATE_COLUMNS))
        valid_states = filter_not_null(states, "actor_name")
        if history.is_empty():
            existing, versions = None, valid_states.withColumn(
                "start_date", F.lit(run_date)
            )
        else:
            existing = history.read()
            versions = ACTOR_SCD2.apply_snapshot(
                history.read([True]), valid_states, run_date
            )
        rejected_states = states.where("actor_name IS NULL").drop("actor_name")
        warehouse.table(ACTORS_HISTORY_REJECTS).overwrite_partitions(
            rejected_states.withColumn("run_date", F.lit(run_date)), [run_date]
        )
        history.replace_and_append(
            with_surrogate_ids(versions, _SURROGATE_KEY, existing), [True], batch
        )
    return history


def refresh_history(warehouse: Warehouse, run_date: date) -> Table:
    """Update the history from the stored actors table without reading raw credits."""
    actors = dimension.get_actor_states(warehouse.table(ACTORS))
    return apply_actor_snapshot(actors, warehouse, run_date)


def audit_stored_history(warehouse: Warehouse) -> DataFrame:
    """Left join each stored actor's current values to all of that actor's history versions."""
    actors = dimension.get_actor_states(warehouse.table(ACTORS)).selectExpr(
        "actor_id",
        "actor_name",
        "quality_class AS current_quality",
        "is_active AS current_is_active",
    )
    return actors.join(
        _rename_history_columns(warehouse.table(ACTORS_HISTORY).read()),
        "actor_id",
        "left",
    )


def restate_history(
    credits: DataFrame, warehouse: Warehouse, first_year: int, last_year: int
) -> DataFrame:
    """Restate the history from corrected `credits` and return each version's `change_type`.

    Versions with an unchanged start date keep their surrogate keys. The original rows of changed
    and removed versions go to an audit table first, so a failed run is safe to retry without loss.
    """
    history = warehouse.table(ACTORS_HISTORY)
    states = filter_not_null(
        snapshots.build_yearly_snapshots(credits, first_year, last_year), "actor_name"
    )
    diff = materialize(
        ACTOR_SCD2.compare(history.read(), _build_yearly_versions(states))
    )
    outdated = diff.where("change_type IN ('changed', 'removed')").select("old.*")
    audit = warehouse.table(ACTORS_HISTORY_RESTATED)
    audit.append(outdated.subtract(audit.read()))
    restated = diff.where("change_type != 'removed'").select(
        f"old.{_SURROGATE_KEY}", "new.*"
    )
    history.overwrite(
        with_surrogate_ids(restated, _SURROGATE_KEY, history.read().union(audit.read()))
    )
    report_columns = [
        F.expr(f"IF(change_type = 'removed', old.{name}, new.{name})").alias(name)
        for name in ["end_date", *ACTOR_SCD2.tracked]
    ]
    return diff.select("actor_id", "start_date", *report_columns, "change_type")


def backfill_actor_history(
    credits: DataFrame, warehouse: Warehouse, first_year: int, last_year: int
) -> Table:
    """Rebuild the history in one pass, as if each year's snapshot had been applied on January 1.

    The result can be updated incrementally with `apply_actor_snapshot`.
    """
    states = filter_not_null(
        snapshots.build_yearly_snapshots(credits, first_year, last_year), "actor_name"
    )
    history = warehouse.table(ACTORS_HISTORY)
    history.overwrite(
        with_surrogate_ids(_build_yearly_versions(states), _SURROGATE_KEY)
    )
    return history


def audit_history(actors: DataFrame, history: DataFrame) -> DataFrame:
    """Join each actor in a snapshot to their current SCD2 version to expose stale history."""
    current = actors.select(
        "actor_id",
        F.col("actor_name").alias("current_actor_name"),
        F.col("quality_class").alias("current_quality"),
        F.col("is_active").alias("current_is_active"),
    )
    return ACTOR_SCD2.beside_current(current, _rename_history_columns(history)).orderBy(
        "actor_id"
    )


def join_prior_quality_class(credits: DataFrame, history: DataFrame) -> DataFrame:
    """Join each credit to its actor's SCD2 version as of December 31 before the film's year."""
    facts = credits.select(
        F.col("actorid").alias("actor_id"),
        "filmid",
        F.col("year").alias("film_year"),
        "rating",
    )
    prior_year_end = F.date_sub(year_start(F.col("film_year")), 1)
    return ACTOR_SCD2.as_of(facts, history, prior_year_end).select(
        *facts.columns,
        F.col("quality_class").alias("prior_class"),
        F.col("is_active").alias("prior_is_active"),
        F.col("start_date").alias("version_start"),
    )


def actors_scd_initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the history from the 2021 snapshot, excluding actors with a null name."""
    return _build_history_incrementally(
        read_source(spark, sf_dir, "actor_films"), [2021]
    )


def actors_scd_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the 2022 snapshot to a history initialized in 2021 and return all versions."""
    return _build_history_incrementally(
        read_source(spark, sf_dir, "actor_films"), [2021, 2022]
    )


def actors_scd_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the 2023 snapshot with a history built from the 2021 and 2022 snapshots."""
    credits = read_source(spark, sf_dir, "actor_films")
    return audit_history(
        snapshots.build_actor_snapshot(credits, 2023),
        _build_history_incrementally(credits, [2021, 2022]),
    )


def actors_scd_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the full history since 2000 and return all versions."""
    credits = read_source(spark, sf_dir, "actor_films")
    return backfill_actor_history(
        credits, Warehouse.fresh(spark), FIRST_YEAR, CURRENT_YEAR
    ).read()


def actors_warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the history after each of three actor loads, run a fourth, and audit both tables."""
    credits = read_source(spark, sf_dir, "actor_films")
    warehouse = Warehouse.fresh(spark)
    for month, year in enumerate([2020, 2022, 2021], start=1):
        dimension.load_actors(credits, warehouse, year)
        refresh_history(warehouse, date(2023, month, 1))
    dimension.load_actors(credits, warehouse, 2023)
    return audit_stored_history(warehouse)


def actors_scd_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the history, then restate it from credits deduplicated by highest vote count."""
    credits = read_source(spark, sf_dir, "actor_films")
    warehouse = Warehouse.fresh(spark)
    backfill_actor_history(credits, warehouse, FIRST_YEAR, CURRENT_YEAR)
    order = map(F.desc_nulls_last, ["votes", "rating", "year", "actor"])
    deduplicated = first_per_key(credits, ["actorid", "filmid"], *order)
    return restate_history(deduplicated, warehouse, FIRST_YEAR, CURRENT_YEAR)


def credits_class_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the actor's prior-year quality class to each credit, including actors with null names."""
    credits = read_source(spark, sf_dir, "actor_films")
    states = snapshots.build_yearly_snapshots(credits, FIRST_YEAR, CURRENT_YEAR)
    return join_prior_quality_class(credits, _build_yearly_versions(states))


def _rename_history_columns(history: DataFrame) -> DataFrame:
    column_mapping = {"quality_class": "scd_quality", "is_active": "scd_is_active"}
    return history.drop(_SURROGATE_KEY, "actor_name").withColumnsRenamed(column_mapping)


def _build_yearly_versions(states: DataFrame) -> DataFrame:
    start_date = year_start(F.col("snapshot_year"))
    versions = ACTOR_SCD2.from_states(
        states.select(*_STATE_COLUMNS, "snapshot_year"), start_date
    )
    return versions.drop("snapshot_year")


def _build_history_incrementally(credits: DataFrame, years: Iterable[int]) -> DataFrame:
    warehouse = Warehouse.fresh(credits.sparkSession)
    for year in years:
        apply_actor_snapshot(
            snapshots.build_actor_snapshot(credits, year), warehouse, date(year, 1, 1)
        )
    return warehouse.table(ACTORS_HISTORY).read()
