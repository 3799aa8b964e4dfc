"""Incremental updates to the actor dimension and its SCD history from yearly credit deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.actors.dimension import get_actor_states, load_actors
from tallyhouse.plans.actors.history import ACTORS_HISTORY, apply_actor_snapshot
from tallyhouse.sources.raw import SCHEMAS, read_deliveries, read_source
from tallyhouse.sources.tables import Batch, Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import replay_deliveries, run_stream

FIRST_DELIVERY_YEAR = 2021
RECEIVED_CREDITS = TableSpec("actor_credits", SCHEMAS["actor_films"])

_SNAPSHOT_BATCH_SOURCE = "yearly snapshots"


def ingest_yearly_delivery(
    credits: DataFrame,
    warehouse: Warehouse,
    snapshot_year: int,
    first_year: int = FIRST_DELIVERY_YEAR,
) -> Table:
    """Ingest the available credits and apply each yearly snapshot through `snapshot_year`.

    Run this after that year's delivery has landed. The history table tracks the last applied year,
    so pending years are applied in order and a replay creates no new SCD versions. A new history
    starts at `first_year`. Late-arriving credits take effect from the next snapshot.
    """
    credits_table = warehouse.table(RECEIVED_CREDITS)
    history = warehouse.table(ACTORS_HISTORY)
    run_stream(credits, credits_table.append, warehouse.checkpoint(ACTORS_HISTORY))
    last_applied = history.last_batch(_SNAPSHOT_BATCH_SOURCE)
    start_year = (
        min(first_year, snapshot_year) if last_applied is None else last_applied + 1
    )
    for year in range(start_year, snapshot_year + 1):
        states = get_actor_states(load_actors(credits_table.read(), warehouse, year))
        # The dimension retains an actor's original name, but new SCD versions use the latest name.
        states = states.withColumn("actor_name", F.col("latest_name"))
        apply_actor_snapshot(
            states, warehouse, date(year, 1, 1), Batch(_SNAPSHOT_BATCH_SOURCE, year)
        )
    return history


def stream_actors_scd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the credits in deliveries for 2021, 2022 and 2023 and return the SCD history."""
    credits = read_source(spark, sf_dir, "actor_films")
    warehouse = Warehouse.fresh(spark)
    deliveries = {
        2021: credits.where("year <= 2021"),
        2022: credits.where("year = 2022"),
        2023: credits.where("year > 2022 OR year IS NULL"),
    }
    for year, folder in zip(
        deliveries, replay_deliveries(deliveries.values(), warehouse), strict=True
    ):
        credits_stream = read_deliveries(spark, folder, "actor_films")
        history = ingest_yearly_delivery(credits_stream, warehouse, year)
    return history.read()
