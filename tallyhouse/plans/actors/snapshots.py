"""Yearly point-in-time actor snapshots: name, films, quality class and active status.

Snapshots derive from one aggregate row per actor and year, so credits are scanned once. Jobs that
do not select `films` skip building the arrays and partially aggregate to a few values per actor
before the shuffle, regardless of data skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import collect_ordered, collect_sorted_structs
from tallyhouse.functions.numbers import classify_mean_tier
from tallyhouse.operators import skew
from tallyhouse.operators.joins import lookup_join, split_by_key_size
from tallyhouse.sources.scratch import materialize

# Each quality class has a threshold that the mean rating in an actor's latest year must exceed.
QUALITY_TIERS = ((8, "star"), (7, "good"), (6, "average"))
LOWEST_QUALITY = "bad"

FILMS_TYPE = "array<struct<film:string,votes:int,rating:decimal(3,1),filmid:string>>"

_FILM_FIELDS = ["film", "votes", "rating", "filmid"]
_ORDER_IN_YEAR = ["filmid", "film", "votes", "rating"]


def aggregate_actor_years(credits: DataFrame) -> DataFrame:
    """Return one row per `actor_id` and `year` with that year's name, films and quality class."""
    named_credit = F.when(F.col("actor").isNotNull(), F.struct("filmid", "actor"))
    films = collect_sorted_structs(_FILM_FIELDS, _ORDER_IN_YEAR)
    quality = classify_mean_tier(
        F.sum("rating"), F.count("rating"), QUALITY_TIERS, LOWEST_QUALITY
    )
    return credits.groupBy(F.col("actorid").alias("actor_id"), "year").agg(
        F.min(named_credit)["actor"].alias("actor_name"),
        films.alias("films"),
        quality.alias("quality_class"),
    )


def build_actor_dimension(credits: DataFrame, current_year: int) -> DataFrame:
    """Aggregate all credits to one row per actor, marked active if credited in `current_year`.

    Films are sorted by year descending, nulls first, and the name is the first non-null one in
    that order. The quality class comes from the latest non-null year, so inactive actors keep it.
    """
    return _roll_up_actor_years(
        aggregate_actor_years(credits), ["actor_id"], F.lit(current_year)
    )


def actor_parts(
    credits: DataFrame,
    current_year: int,
    adjust: Callable[[DataFrame], DataFrame] = lambda actors: actors,
) -> DataFrame:
    """Build the actor dimension, chunking large film arrays to bound the films per row.

    Most actors have one row with a null `part`. Skewed actors have a header row (part 0) with no
    films, followed by ordered chunks of films built in parallel. Every part repeats the other
    columns, which `adjust` can transform while there is still one row per actor.
    """
    non_skewed, skewed = split_by_key_size(credits, ["actorid"])
    unchunked = adjust(
        build_actor_dimension(non_skewed.repartition("actorid"), current_year)
    )
    unchunked = unchunked.withColumn("part", F.lit(None).cast("bigint"))
    if skewed is None:
        return unchunked
    order = [
        "actorid",
        F.desc_nulls_first("year"),
        *map(F.asc_nulls_last, _ORDER_IN_YEAR),
    ]
    partitioned = skewed.withColumn("origin", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(*order, "origin").sortWithinPartitions(
        order
    )
    indexed = materialize(
        partitioned.withColumn("place", F.monotonically_increasing_id())
    )
    chunk_id = F.expr(f"place DIV {skew.ROWS_PER_LANE} + 1").alias("part")
    chunks = indexed.groupBy(F.col("actorid").alias("actor_id"), chunk_id).agg(
        collect_ordered(F.struct(*_FILM_FIELDS), F.col("place")).alias("films")
    )
    states = materialize(
        adjust(build_actor_dimension(skewed, current_year).drop("films"))
    )
    header_rows = states.select("actor_id", F.lit(0), F.array().cast(FILMS_TYPE))
    return unchunked.unionByName(
        lookup_join(chunks.union(header_rows), states, ["actor_id"])
    )


def build_actor_snapshot(credits: DataFrame, year: int) -> DataFrame:
    """Build the actor dimension as of `year`, excluding credits with a later or null year."""
    return build_actor_dimension(credits.where(F.col("year") <= year), year)


def build_yearly_snapshots(
    credits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build snapshots for every `snapshot_year` in the range in one pass, with `years_since_active`.

    An actor's state is computed for each year with credits and forward-filled until the next one.
    """
    actor_window = Window.partitionBy("actor_id").orderBy("year")
    cumulative_window = actor_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = aggregate_actor_years(credits.where(F.col("year") <= last_year)).select(
        "actor_id",
        "year",
        F.last("actor_name", ignorenulls=True)
        .over(cumulative_window)
        .alias("actor_name"),
        F.flatten(F.reverse(F.collect_list("films").over(cumulative_window))).alias(
            "films"
        ),
        "quality_class",
        F.greatest("year", F.lit(first_year)).alias("valid_from"),
        (F.lead("year", default=last_year + 1).over(actor_window) - 1).alias(
            "valid_through"
        ),
    )
    inactive_years = F.col("snapshot_year") - F.col("year")
    return (
        states.where("valid_from <= valid_through")
        .withColumn(
            "snapshot_year", F.explode(F.sequence("valid_from", "valid_through"))
        )
        .withColumns(
            {"is_active": inactive_years == 0, "years_since_active": inactive_years}
        )
        .drop("year", "valid_from", "valid_through")
    )


def build_yearly_snapshots_with_films(
    credits: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build yearly snapshots for jobs that select `films`, aggregating skewed actors per year."""
    non_skewed, skewed = split_by_key_size(
        credits.where(F.col("year") <= last_year), ["actorid"]
    )
    snapshots = build_yearly_snapshots(
        non_skewed.repartition("actorid"), first_year, last_year
    )
    if skewed is None:
        return snapshots
    year_range = F.sequence(F.greatest("year", F.lit(first_year)), F.lit(last_year))
    actor_years = aggregate_actor_years(skewed).withColumn(
        "snapshot_year", F.explode(year_range)
    )
    inactive_years = (F.col("snapshot_year") - F.max("year")).alias(
        "years_since_active"
    )
    skewed_snapshots = _roll_up_actor_years(
        actor_years,
        ["actor_id", "snapshot_year"],
        F.col("snapshot_year"),
        inactive_years,
    )
    return snapshots.unionByName(skewed_snapshots)


def _roll_up_actor_years(
    actor_years: DataFrame, key: list[str], current_year: Column, *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of `aggregate_actor_years` to one row per `key`."""
    recency = F.coalesce(F.col("year").cast("bigint"), F.lit(2**31))
    name_recency = F.when(F.col("actor_name").isNotNull(), recency)
    latest_quality = F.coalesce(
        F.max_by("quality_class", "year"), F.lit(LOWEST_QUALITY)
    )
    return actor_years.groupBy(key).agg(
        F.max_by("actor_name", name_recency).alias("actor_name"),
        F.flatten(collect_ordered(F.col("films"), recency, descending=True)).alias(
            "films"
        ),
        latest_quality.alias("quality_class"),
        (F.count_if(F.col("year") == current_year) > 0).alias("is_active"),
        *extra_aggs,
    )
