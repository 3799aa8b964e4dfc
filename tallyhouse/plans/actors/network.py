"""The co-star graph: two actors are neighbours if they appear in a film together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.distances import compute_shortest_distances
from tallyhouse.operators.ranking import ranking_order
from tallyhouse.operators.shared_groups import page_rank
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def rank_costars(
    credits: DataFrame, warehouse: Warehouse, iterations: int = 10
) -> DataFrame:
    """Write and return each actor's distinct co-star count and PageRank score."""
    with Scratch(warehouse.spark) as scratch:
        scores = page_rank(
            scratch.keep(_get_cast_memberships(credits)), scratch, iterations
        )
        return warehouse.write_report(
            "costar_rank", scores.toDF("actor_id", "costars", "score")
        )


def compute_degrees_of_separation(
    credits: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return hop counts from the actor with the most films (null if unreachable)."""
    with Scratch(warehouse.spark) as scratch:
        memberships = scratch.keep(_get_cast_memberships(credits))
        film_counts = memberships.groupBy("member").agg(F.count("*").alias("films"))
        top_actor = film_counts.orderBy(ranking_order("films", "member")).limit(1)
        origin = scratch.keep(top_actor.select("member"))
        distances = film_counts.join(
            compute_shortest_distances(memberships, origin, scratch), "member", "left"
        ).select(
            F.col("member").alias("actor_id"),
            origin.scalar().alias("origin_id"),
            "distance",
        )
        return warehouse.write_report("costar_distance", distances)


def costar_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    return rank_costars(
        read_source(spark, sf_dir, "actor_films"), Warehouse.fresh(spark)
    )


def costar_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films."""
    return compute_degrees_of_separation(
        read_source(spark, sf_dir, "actor_films"), Warehouse.fresh(spark)
    )


def _get_cast_memberships(credits: DataFrame) -> DataFrame:
    return credits.select("actorid", "filmid").toDF("member", "group").distinct()
