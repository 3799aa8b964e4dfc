"""Cluster players by playing style."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning.clusters import ClusterModel, fit_clusters
from tallyhouse.learning.store import ModelStore
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "player_styles"
FEATURES = {
    "avg_kills": "player_total_kills",
    "avg_deaths": "player_total_deaths",
    "avg_assists": "player_total_assists",
    "avg_headshots": "player_total_headshots",
}


def compute_player_averages(details: DataFrame, min_games: int = 5) -> DataFrame:
    """Average each player's stats over rows with no null features, requiring `min_games` such rows."""
    avg_exprs = [F.avg(source_col).alias(name) for name, source_col in FEATURES.items()]
    return (
        filter_not_null(details, "player_gamertag", *FEATURES.values())
        .groupBy("player_gamertag")
        .agg(F.count("*").alias("games_played"), *avg_exprs)
        .where(F.col("games_played") >= min_games)
    )


def train_style_model(
    player_stats: DataFrame, warehouse: Warehouse, num_clusters: int = 4
) -> None:
    """Cluster materialized `compute_player_averages` output and save the scaling and centroids."""
    ModelStore(warehouse, MODEL_NAME).save(
        fit_clusters(player_stats, list(FEATURES), num_clusters)
    )


def assign_styles(player_stats: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the saved model's nearest cluster as `style_id`, including for unseen players."""
    model = ModelStore(warehouse, MODEL_NAME).load(ClusterModel)
    return player_stats.withColumn("style_id", model.nearest())


def player_style_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster players into four styles by their per-game averages."""
    player_stats = materialize(
        compute_player_averages(read_source(spark, sf_dir, "match_details"))
    )
    warehouse = Warehouse.fresh(spark)
    train_style_model(player_stats, warehouse)
    return assign_styles(player_stats, warehouse)
