"""Predict a film's rating from the historical ratings of its cast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.learning.linear import LinearModel, fit_linear
from tallyhouse.learning.store import ModelStore
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "film_rating"
LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
# Pseudo-count for smoothing an actor's mean rating, so that a single high rating cannot dominate.
PRIOR_FILMS = 2


def build_film_features(credits: DataFrame) -> DataFrame:
    """Return one row per film and year with `cast_size`, `actual_rating` and two features.

    The features use only years before the film's year. Each actor's mean rating has a shrinkage
    weight that starts at 0 and approaches 1 as ratings accumulate. `evidence` averages these
    weights over the cast, and `record` averages each actor's mean rating times its weight.
    """
    with Scratch(credits.sparkSession) as scratch:
        roles = scratch.keep(
            filter_not_null(credits, "year")
            .groupBy("actorid", "year", "filmid")
            .agg(F.sum("rating").alias("points"), F.count("rating").alias("rated"))
        )
        actor_window = Window.partitionBy("actorid").orderBy("year")
        prior_years = actor_window.rowsBetween(Window.unboundedPreceding, -1)
        rating_sum = F.coalesce(
            F.sum(F.sum("points")).over(prior_years).cast("double"), F.lit(0.0)
        )
        rating_count = F.coalesce(F.sum(F.sum("rated")).over(prior_years), F.lit(0))
        actor_features = roles.groupBy("actorid", "year").agg(
            (rating_sum / (rating_count + PRIOR_FILMS)).alias("record"),
            (rating_count / (rating_count + PRIOR_FILMS)).alias("evidence"),
        )
        return materialize(
            salted_join(roles, actor_features, ["actorid", "year"])
            .groupBy("filmid", "year")
            .agg(
                F.count("*").alias("cast_size"),
                F.try_divide(F.sum("points").cast("double"), F.sum("rated")).alias(
                    "actual_rating"
                ),
                F.avg("record").alias("record"),
                F.avg("evidence").alias("evidence"),
            )
        )


def train_rating_model(
    features: DataFrame, warehouse: Warehouse, before_year: int
) -> None:
    """Fit and save the model using the features of rated films released before `before_year`."""
    training_set = filter_not_null(features, "actual_rating").where(
        F.col("year") < before_year
    )
    midpoint = (LOWEST_RATING + HIGHEST_RATING) / 2
    model = fit_linear(
        training_set, ["record", "evidence"], "actual_rating", default=midpoint
    )
    ModelStore(warehouse, MODEL_NAME).save(model)


def predict_ratings(features: DataFrame, warehouse: Warehouse, year: int) -> DataFrame:
    """Score the films of `year` with the saved model and return predicted and actual ratings."""
    prediction = ModelStore(warehouse, MODEL_NAME).load(LinearModel).value()
    clamped_rating = F.least(
        F.greatest(prediction, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
    )
    return features.where(F.col("year") == year).select(
        "filmid", "cast_size", clamped_rating.alias("predicted_rating"), "actual_rating"
    )


def film_rating_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on films before 2023, predict ratings for 2023, and report the RMSE."""
    features = build_film_features(read_source(spark, sf_dir, "actor_films"))
    warehouse = Warehouse.fresh(spark)
    train_rating_model(features, warehouse, before_year=2023)
    predictions = predict_ratings(features, warehouse, year=2023)
    error = F.col("predicted_rating") - F.col("actual_rating")
    metrics = predictions.agg(
        F.count(error).alias("films"), F.sqrt(F.avg(error**2)).alias("rmse")
    )
    ModelStore(warehouse, MODEL_NAME).report(metrics.first().asDict())
    return predictions
