"""Churn prediction for recently active users, based on their activity dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning.evaluation import evaluate_classifier
from tallyhouse.learning.linear import LinearModel, fit_logistic
from tallyhouse.learning.store import ModelStore
from tallyhouse.plans.web.engagement import active_days
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "user_churn"
RECENT_DAYS, HORIZON_DAYS = 28, 14


def train_churn_model(users: DataFrame, warehouse: Warehouse, cutoff: date) -> None:
    """Fit and save the churn model on `active_days` output, using only dates before `cutoff`.

    Features are computed as of two weeks earlier, so the labels are fully observed by the cutoff.
    """
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    examples = _build_recent_user_features(users, train_cutoff).withColumn(
        "churned", is_churned(train_cutoff)
    )
    ModelStore(warehouse, MODEL_NAME).save(
        fit_logistic(examples, list(_feature_columns()), "churned")
    )


def score_churn(users: DataFrame, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return users active in the four weeks before `cutoff`, with their `churn_probability`."""
    model = ModelStore(warehouse, MODEL_NAME).load(LinearModel)
    probability = model.probability().alias("churn_probability")
    return _build_recent_user_features(users, cutoff).select(
        *users.columns, probability
    )


def is_churned(cutoff: date) -> Column:
    """Return the churn label: true if `days` has no date in the two weeks starting at `cutoff`."""
    horizon_end = cutoff + timedelta(days=HORIZON_DAYS - 1)
    return ~F.exists("days", lambda day: day.between(cutoff, horizon_end))


def user_churn_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on activity before 2023-02-26 and evaluate on the following two weeks."""
    users = materialize(
        active_days(read_source(spark, sf_dir, "web_events"), "user_id")
    )
    warehouse = Warehouse.fresh(spark)
    cutoff = date(2023, 2, 26)
    train_churn_model(users, warehouse, cutoff)
    scored = score_churn(users, warehouse, cutoff).select(
        "user_id", "churn_probability", is_churned(cutoff).alias("churned")
    )
    metrics = evaluate_classifier(scored, "churn_probability", "churned")
    ModelStore(warehouse, MODEL_NAME).report(metrics)
    return scored


def _build_recent_user_features(users: DataFrame, cutoff: date) -> DataFrame:
    ages = F.transform("days", lambda day: F.datediff(F.lit(cutoff), day))
    recent = users.withColumn(
        "ages", F.filter(ages, lambda age: age.between(1, RECENT_DAYS))
    )
    return recent.where(F.size("ages") > 0).withColumns(_feature_columns())


def _feature_columns() -> dict[str, Column]:
    """Build recency and frequency features from `ages`, the days since each recent active date."""
    min_age = F.array_min("ages")
    max_age = F.array_max("ages")
    visit_count = F.size("ages")
    daily_visit_rate = (visit_count - 1) / (max_age - min_age + 3)
    return {
        "silence": F.log(min_age),
        "tenure": F.log(max_age),
        "visits": F.log(visit_count),
        "visits_last_week": F.log1p(F.size(F.filter("ages", lambda age: age <= 7))),
        "visits_missed": (min_age - 1) * daily_visit_rate,
    }
