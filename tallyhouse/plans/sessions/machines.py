"""Supervised classification of client IPs as machines, trained on staff reviews.

`bots` detects high-volume outliers. Most machines send only a few hits, though, and are identified
by their request timing and the pages they request, which takes labelled examples to learn.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import time_bucket_index
from tallyhouse.learning.evaluation import evaluate_classifier
from tallyhouse.learning.linear import fit_logistic
from tallyhouse.learning.store import ModelStore
from tallyhouse.operators.rows import union_all, filter_not_null
from tallyhouse.plans.sessions.messages import SESSION_GAP, decode_events
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "machine_addresses"
SECONDS_PER_DAY = 86_400


def build_ip_features(messages: DataFrame) -> DataFrame:
    """Build and materialize one row of request and timing features per `ip`."""
    with Scratch(messages.sparkSession) as scratch:
        events = filter_not_null(decode_events(messages), "ip").select(
            "ip",
            F.xxhash64("host", "url").alias("page"),
            F.isnull("referrer").cast("int").alias("unreferred"),
            F.contains("referrer", "host")
            .eqNullSafe(False)
            .cast("int")
            .alias("from_outside"),
            time_bucket_index(F.col("event_timestamp"), 1).alias("second"),
        )
        events = scratch.keep(events)
        request_features = events.groupBy("ip").agg(
            F.log(F.count("*")).alias("log_hits"),
            F.log(F.count("*") / F.count_distinct("page")).alias("log_hits_per_page"),
            F.avg("unreferred").alias("unreferred_share"),
            F.max("from_outside").alias("came_from_outside"),
            _fraction_matching(
                F.col("second") % SECONDS_PER_DAY < SECONDS_PER_DAY / 4
            ).alias("night_share"),
        )
        return materialize(
            request_features.join(_build_timing_features(events), "ip").fillna(0)
        )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_machine` label for each reviewed `ip`."""
    latest_label = F.max_by("is_machine", F.struct("reviewed_on", "review_id")).alias(
        "is_machine"
    )
    return filter_not_null(reviews, "ip", "is_machine").groupBy("ip").agg(latest_label)


def predict_machines(
    messages: DataFrame, reviews: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train a classifier and return each IP's `machine_probability` and `is_machine` label, if any.

    20% of IPs are `held_out` from training. The model and its holdout metrics are saved.
    """
    features = build_ip_features(messages)
    store = ModelStore(warehouse, MODEL_NAME)
    held_out = F.pmod(F.xxhash64("ip"), F.lit(5)) == 0
    dataset = features.join(get_latest_labels(reviews), "ip", "left").withColumn(
        "held_out", held_out
    )
    training_set = dataset.where("is_machine IS NOT NULL AND NOT held_out")
    model = fit_logistic(training_set, features.drop("ip").columns, "is_machine")
    store.save(model)
    probability = model.probability().alias("machine_probability")
    scored = dataset.select("ip", probability, "is_machine", "held_out")
    holdout_set = scored.where("is_machine IS NOT NULL AND held_out")
    store.report(evaluate_classifier(holdout_set, "machine_probability", "is_machine"))
    return scored


def machine_address_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the reviewed IPs of both topics and predict each IP's machine probability."""
    messages = union_all(
        read_source(spark, sf_dir, name) for name in ["web_stream", "edge_stream"]
    )
    reviews = read_source(spark, sf_dir, "address_reviews")
    return predict_machines(messages, reviews, Warehouse.fresh(spark))


def _build_timing_features(events: DataFrame) -> DataFrame:
    """Build features from the gaps between each IP's active seconds, windowed by day."""
    daily_window = Window.partitionBy(
        "ip", F.expr(f"second DIV {SECONDS_PER_DAY}")
    ).orderBy("second")
    active_seconds = events.select("ip", "second").distinct()
    gaps = active_seconds.withColumn(
        "pause", F.col("second") - F.lag("second").over(daily_window)
    )
    gap = F.col("pause")
    count_weight = F.log1p(F.count("pause"))
    log_gap_in_session = F.when(gap <= SESSION_GAP.seconds, F.log(gap))
    return gaps.groupBy("ip").agg(
        F.avg(F.log(gap)).alias("log_pause"),
        (count_weight * F.exp(-2 * F.stddev(F.log(gap)))).alias("regularity"),
        (count_weight * F.exp(-2 * F.stddev(log_gap_in_session))).alias(
            "regularity_in_sessions"
        ),
        (count_weight * _fraction_matching(gap <= 2)).alias("haste"),
    )


def _fraction_matching(condition: Column) -> Column:
    return F.avg(condition.cast("int"))
