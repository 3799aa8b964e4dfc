"""One-week-ahead forecast of daily hits per host.

Most hosts have too little traffic to estimate their own trend or weekly seasonality. Both are
fitted on total traffic, and the forecast is allocated to hosts by their recent traffic share.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.learning.store import ModelStore
from tallyhouse.plans.web.monthly import compute_daily_metrics
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "host_hits"
DAYS_PER_WEEK = 7
# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7
# Traffic is bursty, so the daily median, which minimizes absolute error, is below the mean.
MEDIAN_SHIFT = 0.7


def forecast_week(daily_hits: DataFrame, start_date: date) -> DataFrame:
    """Return `predicted_hits` per host and `forecast_date`, using history before `start_date`."""
    history = daily_hits.withColumn(
        "age", F.datediff(F.lit(start_date), "event_date")
    ).where("age > 0")
    hits_by_age = dict(history.groupBy("age").agg(F.sum("hits")).collect())
    min_age = min(hits_by_age, default=0)
    weighted_total = sum(
        hits * WEEKLY_DECAY ** ((age - min_age) / DAYS_PER_WEEK)
        for age, hits in hits_by_age.items()
    )
    weight = F.pow(F.lit(WEEKLY_DECAY), (F.col("age") - min_age) / DAYS_PER_WEEK)
    expected_hits = F.col("share") * F.col("overall_hits")
    return (
        history.groupBy("host")
        .agg((F.sum(F.col("hits") * weight) / (weighted_total or 1)).alias("share"))
        .select(
            "*",
            F.posexplode(F.lit(_forecast_total_hits(hits_by_age))).alias(
                "offset", "overall_hits"
            ),
        )
        .select(
            "host",
            F.date_add(F.lit(start_date), "offset").alias("forecast_date"),
            F.round(F.greatest(expected_hits - MEDIAN_SHIFT, F.lit(0.0)), 3).alias(
                "predicted_hits"
            ),
        )
    )


def backtest_week(
    daily_hits: DataFrame, warehouse: Warehouse, start_date: date
) -> DataFrame:
    """Compare a past week's forecast with actual hits and a seasonal naive (prior week) baseline.

    Saves the total absolute errors of the forecast and the baseline as a report.
    """
    day = F.col("event_date")
    stacked_dates = F.stack(
        F.lit(2), day, F.lit(True), F.date_add(day, DAYS_PER_WEEK), F.lit(False)
    )
    observed = (
        daily_hits.where(
            F.datediff(day, F.lit(start_date)).between(
                -DAYS_PER_WEEK, DAYS_PER_WEEK - 1
            )
        )
        .select("host", "hits", stacked_dates.alias("forecast_date", "is_actual"))
        .groupBy("host", "forecast_date")
        .agg(
            F.sum(F.when(F.col("is_actual"), F.col("hits"))).alias("actual_hits"),
            F.sum(F.when(~F.col("is_actual"), F.col("hits"))).alias("baseline_hits"),
        )
    )
    comparison = (
        forecast_week(daily_hits, start_date)
        .join(observed, ["host", "forecast_date"], "left")
        .fillna(0, ["actual_hits", "baseline_hits"])
    )
    errors = [
        sum_or_zero(F.abs(F.col(f"{prefix}_hits") - F.col("actual_hits"))).alias(
            f"{prefix}_error"
        )
        for prefix in ["predicted", "baseline"]
    ]
    ModelStore(warehouse, MODEL_NAME).report(comparison.agg(*errors).first().asDict())
    return comparison


def host_hits_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the week starting 2023-03-05 for every host and compare it with actual hits."""
    daily_hits = compute_daily_metrics(read_source(spark, sf_dir, "web_events")).drop(
        "unique_visitors"
    )
    return backtest_week(
        materialize(daily_hits), Warehouse.fresh(spark), date(2023, 3, 5)
    )


def _forecast_total_hits(hits_by_age: Mapping[int, int]) -> list[float]:
    """Forecast hits across all hosts for the next seven days from totals keyed by age in days.

    Uses every complete week of history. Falls back to the daily mean if there is no complete week,
    or repeats the last week if fewer than three weeks have hits.
    """
    max_age = max(hits_by_age, default=1)
    week_count = max_age // DAYS_PER_WEEK
    if not week_count:
        return [sum(hits_by_age.values()) / max_age] * DAYS_PER_WEEK
    daily_totals = np.array(
        [hits_by_age.get(age, 0) for age in range(week_count * DAYS_PER_WEEK, 0, -1)],
        dtype=float,
    )
    daily_totals = daily_totals.reshape(week_count, DAYS_PER_WEEK)
    weekly_totals = daily_totals.sum(axis=1)
    week_offsets = np.arange(-week_count, 0)
    has_hits = weekly_totals > 0
    if has_hits.sum() < 3:
        return daily_totals[-1].tolist()
    trend = _extrapolate_trend(week_offsets[has_hits], weekly_totals[has_hits])
    # Damp the trend by averaging it with the last week, since growth rarely continues at full rate.
    level = (weekly_totals[-1] + max(trend, 0)) / 2
    seasonality = np.median(
        daily_totals[has_hits] / weekly_totals[has_hits, None], axis=0
    )
    return (level * seasonality / (seasonality.sum() or 1)).tolist()


def _extrapolate_trend(week_offsets: np.ndarray, hits: np.ndarray) -> float:
    """Fit an exponentially weighted least-squares line to past weeks and extrapolate to week 0."""
    weights = WEEKLY_DECAY ** (week_offsets.max() - week_offsets)
    mean_offset, mean_hits = np.average([week_offsets, hits], axis=1, weights=weights)
    (variance, covariance), _ = np.cov(week_offsets, hits, aweights=weights, ddof=0)
    return mean_hits - mean_offset * covariance / variance if variance else mean_hits
