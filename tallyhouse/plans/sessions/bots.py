"""Unsupervised detection of IP addresses that behave like crawlers or monitors.

Nearly all IPs belong to humans, so quantiles across IPs describe normal behaviour regardless of how
much traffic the few bots generate. An IP is flagged if any of its signals is far above that baseline.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import millis_between
from tallyhouse.learning.store import ModelStore
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.plans.sessions.messages import decode_events
from tallyhouse.plans.sessions.reports import (
    summarize_host_totals,
    aggregate_host_totals,
)
from tallyhouse.plans.sessions.visits import (
    IP_HOST_SESSIONIZER,
    sessions_batch_backfill,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch, materialize
from tallyhouse.sources.warehouse import Warehouse

MODEL_NAME = "normal_sessions"

# Bots return constantly, never pause, fetch in bulk, or poll one page. Each signal is at least 1.
SIGNALS = (
    "total_sessions",
    "longest_session_minutes",
    "largest_session_hits",
    "hits_per_page",
)
BOT_SCORE_THRESHOLD = 3.0


@dataclass(frozen=True)
class SignalBaseline:
    """Log-scale median and spread (95th percentile minus median) of each signal."""

    medians: Mapping[str, float]
    spreads: Mapping[str, float]

    def strongest_signal(self) -> Column:
        """Return a struct of the highest `score`, in spreads above the median, and its `signal`."""
        scores = [
            F.struct(
                ((F.log(name) - median) / self.spreads[name]).alias("score"),
                F.lit(name).alias("signal"),
            )
            for name, median in self.medians.items()
        ]
        return F.array_max(F.array(*scores))


def build_ip_profiles(messages: DataFrame) -> DataFrame:
    """Build and materialize one row per IP with its `total_hits` and the `SIGNALS`."""
    with Scratch(messages.sparkSession) as scratch:
        events = filter_not_null(decode_events(messages), "ip")
        page = F.xxhash64("host", "url").alias("page")
        events = scratch.keep(events.select("ip", "host", "event_timestamp", page))
        sessions = IP_HOST_SESSIONIZER.sessions(events, {"hits": (F.sum, F.lit(1))})
        duration_minutes = (
            millis_between(F.col("session_start"), F.col("session_end")) / 60_000
        )
        profiles = sessions.groupBy("ip").agg(
            F.sum("hits").alias("total_hits"),
            F.count("*").alias("total_sessions"),
            F.max(duration_minutes).alias("longest_session_minutes"),
            F.max("hits").alias("largest_session_hits"),
        )
        page_stats = events.groupBy("ip").agg(
            (F.count("*") / F.count_distinct("page")).alias("hits_per_page")
        )
        return materialize(profiles.join(page_stats, "ip"))


def fit_signal_baseline(profiles: DataFrame, warehouse: Warehouse) -> None:
    """Fit a `SignalBaseline` on the output of `build_ip_profiles` and save it."""
    signal_quantiles = profiles.agg(
        *(F.percentile_approx(F.log(name), [0.5, 0.95]) for name in SIGNALS)
    )
    medians, spreads = {}, {}
    for name, quantiles in zip(SIGNALS, signal_quantiles.first(), strict=True):
        median, p95 = quantiles or (0.0, 0.0)
        # Set a minimum spread so that twice the median is still normal for low-variance signals.
        medians[name], spreads[name] = median, max(p95 - median, math.log(2))
    ModelStore(warehouse, MODEL_NAME).save(SignalBaseline(medians, spreads))


def score_ip_profiles(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `anomaly_score`, `strongest_signal` and `is_bot` using the saved baseline."""
    strongest = (
        ModelStore(warehouse, MODEL_NAME).load(SignalBaseline).strongest_signal()
    )
    return profiles.withColumns(
        {
            "anomaly_score": strongest["score"],
            "strongest_signal": strongest["signal"],
            "is_bot": strongest["score"] > BOT_SCORE_THRESHOLD,
        }
    )


def exclude_bot_sessions(sessions: DataFrame, scored_ips: DataFrame) -> DataFrame:
    """Drop sessions from IPs that `score_ip_profiles` flagged as bots."""
    return lookup_join(
        sessions, scored_ips.where("is_bot").select("ip"), ["ip"], "anti"
    )


def session_bot_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a baseline of normal session behaviour, then score every IP and flag bots."""
    profiles = build_ip_profiles(read_source(spark, sf_dir, "web_stream"))
    warehouse = Warehouse.fresh(spark)
    fit_signal_baseline(profiles, warehouse)
    return score_ip_profiles(profiles, warehouse)


def session_hosts_without_bots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the stored sessions per host, excluding IPs flagged as bots."""
    sessions = sessions_batch_backfill(spark, sf_dir)
    scored_ips = session_bot_detection(spark, sf_dir)
    return summarize_host_totals(
        aggregate_host_totals(exclude_bot_sessions(sessions, scored_ips))
    )
