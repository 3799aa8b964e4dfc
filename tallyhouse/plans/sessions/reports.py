"""Session reports. A session's size is its `num_events`; sessions of size 0 are included."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import two_decimal_mean
from tallyhouse.functions.text import parse_json_object, extract_url_host
from tallyhouse.functions.times import duration_literal, millis_between
from tallyhouse.operators.ranking import ranking_order
from tallyhouse.operators.rows import union_all, filter_not_null
from tallyhouse.plans.sessions.messages import SESSION_GAP, decode_events
from tallyhouse.plans.sessions.visits import (
    sessionize_by_ip_and_host,
    sessions_batch_backfill,
)
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize

SUBDOMAIN_PATTERN = "%.quillfen.example"
COMPARED_HOSTS = ("tavo.quillfen.example", "tavo.example", "miru.quillfen.example")

# An approximate quantile has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_avg_session_size(sessions: DataFrame, host_pattern: str) -> DataFrame:
    """Return one row with the mean session size on hosts matching a LIKE pattern (null if none)."""
    return sessions.where(F.col("host").like(host_pattern)).agg(_avg_session_size())


def compute_avg_session_size_per_visitor(
    sessions: DataFrame, host_pattern: str
) -> DataFrame:
    """Compute session, host and event counts and mean session size per IP, on matching hosts."""
    return (
        filter_not_null(sessions, "ip")
        .where(F.col("host").like(host_pattern))
        .groupBy("ip")
        .agg(
            _total_sessions(),
            F.count_distinct("host").alias("hosts"),
            _total_events(),
            _avg_session_size(),
        )
    )


def aggregate_host_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate per-host counts and min/max session sizes, which can be merged across batches."""
    return sessions.groupBy("host").agg(
        _total_sessions(),
        _total_events(),
        F.max("num_events").alias("max_events_in_session"),
        F.min("num_events").alias("min_events_in_session"),
    )


def summarize_host_totals(totals: DataFrame) -> DataFrame:
    """Replace the event total from `aggregate_host_totals` with the mean session size."""
    mean = two_decimal_mean(F.col("total_events"), F.col("total_sessions"))
    return totals.select(
        "host",
        "total_sessions",
        mean.alias("avg_events_per_session"),
        "max_events_in_session",
        "min_events_in_session",
    )


def compare_hosts(sessions: DataFrame, hosts: Sequence[str]) -> DataFrame:
    """Summarize session counts and sizes for each of `hosts`, ordered by descending mean size."""
    host_sessions = sessions.where(F.col("host").isin(list(hosts)))
    return summarize_host_totals(aggregate_host_totals(host_sessions)).orderBy(
        ranking_order("avg_events_per_session", "host")
    )


def compute_daily_host_stats(sessions: DataFrame) -> DataFrame:
    """Compute sessions, visitors, bounces and mean duration per host and session start date.

    A bounce has at most one page view. Duration is measured from the first event to the last.
    """
    last_event_time = F.col("session_end") - duration_literal(SESSION_GAP)
    duration_ms = millis_between(F.col("session_start"), last_event_time)
    return sessions.groupBy(
        "host", F.col("session_start").cast("date").alias("session_date")
    ).agg(
        _total_sessions(),
        _distinct_visitors(),
        _bounced_sessions(),
        (F.sum(duration_ms) / F.count("*") / 1000).alias("avg_duration_seconds"),
    )


def summarize_traffic_sources(events: DataFrame) -> DataFrame:
    """Count sessions and page views by host and the referring site of the session's first event."""
    referrer_host = extract_url_host(F.col("referrer"))
    source = (
        F.when(F.coalesce("referrer", F.lit("")) == "", "(direct)")
        .when(referrer_host == "", "(other)")
        .otherwise(referrer_host)
    )
    return (
        sessionize_by_ip_and_host(events, "referrer")
        .groupBy("host", source.alias("traffic_source"))
        .agg(_total_sessions(), _total_events())
    )


def build_country_report(events: DataFrame) -> DataFrame:
    """Compute sessions, visitors and mean size by the country of each session's first event."""
    country = parse_json_object(F.col("geodata"), "country string")["country"]
    return (
        sessionize_by_ip_and_host(events, "geodata")
        .groupBy(country.alias("country"))
        .agg(_total_sessions(), _distinct_visitors(), _avg_session_size())
    )


def estimate_session_size_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session sizes per host, using a mergeable quantile sketch."""
    percentiles = (50, 90, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("num_events", probabilities, QUANTILE_ACCURACY)
    return sessions.groupBy("host").agg(
        _total_sessions(),
        *(
            quantiles[index].alias(f"p{percentile}_events")
            for index, percentile in enumerate(percentiles)
        ),
    )


def compare_gaps(events: DataFrame, gap_minutes: Sequence[int]) -> DataFrame:
    """Compute the session count, bounce count and mean session size for each inactivity gap."""
    events = materialize(events.select("ip", "host", "url", "event_timestamp"))
    return union_all(
        sessionize_by_ip_and_host(events, gap=timedelta(minutes=minutes)).agg(
            F.lit(minutes).alias("gap_minutes"),
            _total_sessions(),
            _bounced_sessions(),
            _avg_session_size(),
        )
        for minutes in gap_minutes
    )


def reconcile_sessions_by_host(streamed: DataFrame, complete: DataFrame) -> DataFrame:
    """Return hosts whose session or page view counts differ between `streamed` and `complete`."""
    combined = union_all(
        sessions.select("host", "num_events", F.lit(is_streamed).alias("streamed"))
        for sessions, is_streamed in [(streamed, True), (complete, False)]
    )
    signed_events = F.when(F.col("streamed"), -1).otherwise(1) * F.col("num_events")
    return (
        combined.groupBy("host")
        .agg(
            F.count_if("streamed").alias("streamed_sessions"),
            F.count_if(~F.col("streamed")).alias("complete_sessions"),
            F.sum(signed_events).alias("missing_events"),
        )
        .where("streamed_sessions != complete_sessions OR missing_events != 0")
    )


def session_average_for_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the mean session size on one domain's subdomains, from the stored sessions."""
    return compute_avg_session_size(
        sessions_batch_backfill(spark, sf_dir), SUBDOMAIN_PATTERN
    )


def session_host_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the stored sessions of three hosts."""
    return compare_hosts(sessions_batch_backfill(spark, sf_dir), COMPARED_HOSTS)


def session_average_per_visitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each visitor's mean session size on one domain's subdomains."""
    return compute_avg_session_size_per_visitor(
        sessionize_by_ip_and_host(_events(spark, sf_dir)), SUBDOMAIN_PATTERN
    )


def session_daily_host_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report sessions, visitors, bounces and mean duration per host and day."""
    return compute_daily_host_stats(sessionize_by_ip_and_host(_events(spark, sf_dir)))


def session_traffic_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each host's sessions to the sites that referred them."""
    return summarize_traffic_sources(_events(spark, sf_dir))


def session_country_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break sessions down by country."""
    return build_country_report(_events(spark, sf_dir))


def session_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate session size percentiles per host, to show the skew that the mean hides."""
    return estimate_session_size_quantiles(
        sessionize_by_ip_and_host(_events(spark, sf_dir))
    )


def session_gap_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how sensitive the session metrics are to the five-minute inactivity gap."""
    return compare_gaps(_events(spark, sf_dir), gap_minutes=[1, 5, 15, 30])


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decode_events(read_source(spark, sf_dir, "web_stream"))


def _total_sessions() -> Column:
    return F.count("*").alias("total_sessions")


def _total_events() -> Column:
    return F.sum("num_events").alias("total_events")


def _distinct_visitors() -> Column:
    return F.count_distinct("ip").alias("visitors")


def _bounced_sessions() -> Column:
    return F.count_if(F.col("num_events") <= 1).alias("bounced_sessions")


def _avg_session_size() -> Column:
    return two_decimal_mean(F.sum("num_events"), F.count("*")).alias(
        "avg_events_per_session"
    )
