"""Approximate audience metrics from mergeable, bounded-size sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_start
from tallyhouse.operators.ranking import ranking_order
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.operators.skew import FREQUENCY_ERROR, frequent_values
from tallyhouse.plans.web.hits import filter_valid_hits
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
DAILY_SKETCH_BITS = 14
# Overlap uses inclusion-exclusion on three estimates, so each needs lower error: 0.2%, at 256 KB.
OVERLAP_SKETCH_BITS = 18

VISITOR_SKETCHES = TableSpec(
    "host_visitor_sketches",
    "month_start date, host string, event_date date, hits bigint, visitors binary",
    partition_by="month_start",
)


def store_visitor_sketches(
    events: DataFrame,
    warehouse: Warehouse,
    start: date | None = None,
    end: date | None = None,
) -> Table:
    """Store one visitor sketch per host and day, overwriting the range `start <= day < end`."""
    sketches = (
        filter_not_null(filter_valid_hits(events, start, end), "host")
        .groupBy("host", "event_date")
        .agg(
            F.count("*").alias("hits"),
            F.hll_sketch_agg("user_id", DAILY_SKETCH_BITS).alias("visitors"),
        )
        .withColumn("month_start", month_start("event_date"))
    )
    day = F.col("event_date")
    outside_range = (day < F.lit(start)) | (day >= F.lit(end))
    table = warehouse.table(VISITOR_SKETCHES)
    table.merge(
        sketches, lambda target, source: target.where(outside_range).unionByName(source)
    )
    return table


def estimate_monthly_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into exact hits and approximate distinct visitors per host and month."""
    return sketches.groupBy("month_start", "host").agg(
        F.sum("hits").alias("hits"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors"),
    )


def estimate_audience_overlap(events: DataFrame, top: int) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the `top` busiest hosts.

    Only the per-host sketches are joined, never user-level rows.
    """
    visits = filter_not_null(events, "host", "user_id")
    top_hosts = (
        visits.groupBy("host").count().orderBy(ranking_order("count", "host")).take(top)
    )
    hosts = [row.host for row in top_hosts]
    sketches = (
        visits.where(F.col("host").isin(hosts))
        .groupBy("host")
        .agg(F.hll_sketch_agg("user_id", OVERLAP_SKETCH_BITS).alias("users"))
    )
    pair_hosts = F.filter(
        F.lit(hosts).cast("array<string>"), lambda host: host > F.col("host_a")
    )
    pairs = (
        sketches.toDF("host_a", "users_a")
        .withColumn("host_b", F.explode(pair_hosts))
        .join(sketches.toDF("host_b", "users_b"), "host_b")
    )
    size_a = F.hll_sketch_estimate("users_a")
    size_b = F.hll_sketch_estimate("users_b")
    union_size = F.hll_sketch_estimate(F.hll_union("users_a", "users_b"))
    overlap_size = F.greatest(
        F.lit(0), F.least(size_a + size_b - union_size, size_a, size_b)
    )
    return pairs.select(
        "host_a",
        "host_b",
        union_size.alias("approx_combined"),
        overlap_size.alias("approx_shared"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's non-null values that occur in approximately `share` or more of all rows.

    A single pass builds a frequent-items sketch per column, and only the sketches are shuffled.
    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("the sketch resolves shares from 0.001 to 1")
    min_count = F.col("total") * (share - FREQUENCY_ERROR)
    frequency_aggs = [
        F.struct(
            F.lit(name).alias("column_name"),
            frequent_values(F.col(name), int(2 / share))
            .cast("array<struct<key_value:string,approx_rows:bigint>>")
            .alias("commonest"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("total"), F.array(*frequency_aggs).alias("columns"))
        .select("total", F.inline("columns"))
        .select("total", "column_name", F.inline("commonest"))
        .where(F.col("key_value").isNotNull() & (F.col("approx_rows") >= min_count))
        .drop("total")
    )


def host_monthly_visitors_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily visitor sketches and estimate each host's monthly visitors from them."""
    events = read_source(spark, sf_dir, "web_events")
    return estimate_monthly_visitors(
        store_visitor_sketches(events, Warehouse.fresh(spark)).read()
    )


def host_audience_overlap_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pairwise visitor overlap between the 20 busiest hosts."""
    return estimate_audience_overlap(read_source(spark, sf_dir, "web_events"), top=20)


def hot_keys_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hosts, users and devices that account for at least 1% of all hits."""
    events = read_source(spark, sf_dir, "web_events")
    return find_frequent_values(events, ["host", "user_id", "device_id"], share=0.01)
