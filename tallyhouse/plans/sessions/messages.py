"""Decoding of raw messages from the web traffic topic, for both batch and streaming input."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import parse_json_object
from tallyhouse.functions.times import (
    MESSAGE_TIMESTAMP_PATTERN,
    millis_between,
    parse_timestamp,
)
from tallyhouse.operators.rows import with_column_no_inline, filter_not_null
from tallyhouse.operators.running import with_max_before
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import materialize

# The expected fields of a message's JSON payload.
MESSAGE_PAYLOAD_SCHEMA = "ip string, event_time string, referrer string, host string, url string, geodata string"

# The maximum inactivity gap in a session, and how far out of order a streamed event may arrive.
SESSION_GAP = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=15)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON in `value` and add its fields, the parsed `event_timestamp` and a `status`.

    The status is `bad_json` if the value is not one complete JSON object, `bad_time` if its event
    time is not a valid timestamp in the expected format, and otherwise `ok`. Missing fields are null.
    """
    payload = parse_json_object(F.col("value").cast("string"), MESSAGE_PAYLOAD_SCHEMA)
    event_timestamp = parse_timestamp(
        F.col("message.event_time"), MESSAGE_TIMESTAMP_PATTERN
    )
    status = (
        F.when(F.isnull("message"), "bad_json")
        .when(F.isnull("event_timestamp"), "bad_time")
        .otherwise("ok")
    )
    parsed = with_column_no_inline(messages, "message", payload)
    return with_column_no_inline(parsed, "event_timestamp", event_timestamp).select(
        *messages.columns, status.alias("status"), "event_timestamp", "message.*"
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those with status `ok`."""
    return filter_not_null(decode_messages(messages), "event_timestamp")


def measure_lateness_by_partition(messages: DataFrame) -> DataFrame:
    """Measure how far events lag behind the maximum event time seen so far, per topic partition.

    Events `within_allowance` are always on time for the session stream, those `late_within_gap`
    are late but still accepted, and those `beyond_gap` may be dropped.
    """
    events = decode_events(messages).select(
        "topic_partition", "msg_id", "event_timestamp"
    )
    arrivals = with_max_before(
        materialize(events),
        ["topic_partition"],
        "msg_id",
        "event_timestamp",
        result="newest",
    )
    lateness_ms = F.greatest(
        millis_between(F.col("event_timestamp"), F.col("newest")), F.lit(0)
    )
    lag = F.col("lag")
    millisecond = timedelta(milliseconds=1)
    watermark_delay_ms = WATERMARK_DELAY // millisecond
    drop_threshold_ms = (WATERMARK_DELAY + SESSION_GAP) // millisecond
    return (
        arrivals.withColumn("lag", lateness_ms)
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(lag == 0).alias("in_order"),
            F.count_if((lag > 0) & (lag <= watermark_delay_ms)).alias(
                "within_allowance"
            ),
            F.count_if((lag > watermark_delay_ms) & (lag < drop_threshold_ms)).alias(
                "late_within_gap"
            ),
            F.count_if(lag >= drop_threshold_ms).alias("beyond_gap"),
            F.max(lag).alias("max_lag_millis"),
        )
    )


def message_lateness_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how far messages arrive out of order, to assess the stream's watermark delay."""
    return measure_lateness_by_partition(read_source(spark, sf_dir, "web_stream"))
