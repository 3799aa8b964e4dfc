"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import datelists, numbers, text, times
from tallyhouse.plans.actors.snapshots import LOWEST_QUALITY, QUALITY_TIERS
from tests.datasets import INVALID_LOG_TIMESTAMPS, create_dataframe


def evaluate_expression(spark, expression, values, schema="value string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_dataframe(spark, rows, schema).select(expression).collect()
    ]


def test_log_timestamps_must_be_valid_and_match_the_exact_format(spark):
    parsed_col = times.parse_timestamp(F.col("value"), times.LOG_TIMESTAMP_PATTERN)
    assert set(evaluate_expression(spark, parsed_col, INVALID_LOG_TIMESTAMPS)) == {None}
    assert evaluate_expression(
        spark, parsed_col, ["2024-02-29 23:59:59.5", "2023-03-12 02:30:00.000001"]
    ) == [
        datetime(2024, 2, 29, 23, 59, 59, 500_000),
        datetime(2023, 3, 12, 2, 30, 0, 1),
    ]


def test_instant_conversion_round_trips_in_any_time_zone(spark):
    dst_gap = datetime(2023, 3, 12, 2, 30, 0, 1)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    values = [dst_gap, dst_overlap, datetime(1969, 1, 1), datetime.min, datetime.max]
    timestamp_col = F.col("value")
    is_unchanged = times.from_instant(times.to_instant(timestamp_col)) == timestamp_col
    assert all(evaluate_expression(spark, is_unchanged, values, "value timestamp_ntz"))
    seconds_col = F.unix_seconds(times.to_instant(timestamp_col))
    assert evaluate_expression(
        spark, seconds_col, [datetime.min], "value timestamp_ntz"
    ) == [86_400]


def test_mean_rounds_half_up_to_two_decimals_without_double_rounding(spark):
    mean_col = numbers.two_decimal_mean(F.col("total"), F.col("n"))
    totals_and_counts = [(201, 200), (202, 201), (2**62, 2**61), (0, 0)]
    expected = [Decimal("1.01"), Decimal("1.00"), Decimal("2.00"), None]
    assert (
        evaluate_expression(
            spark, mean_col, totals_and_counts, "total bigint, n bigint"
        )
        == expected
    )


def test_mean_equal_to_threshold_gets_the_lower_tier(spark):
    tier_col = numbers.classify_mean_tier(
        F.col("total"), F.col("n"), QUALITY_TIERS, LOWEST_QUALITY
    )
    totals_and_counts = [
        (Decimal(total), 3) for total in ["24.1", "24.0", "21.0", "18.0"]
    ] + [(None, 0)]
    tiers = evaluate_expression(
        spark, tier_col, totals_and_counts, "total decimal(3,1), n bigint"
    )
    assert tiers == ["star", "good", "average", "bad", "bad"]


def test_null_date_lists_are_treated_as_empty(spark):
    null_dates_col = F.lit(None).cast("array<date>")
    dates_col = F.lit([date(2023, 2, 3), date(2022, 12, 31)])
    result_df = spark.range(3).select(
        datelists.to_date_keys(null_dates_col),
        datelists.to_date_keys(dates_col),
        datelists.union_date_lists(F.when(F.col("id") > 0, dates_col)),
    )
    assert tuple(result_df.first()) == (
        [],
        [20221231, 20230203],
        [date(2022, 12, 31), date(2023, 2, 3)],
    )


def test_json_must_be_one_complete_object(spark):
    # Synthetic, intentionally malformed payloads.
    invalid_payloads = ['{"a":"1"', '{"a":"1"} x', '{"a":"1"}{"a":"2"}', '[{"a":"1"}]']
    invalid_payloads += ["{'a':'1'}", '{"a":"\\q"}']
    parsed_col = text.parse_json_object(F.col("value"), "a string")
    assert set(
        evaluate_expression(spark, parsed_col, [*invalid_payloads, "null", "", None])
    ) == {None}
    valid_rows = evaluate_expression(
        spark, parsed_col, [' {"b":{"a":"inner"},"a":"\\u00e9"} ', "{}"]
    )
    assert [tuple(row) for row in valid_rows] == [("é",), (None,)]


def test_long_csv_fields_are_parsed_without_truncation(spark):
    long_text = 'say "hi", ' * 20_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    fields_col = F.transform(text.split_csv_line(F.col("value"), 3), text.csv_value)
    lines = [f' a ,{quoted},""', "a,b", 'a,"b"c,d']
    assert evaluate_expression(spark, fields_col, lines) == [
        [" a ", long_text, None],
        None,
        None,
    ]
