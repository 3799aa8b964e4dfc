"""Tests that skew handling changes how rows are partitioned without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.merge import take_incoming, upsert
from tallyhouse.operators.running import with_max_before
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.session import scoped_settings
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.datasets import create_dataframe


def create_skewed_df(spark, schema, hot_key, seed):
    rng = random.Random(seed)
    keys = [hot_key] * 60 + [None] * 20 + [rng.randrange(30) for _ in range(100)]
    return create_dataframe(spark, [(key, rng.randrange(3)) for key in keys], schema)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_a_plain_join(spark, at_scale, how):
    left_df = create_skewed_df(spark, "key bigint, a int", hot_key=3, seed=1)
    right_df = create_dataframe(
        spark, [(key, 1) for key in [None, 3, *range(15)]], "key int, b int"
    )
    assert len(find_hot_keys(left_df, ["key"]).lanes) == 2
    joined_df = joins.salted_join(left_df, right_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("right_hot_key", [3, 4])
def test_grid_join_equals_a_plain_join(spark, at_scale, right_hot_key):
    left_df = create_skewed_df(spark, "key int, a int", hot_key=3, seed=1)
    right_df = create_skewed_df(spark, "key int, b int", right_hot_key, seed=2)
    assert collect_sorted_rows(
        joins.grid_join(left_df, right_df, ["key"])
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


@pytest.mark.parametrize("listed", [0, 500])
def test_key_filters_return_same_rows_for_any_in_list_threshold(
    spark, at_scale, monkeypatch, listed
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed)
    df = create_skewed_df(spark, "key int, a int", hot_key=3, seed=1)
    filter_keys_df = create_dataframe(spark, [(None,), (3,), (3,), (7,)], "key int")
    assert collect_sorted_rows(
        joins.rows_among(df, filter_keys_df, "key")
    ) == collect_sorted_rows(df.where("key IN (3, 7)"))
    non_skewed_df, skewed_df = joins.split_by_key_size(df, ["key"])
    assert collect_sorted_rows(non_skewed_df) == collect_sorted_rows(
        df.where("key != 3")
    )
    assert collect_sorted_rows(skewed_df) == collect_sorted_rows(
        df.where("key = 3 OR key IS NULL")
    )


def test_duplicate_rows_are_distributed_across_salt_buckets(spark, at_scale):
    duplicates_df = spark.range(0, 3200, numPartitions=32).select(
        F.lit("same").alias("key")
    )
    duplicates_df = duplicates_df.withColumn(
        "cannot_be_hashed", F.create_map("key", "key")
    )
    salt_counts_df = (
        find_hot_keys(duplicates_df, ["key"])
        .scatter(duplicates_df, "lane")
        .groupBy("lane")
        .count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 400


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, monkeypatch
):
    fact_df = spark.range(10)
    lookup_df = spark.range(100).withColumn("name", F.lit("x" * 100))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(fact_df, lookup_df, ["id"])
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(fact_df, lookup_df, ["id"])
        )


def test_upsert_updates_only_specified_columns_even_to_null(spark):
    schema = "id int, name string, score int"
    target_df = create_dataframe(
        spark, [(1, "kept", 1), (2, None, 2), (3, "old", 3)], schema
    )
    incoming_df = create_dataframe(
        spark, [(2, "new", 20), (3, "new", None), (4, None, None)], schema
    )
    merged_df = upsert(target_df, incoming_df, ["id"], {"score": take_incoming})
    assert collect_sorted_rows(merged_df) == [
        (1, "kept", 1),
        (2, None, 20),
        (3, "old", None),
        (4, None, None),
    ]


def test_running_maximum_equals_a_sequential_scan(spark):
    rng = random.Random(3)
    positions = sorted(rng.sample(range(-300, 300), 200))
    rows = [
        (rng.choice([None, 1, 1]), pos, pos + rng.randrange(60)) for pos in positions
    ]
    expected = [
        (
            pos,
            max(
                (
                    value
                    for other_key, other_pos, value in rows
                    if other_key == key and other_pos < pos
                ),
                default=None,
            ),
        )
        for key, pos, _ in rows
    ]
    df = create_dataframe(spark, rows, "key int, at bigint, value int")
    result_df = with_max_before(df, ["key"], "at", "value", "before", block_bits=(2, 3))
    assert collect_sorted_rows(result_df, "at", "before") == expected
