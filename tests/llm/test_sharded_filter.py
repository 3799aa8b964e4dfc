"""Test sharded filter level lookups against a reference dictionary."""

import random

import pytest

from tallyhouse.llm import sharded_filter
from tallyhouse.llm.sharded_filter import ShardedFilter
from tallyhouse.session import scoped_settings
from tallyhouse.sources.scratch import Scratch


@pytest.mark.parametrize(("stored", "asking"), [(2000, 60), (0, 60), (2000, 0)])
def test_lookup_returns_key_levels_for_each_row(spark, monkeypatch, stored, asking):
    monkeypatch.setattr(sharded_filter, "KEYS_PER_BATCH", 3000)
    rng = random.Random(1)
    keys = [
        0,
        -1,
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(3000)),
    ]
    levels = {key: rng.randint(1, 9) for key in keys[:stored]}
    edge_cases = [None, [], [], [], keys, [keys[0]] * 5000]
    queries = [*edge_cases, *(rng.choices(keys, k=size) for size in range(60))][:asking]

    levels_df = spark.createDataFrame(list(levels.items()), "key long, level int")
    queries_df = spark.createDataFrame(
        list(enumerate(queries)), "batch long, wanted array<long>"
    )
    level_filter = ShardedFilter(levels_df, sum(levels.values()), 9, bits_per_entry=64)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with Scratch(spark) as scratch, scoped_settings(spark, small_batch_conf):
        result = sorted(
            map(
                tuple, level_filter.with_levels(queries_df, "wanted", scratch).collect()
            )
        )
    assert result == [
        (n, [levels.get(key, 0) for key in query_keys or []])
        for n, query_keys in enumerate(queries)
    ]


def test_shard_size_stays_bounded_for_large_filters(spark):
    num_entries = 10**12
    num_shards = ShardedFilter(spark.range(0), num_entries, 9, bits_per_entry=10).shards
    assert num_entries * 10 / 8 / num_shards <= sharded_filter.SHARD_BYTES
