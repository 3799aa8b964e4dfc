"""A log-frequency Bloom filter that is too large to broadcast, so keys are shuffled to its shards.

The filter is range-partitioned by key into shards of bounded size, each built and probed by one
task. A batch of rows sends each shard one request with an array of distinct keys, and receives an
array of levels in the same order. Each key therefore costs about nine bytes however often it
occurs in the batch, and hot keys cannot cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import bloom
from tallyhouse.llm.blocks import (
    Batches,
    blocks,
    find_equal_runs,
    concat_block_results,
    map_partitions,
)
from tallyhouse.llm.bloom import LevelFilter
from tallyhouse.llm.lists import Lists, to_unsigned
from tallyhouse.sources.scratch import Scratch

SHARD_BYTES = 16 * 1024 * 1024
KEYS_PER_BATCH = 4_000_000

_MIN_SHARDS = 256


@dataclass(frozen=True)
class ShardedFilter:
    """A sharded Bloom filter over `stored` (`key`, `level`) rows, whose levels sum to `entries`."""

    stored: DataFrame
    entries: int
    highest_level: int
    bits_per_entry: int

    @property
    def shards(self) -> int:
        """The number of shards needed to keep each within `SHARD_BYTES`, at least `_MIN_SHARDS`."""
        return max(
            math.ceil(self.entries * self.bits_per_entry / 8 / SHARD_BYTES), _MIN_SHARDS
        )

    def with_levels(
        self, rows: DataFrame, keys_col: str, scratch: Scratch
    ) -> DataFrame:
        """Replace each key in the array column `keys_col` with its level, or 0 if not found.

        Null arrays become empty arrays. The result reads from `scratch`.
        """
        passthrough = F.struct(
            *(name for name in rows.columns if name != keys_col)
        ).alias("others")
        requests = scratch.keep(
            _build_shard_requests(
                rows.select(passthrough, F.col(keys_col).alias("keys")), self.shards
            )
        )
        pending_rows = requests.where("shard IS NULL").select(
            "batch", "others", "places"
        )
        responses = self._answer(
            requests.where("shard IS NOT NULL").select("batch", "shard", "keys")
        )

        def gather_levels(batch_rows: pa.Table, batch_responses: pa.Table) -> pa.Table:
            levels = Lists.of_arrow(
                batch_responses.sort_by("shard")["levels"].combine_chunks()
            )
            key_indices = Lists.of_arrow(batch_rows["places"].combine_chunks())
            row_levels = key_indices.holding(
                levels.values[key_indices.values]
            ).to_arrow()
            return pa.table({"others": batch_rows["others"], "levels": row_levels})

        batches = pending_rows.groupBy("batch").cogroup(responses.groupBy("batch"))
        result = batches.applyInArrow(
            gather_levels, f"{_passthrough_schema(requests)}, levels array<tinyint>"
        )
        return result.select("others.*", F.col("levels").alias(keys_col))

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Look up the `levels` for each (`batch`, `shard`, `keys`) request."""
        width = bloom.slice_width(
            math.ceil(self.entries / self.shards), self.bits_per_entry
        )
        max_level = self.highest_level

        def build_and_probe(batches: Batches) -> Iterator[tuple]:
            shard = shard_filter = None
            for rows in (
                b[run]
                for b in batches
                for run in find_equal_runs(b["shard"].to_numpy())
            ):
                if rows["shard"][0].as_py() != shard:
                    shard = rows["shard"][0].as_py()
                    shard_filter = LevelFilter.empty(width)
                build_rows = rows[: rows["batch"].null_count]
                probe_rows = rows[rows["batch"].null_count :]
                shard_filter.add(
                    to_unsigned(build_rows["keys"].flatten()),
                    build_rows["levels"].flatten().to_numpy(),
                )
                keys = Lists.of_arrow(probe_rows["keys"])
                levels = shard_filter.levels(keys.values.view(np.uint64), max_level)
                yield probe_rows["batch"], probe_rows["shard"], keys.holding(levels)

        # Entries have a null batch and sort first, so each shard is built before requests stream in.
        combined = _pack_shard_entries(self.stored, self.shards).unionByName(
            requests, allowMissingColumns=True
        )
        ordered = combined.repartition("shard").sortWithinPartitions("shard", "batch")
        return map_partitions(
            ordered, build_and_probe, "batch long, shard int, levels array<tinyint>"
        )


def _build_shard_requests(rows: DataFrame, num_shards: int) -> DataFrame:
    """Build one request of distinct `keys` per `batch` and `shard`.

    Input rows are also emitted, with a null `shard` and with `places` indexing into the batch's
    distinct keys.
    """

    def split_batches(batches: Batches) -> Iterator[tuple]:
        bounded_batches = (
            b[block] for b in batches for block in blocks(b["keys"], KEYS_PER_BATCH)
        )
        for batch_id, batch in enumerate(bounded_batches):
            keys = Lists.of_arrow(batch["keys"])
            distinct_keys, key_indices = np.unique(
                keys.values.view(np.uint64), return_inverse=True
            )
            nulls = pa.nulls(len(batch))
            yield np.full(len(batch), batch_id), nulls, nulls, batch[
                "others"
            ], keys.holding(key_indices)
            shard_ids, shard_keys = _group_by_shard(distinct_keys, num_shards)
            nulls = pa.nulls(len(shard_keys))
            yield np.full(
                len(shard_keys), batch_id
            ), shard_ids, shard_keys, nulls, nulls

    schema = f"batch long, shard int, keys array<long>, {_passthrough_schema(rows)}, places array<int>"
    global_batch_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col(
        "batch"
    )
    return map_partitions(rows, split_batches, schema).withColumn(
        "batch", global_batch_id
    )


def _pack_shard_entries(entries: DataFrame, num_shards: int) -> DataFrame:
    """Pack (`key`, `level`) rows into `keys` and `levels` arrays per `shard`."""

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for keys, levels in concat_block_results(
            (to_unsigned(b["key"]), b["level"].to_numpy()) for b in batches
        ):
            order = np.argsort(keys)
            shard_ids, shard_keys = _group_by_shard(keys[order], num_shards)
            yield shard_ids, shard_keys, shard_keys.holding(levels[order])

    schema = "shard int, keys array<long>, levels array<tinyint>"
    return map_partitions(entries.select("key", "level"), pack_partition, schema)


def _group_by_shard(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, Lists]:
    """Range-partition `sorted_keys` and return the id and keys of each non-empty shard."""
    shard_ids, starts = np.unique(
        (sorted_keys >> 32) * num_shards >> 32, return_index=True
    )
    return shard_ids, Lists(sorted_keys, np.append(starts, len(sorted_keys)))


def _passthrough_schema(rows: DataFrame) -> str:
    return f"others {rows.schema['others'].dataType.simpleString()}"
