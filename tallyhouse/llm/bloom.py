"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007), built with Spark.

A key of level `n` is stored as the `n` entries (key, 1) to (key, n), and queried by probing
successive levels until an entry is missing. A level is therefore never underestimated, and is
overestimated by one at the usual Bloom filter false positive rate. All bits of an entry are in one
64-bit cell, and all entries of a key are in one slice of the filter.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import Batches, map_partitions
from tallyhouse.llm.hashing import combine_hashes
from tallyhouse.llm.lists import to_unsigned

MAX_BYTES = 128 * 1024 * 1024
SLICES = 256

_MIN_CELLS_PER_SLICE = 256
_BITS_SET_PER_ENTRY = 4


@dataclass(frozen=True)
class LevelFilter:
    """A log-frequency Bloom filter, stored as one row of 64-bit cells per slice."""

    cells: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "LevelFilter":
        """Create an empty filter with `width` cells per slice."""
        return cls(np.zeros((SLICES, width), np.uint64))

    def add(self, keys: np.ndarray, levels: np.ndarray) -> None:
        """Insert each key with its level."""
        for level in range(1, levels.max(initial=0) + 1):
            indices, masks = _get_cells_and_masks(
                keys[levels >= level], level, self.cells.shape[1]
            )
            np.bitwise_or.at(self.cells.ravel(), indices, masks)

    def holds(self, keys: np.ndarray, level: int = 1) -> np.ndarray:
        """Test whether each key has at least `level`. False positives are possible."""
        indices, masks = _get_cells_and_masks(keys, level, self.cells.shape[1])
        return self.cells.take(indices) & masks == masks

    def levels(self, keys: np.ndarray, highest: int) -> np.ndarray:
        """Estimate each key's level (0 if absent), assuming none was stored above `highest`."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels = np.zeros(len(unique_keys), np.int64)
        candidates = np.arange(len(unique_keys))
        for level in range(1, highest + 1):
            candidates = candidates[self.holds(unique_keys[candidates], level)]
            levels[candidates] = level
        return levels[inverse]


def max_filter_entries(bits_per_entry: int) -> int:
    """Return the capacity of a `MAX_BYTES` filter at the given bits per entry."""
    return MAX_BYTES * 8 // bits_per_entry


def slice_width(num_entries: int, bits_per_entry: int) -> int:
    """Return the cells per slice needed for `num_entries`, capped at the maximum filter size."""
    num_bits = min(num_entries, max_filter_entries(bits_per_entry)) * bits_per_entry
    return max(math.ceil(num_bits / 64 / SLICES), _MIN_CELLS_PER_SLICE)


def build_filter(rows: DataFrame, num_entries: int, bits_per_entry: int) -> LevelFilter:
    """Build a filter of at most `MAX_BYTES` from (`key`, `level`) rows.

    `num_entries` is the sum of the levels. Each task emits only its non-empty slices, so the
    shuffle is smallest when the input is clustered by `key` modulo `SLICES`.
    """
    width = slice_width(num_entries, bits_per_entry)

    def build_partial_filter(batches: Batches) -> Iterator[tuple]:
        partial_filter = LevelFilter.empty(width)
        for batch in batches:
            partial_filter.add(to_unsigned(batch["key"]), batch["level"].to_numpy())
        for slice_id in np.flatnonzero(partial_filter.cells.any(axis=1)).tolist():
            yield [slice_id], [partial_filter.cells[slice_id].tobytes()]

    def merge_slices(batches: Batches) -> Iterator[tuple]:
        merged = defaultdict(lambda: np.zeros(width, np.uint64))
        for batch in batches:
            for slice_id, cells in zip(
                batch["slice"].to_pylist(), batch["cells"], strict=True
            ):
                merged[slice_id] |= np.frombuffer(cells.as_buffer(), np.uint64)
        for slice_id, cells in merged.items():
            yield [slice_id], [cells.tobytes()]

    schema = "slice int, cells binary"
    slices_df = map_partitions(
        rows.select("key", "level"), build_partial_filter, schema
    ).repartition("slice")
    all_cells = np.zeros((SLICES, width), np.uint64)
    for slice_id, cells in map_partitions(
        slices_df, merge_slices, schema
    ).toLocalIterator(True):
        all_cells[slice_id] = np.frombuffer(cells, np.uint64)
    return LevelFilter(all_cells)


def _get_cells_and_masks(
    keys: np.ndarray, level: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat cell index and bitmask of each (key, `level`) entry."""
    hashes = combine_hashes(keys, level)
    indices = keys % SLICES * width + ((hashes >> 32) * width >> 32)
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_SET_PER_ENTRY, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return indices.view(np.int64), masks
