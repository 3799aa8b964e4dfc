"""Ragged arrays stored as flat values and offsets, for vectorised processing of row blocks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_TRUNCATED_HASH_BITS = 48
TRUNCATED_HASH_MASK = (1 << _TRUNCATED_HASH_BITS) - 1


@dataclass(frozen=True)
class Lists:
    """A ragged array in which list `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(cls, sizes: np.ndarray) -> "Lists":
        """Build the list 0, 1, ..., size - 1 for each size in `sizes`."""
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return cls(np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes), bounds)

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Build a list of UTF-8 bytes for each text; nulls become empty lists."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_arrow(cls, column: pa.Array) -> "Lists":
        """Convert from an Arrow list column; nulls become empty lists."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def for_each_value(self, per_list: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_list` once per value in the corresponding list."""
        return np.repeat(per_list, self.sizes())

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return self.for_each_value(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its list."""
        return np.arange(len(self.values)) - self.for_each_value(self.bounds[:-1])

    def holding(self, values: np.ndarray) -> "Lists":
        """Return lists with the same offsets and the given `values`."""
        return Lists(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list with a boolean mask."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value` within each list; for booleans, count the true entries."""
        is_nonempty = self.sizes() > 0
        nonempty_sums = np.add.reduceat(per_value, self.bounds[:-1][is_nonempty])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def tally(self) -> tuple["Lists", np.ndarray]:
        """Apply `TRUNCATED_HASH_MASK` and return each list's sorted distinct hashes and counts."""
        if len(self) > 1 << (64 - _TRUNCATED_HASH_BITS):
            raise ValueError(f"{len(self)} lists are too many for one block")
        packed_keys = (
            self.owners().astype(np.uint64) << _TRUNCATED_HASH_BITS
            | self.values & TRUNCATED_HASH_MASK
        )
        unique_keys, counts = np.unique(packed_keys, return_counts=True)
        list_indices = (unique_keys >> _TRUNCATED_HASH_BITS).astype(np.int64)
        bounds = np.searchsorted(list_indices, np.arange(len(self) + 1))
        return Lists(unique_keys & TRUNCATED_HASH_MASK, bounds), counts

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list column, with hashes as signed integers for Spark."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), to_signed(self.values)
        )


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret uint64 hashes as int64; return other dtypes unchanged."""
    return values.view(np.int64) if values.dtype == np.uint64 else values


def to_unsigned(column: pa.Array) -> np.ndarray:
    """Reinterpret an Arrow column of signed integers as uint64 hashes."""
    return column.to_numpy().view(np.uint64)
