"""Utilities for running vectorized kernels in Spark tasks on size-bounded blocks.

Arrow batches are split by row count, so their size depends on document length. Splitting them
again by bytes keeps working arrays within the CPU cache, unless a single text is larger than that.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.lists import Lists, to_signed

BLOCK_BYTES = 512 * 1024
_BYTES_PER_ROW = 1024
_CONCAT_BATCH_VALUES = 2_000_000

Batches = Iterator[pa.RecordBatch]

# A column returned by a kernel. A tuple holds the fields of a struct.
Values = np.ndarray | Lists | pa.Array | list | tuple


def make_text_udf(
    kernel: Callable[..., Values], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` block by block, sized by the first column."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[block] for column in columns))
            for block in blocks(columns[0])
        )
        return pa.concat_arrays([_to_arrow(result, arrow_type) for result in results])

    return F.arrow_udf(apply_kernel, spark_type)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Batches], Iterable[Sequence[Values]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `kernel` to each partition's batches. It must yield columns in `schema_ddl` order.

    Batches with a `text` column are split into blocks first.
    """
    spark_schema = DataType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_schema)
    has_text = "text" in df.columns

    def process_partition(batches: Batches) -> Batches:
        if has_text:
            batches = (
                batch[block] for batch in batches for block in blocks(batch["text"])
            )
        for result in kernel(batches):
            yield pa.record_batch(
                list(map(_to_arrow, result, schema.types)), schema=schema
            )

    return df.mapInArrow(process_partition, spark_schema)


def blocks(column: pa.Array, block_size: int = BLOCK_BYTES) -> list[slice]:
    """Return consecutive row slices of about `block_size` text bytes or array elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_sizes = (
        length_fn(column).fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    return find_equal_runs((np.cumsum(row_sizes) - row_sizes) // block_size)


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def concat_block_results(
    results: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate per-block parallel arrays into large batches for map-side aggregation."""
    pending, num_values = [], 0
    for arrays in results:
        pending.append(arrays)
        if (num_values := num_values + len(arrays[0])) >= _CONCAT_BATCH_VALUES:
            yield list(map(np.concatenate, zip(*pending, strict=True)))
            pending, num_values = [], 0
    if pending:
        yield list(map(np.concatenate, zip(*pending, strict=True)))


def _to_arrow(values: Values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, tuple):
        fields = [
            _to_arrow(child, field.type)
            for child, field in zip(values, kind, strict=True)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(kind))
    if isinstance(values, Lists):
        return values.to_arrow().cast(kind)
    if isinstance(values, np.ndarray):
        return pa.array(to_signed(values)).cast(kind)
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
