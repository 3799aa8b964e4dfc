"""Read and write CSV files with headers so that string values round-trip unchanged."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType, TimestampNTZType

from tallyhouse.operators.rows import union_all

log = logging.getLogger(__name__)

# Standard CSV: quotes inside a quoted field are doubled, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for schema inference, most specific first, with the regex their values must match.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d{1,15}|\d*\.\d+(?:[eE][+-]?\d+)?)",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?(?:Z| UTC)?)?",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or folder, taking column names from the header; empty strings become null.

    `schema` is a DDL string with the columns in any order. Without it, an extra pass infers types
    from all rows: timestamps become `timestamp_ntz` and all-null columns become strings. A
    malformed record fails the read.

    Files with multiline records are not splittable, so each is read by a single task. Unless
    `line_breaks` specifies whether there are any, a parallel scan identifies those files and the
    rest remain splittable. The scan is skipped if schema inference in single-line mode has already
    ruled out multiline records.
    """

    def build_reader(multiline: bool) -> DataFrameReader:
        strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
        return spark.read.options(**_CSV_OPTIONS, **strict_options, multiLine=multiline)

    def read_groups(groups: dict[bool, list[str]]) -> DataFrame:
        df = union_all(
            build_reader(multiline).csv(paths, read_schema)
            for multiline, paths in groups.items()
        )
        return df if schema else _with_inferred_types(df)

    read_schema = build_reader(True).csv(path).schema
    if schema is not None:
        declared = StructType.fromDDL(schema)
        if sorted(read_schema.names) != sorted(declared.names):
            raise ValueError(
                f"{path} has the columns {read_schema.names}, not {declared.names}"
            )
        read_schema = StructType([declared[name] for name in read_schema.names])
    if line_breaks is not None:
        return read_groups({line_breaks: [path]})
    single_line_df = None
    if schema is None:
        with unless_unreadable():
            single_line_df = read_groups({False: [path]})
            if can_detect_multiline_records(single_line_df):
                return single_line_df
    groups = _by_line_breaks(spark, path)
    return (
        read_groups(groups) if single_line_df is None or any(groups) else single_line_df
    )


def can_detect_multiline_records(df: DataFrame) -> bool:
    """Return whether reading all columns in single-line mode would fail on any multiline record.

    A line break before the last field leaves the record with too few fields. A break inside the
    last field leaves an unmatched quote on the final line, which cannot parse as a number, boolean
    or timestamp. Partition directories (`column=value`) invalidate this check because they append
    columns after the last field.
    """
    is_strict_type = isinstance(
        df.schema[-1].dataType, NumericType | BooleanType | TimestampNTZType
    )
    return is_strict_type and not any("=" in file for file in df.inputFiles())


@contextmanager
def unless_unreadable() -> Iterator[None]:
    """Suppress file read errors, such as those caused by multiline records, and log a warning."""
    try:
        yield
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        log.warning(
            "a CSV file cannot be read line by line; looking for line breaks in values"
        )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write `rows` to a new folder as CSV files compatible with `read_csv`."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    writer = rows.write.options(
        **_CSV_OPTIONS, quoteAll=True, timestampNTZFormat=timestamp_format
    )
    writer.csv(folder, timestampFormat=f"{timestamp_format}XXX")


def _by_line_breaks(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group files by whether they have multiline records (any line with an odd quote count)."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    per_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.bool_or(quote_count % 2 == 1))
    )
    groups = {}
    for file_uri, multiline in per_file.collect():
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))
        groups.setdefault(multiline, []).append(escaped_path)
    return groups if len(groups) > 1 else {any(groups): [path]}


def _with_inferred_types(df: DataFrame) -> DataFrame:
    def can_cast(column: Column, dtype: str) -> Column:
        if dtype == "int":
            # Use a range check: `try_cast` to int throws and catches an exception per 64-bit ID.
            number = column.try_cast("bigint")
            return F.coalesce(number.between(-(2**31), 2**31 - 1), F.lit(False))
        return column.try_cast(dtype).isNotNull()

    def all_match_type(column: Column, dtype: str) -> Column:
        matches = column.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z") & can_cast(
            column, dtype
        )
        return F.bool_and(F.when(column.isNotNull(), matches))

    def infer_type(column: Column) -> Column:
        candidates = (
            F.when(all_match_type(column, dtype), dtype) for dtype in _TYPE_PATTERNS
        )
        return F.coalesce(*candidates, F.lit("string"))

    columns = [df[index] for index in range(len(df.columns))]
    dtypes = df.agg(*map(infer_type, columns)).first()
    typed_columns = [
        column.cast(dtype) for column, dtype in zip(columns, dtypes, strict=True)
    ]
    return df.select(typed_columns).toDF(*df.columns)
