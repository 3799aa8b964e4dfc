"""Build web archive (WARC 1.1) records from pages, and read and write WARC files.

A record is stored as three binary columns that concatenate to its exact bytes: `warc_header`,
`http_header` and `payload`. Each header includes its terminating blank line.
"""

import gzip
import io
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Batches, map_partitions

RECORD_COLUMNS = ("warc_header", "http_header", "payload")
RECORDS_PER_FILE = 20_000

_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)

# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_response_records(pages: DataFrame, crawled_at: str) -> DataFrame:
    """Build a response record for each (`page_id`, `url`, `html`) row, with the ID as `precedence`.

    `crawled_at` is the record timestamp, such as `2024-01-01T00:00:00Z`. The ID is also stored in
    the `WARC-Page-ID` field. A null HTML, URL or ID is written as an empty string, and line breaks
    in URLs are percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    normalized_df = pages.select(
        F.col("page_id").cast("long").alias("precedence"),
        F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    http_header = build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    record_hash = F.md5(
        F.concat_ws(" ", F.lit(crawled_at), "precedence", "url", "digest")
    )
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    warc_header = build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.lit("response"),
            "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
            "WARC-Date": F.lit(crawled_at),
            "WARC-Target-URI": F.col("url"),
            "WARC-Page-ID": F.col("precedence"),
            "WARC-Payload-Digest": F.concat(
                F.lit("sha1:"), sha1_as_base32(F.col("digest"))
            ),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length("http_header") + F.length("payload"),
        },
    )
    records = normalized_df.withColumn("http_header", http_header).withColumn(
        "warc_header", warc_header
    )
    return records.select("precedence", *RECORD_COLUMNS)


def build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header with the given fields to bytes, writing nulls as empty strings."""
    lines = [
        F.concat_ws("", F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def get_header_field(header_col: str, field_name: str) -> Column:
    """Extract a field's value from `header_col`, or an empty string if the field is missing."""
    return F.regexp_extract(
        F.col(header_col).cast("string"), rf"(?i)\r\n{field_name}:[ \t]*([^\r]*)", 1
    )


def sha1_as_base32(hex_digest: Column) -> Column:
    """Convert a 40-digit hex SHA-1 digest to the Base32 encoding used in web archives."""
    chunks = (
        F.conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))
    return F.translate(digits, _SPARK_DIGITS, _BASE32)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to a new directory of gzip-compressed WARC files.

    Uses Spark's text writer, which copies bytes unchanged, with the record terminator as the line
    separator. The files therefore get Spark's atomic commit on any storage, as well as its file
    naming (`*.txt.gz`).
    """
    options = {"lineSep": _RECORD_END.decode(), "maxRecordsPerFile": RECORDS_PER_FILE}
    serialized_df = records.select(F.concat(*RECORD_COLUMNS).cast("string"))
    serialized_df.write.options(compression="gzip", **options).text(path)


def read_warc(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain or gzip-compressed WARC files, with file path and record index as `precedence`.

    Each task holds one raw file in memory and decompresses it record by record. A malformed or
    truncated file raises an error instead of silently dropping records.
    """

    def parse_batches(batches: Batches) -> Iterator[list]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record_index, record in enumerate(
                    parse_records(content.as_py(), path)
                ):
                    buffer.append(((path, record_index), *record))
                    if (
                        buffer_bytes := buffer_bytes + sum(map(len, record))
                    ) >= _BATCH_BYTES:
                        yield list(map(list, zip(*buffer, strict=True)))
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield list(map(list, zip(*buffer, strict=True)))

    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    )
    record_schema = ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    return map_partitions(
        files_df,
        parse_batches,
        f"precedence struct<file string, place long>, {record_schema}",
    )


def parse_records(content: bytes, path: str) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield (WARC header, HTTP header, payload) for each record; `path` is only used in errors."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while header := stream.readline():
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not (length_match and header.startswith(b"WARC/")):
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{path} holds a record that is cut off or has a wrong length"
            )
        http_header_end = (
            block.find(_RECORD_END) if _HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = (
            http_header_end + len(_RECORD_END) if http_header_end >= 0 else 0
        )
        yield header, block[:payload_start], block[payload_start:]
