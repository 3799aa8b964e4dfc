"""A content-addressed web archive, which stores each distinct payload once.

An archive is a folder with three parts:

- `payloads`: WARC files with the full canonical record for each payload.
- `revisits`: WARC files with a revisit record for each later response with the same payload.
- `headers`: a table of every record's exact headers and its payload's content address (SHA-256).

Standard WARC tools can read `payloads` and `revisits`. Every original record can be reconstructed
from `payloads` and `headers`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.warc import (
    RECORD_COLUMNS,
    build_header_block,
    get_header_field,
    read_warc,
    write_warc,
)
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archive(records: DataFrame, path: str) -> None:
    """Write the output of `build_response_records` or `read_warc` as a new archive.

    Among records with the same payload, regardless of its size, the response with the lowest
    `precedence` is canonical. Nulls sort last, ties are broken by headers, and only one instance of
    a duplicate record can be canonical. Payloads with the same hash are compared byte by byte, and
    a hash collision raises an error. Empty input produces an empty archive.

    `records` is scanned three times, and only duplicate payloads are shuffled for aggregation.
    """
    spark = records.sparkSession
    hashed_records = records.select(
        "precedence", *RECORD_COLUMNS, _address().alias("address")
    )
    sort_key = F.struct(
        (get_header_field("warc_header", "WARC-Type") != "response").alias(
            "other_type"
        ),
        F.col("precedence").isNull().alias("unranked"),
        "precedence",
        "warc_header",
        "http_header",
        F.monotonically_increasing_id().alias("instance"),
    )
    with Scratch(spark) as scratch:
        candidates = scratch.keep(
            hashed_records.select("address", sort_key.alias("claim"))
        )
        groups = candidates.groupBy("address").agg(
            F.min("claim").alias("holder"), F.count("*")
        )
        duplicate_groups = scratch.keep(
            groups.toDF("address", "holder", "n").where("n > 1").drop("n")
        )
        headers = scratch.keep(
            lookup_join(candidates, duplicate_groups, ["address"]).select(
                "address",
                "claim.warc_header",
                "claim.http_header",
                F.expr("IF(claim != holder, holder.warc_header, NULL)").alias(
                    "revisited"
                ),
            )
        )
        write_warc(
            _select_canonical_records(hashed_records, duplicate_groups),
            files.join_path(path, "payloads"),
        )
        write_warc(_build_revisit_records(headers), files.join_path(path, "revisits"))
        is_revisit = F.col("revisited").isNotNull().alias("is_revisit")
        header_table = headers.select(
            "address", "warc_header", "http_header", is_revisit
        )
        header_table.write.parquet(files.join_path(path, "headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all original records. `revisits` is the canonical WARC header for duplicates, else null.

    Payloads are rehashed on read, so a corrupt or missing payload raises an error. The header
    table is written last, so an incomplete archive cannot be read.
    """
    headers = spark.read.parquet(files.join_path(path, "headers"))
    payloads = read_warc(spark, files.join_path(path, "payloads")).select(
        _address().alias("address"), "payload", F.col("warc_header").alias("holder")
    )
    missing_error = F.raise_error(
        F.concat(F.lit("the archive lacks the payload "), F.hex("address"))
    )
    return salted_join(headers, payloads, ["address"], "left").select(
        "warc_header",
        "http_header",
        F.coalesce("payload", missing_error).alias("payload"),
        F.when(F.col("is_revisit"), F.col("holder")).alias("revisits"),
    )


def _address() -> Column:
    return F.unhex(F.sha2("payload", 256))


def _select_canonical_records(
    hashed_records: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return the full canonical record for each content address."""
    unique_records, duplicates = (
        lookup_join(
            hashed_records, duplicate_groups.select("address"), ["address"], how
        )
        for how in ("anti", "semi")
    )
    collision_error = F.raise_error(
        F.concat(F.lit("two payloads have the address "), F.hex("address"))
    )
    payload = F.when(F.min("payload") == F.max("payload"), F.min("payload")).otherwise(
        collision_error
    )
    deduplicated = (
        duplicates.groupBy("address")
        .agg(payload.alias("payload"))
        .join(duplicate_groups, "address")
    )
    canonical_records = deduplicated.select(
        "holder.warc_header", "holder.http_header", "payload"
    )
    return unique_records.select(*RECORD_COLUMNS).union(canonical_records)


def _build_revisit_records(headers: DataFrame) -> DataFrame:
    """Build a revisit record with an empty payload for each non-canonical response."""
    copied_fields = [
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
    ]
    header = build_header_block(
        "WARC/1.1",
        {
            "WARC-Type": F.lit("revisit"),
            **{name: get_header_field("warc_header", name) for name in copied_fields},
            "WARC-Profile": F.lit(_IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": get_header_field("revisited", "WARC-Record-ID"),
            "WARC-Refers-To-Target-URI": get_header_field(
                "revisited", "WARC-Target-URI"
            ),
            "WARC-Refers-To-Date": get_header_field("revisited", "WARC-Date"),
            "Content-Type": get_header_field("warc_header", "Content-Type"),
            "Content-Length": F.length("http_header"),
        },
    )
    is_response = get_header_field("warc_header", "WARC-Type") == "response"
    return headers.where(F.col("revisited").isNotNull() & is_response).select(
        header.alias("warc_header"), "http_header", F.lit(b"").alias("payload")
    )
