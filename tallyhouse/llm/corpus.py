"""Corpus table schemas and readers, and the key used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources import files

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Keys must keep this type when read back from a table, or joins would cast and reshuffle them.
KEY_TYPE = "struct<doc_id long, text_hash long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory `<name>.parquet` in `corpus_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join_path(corpus_dir, f"{name}.parquet")
    )


def read_optional_table(
    spark: SparkSession, corpus_dir: str, name: str
) -> DataFrame | None:
    """Like `read_table`, but return None if the table does not exist."""
    table_exists = files.exists(spark, files.join_path(corpus_dir, f"{name}.parquet"))
    return read_table(spark, corpus_dir, name) if table_exists else None


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a composite `key` that distinguishes documents even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Unpack with `row.*`."""
    return F.struct("*").alias("row")
