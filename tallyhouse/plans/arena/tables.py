"""The match database: three fact tables bucketed by `match_id` and two small lookup tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.bucketed import DISABLE_BUCKETING_CONF, MAX_BUCKETS
from tallyhouse.operators.rows import union_all
from tallyhouse.session import scoped_settings, run_concurrently
from tallyhouse.sources.catalog import Bucketing, Database
from tallyhouse.sources.csv_files import (
    can_detect_multiline_records,
    read_csv,
    unless_unreadable,
)
from tallyhouse.sources.raw import read_optional_source, read_source
from tallyhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_BUCKETS = 16
ROWS_PER_BUCKET = 5_000_000
PLAYER_MATCH_KEY = ["match_id", "player_gamertag"]

# Stored table name for each `MatchTables` field.
FACT_TABLES = {
    "details": "match_details_bucketed",
    "matches": "matches_bucketed",
    "awards": "medal_matches_players_bucketed",
}
LOOKUP_TABLES = {"medals": "medals_small", "maps": "maps_small"}


@dataclass(frozen=True)
class MatchTables:
    """Player performances, matches and medal awards, with the medal and optional map lookups."""

    details: DataFrame
    matches: DataFrame
    awards: DataFrame
    medals: DataFrame
    maps: DataFrame | None = None

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "MatchTables":
        """Read the raw tables from `source_dir`."""
        table_names = [
            "match_details",
            "arena_matches",
            "medals_matches_players",
            "medals",
        ]
        required_tables = (read_source(spark, source_dir, name) for name in table_names)
        return cls(
            *required_tables, maps=read_optional_source(spark, source_dir, "maps")
        )

    @classmethod
    def from_database(cls, database: Database) -> "MatchTables":
        """Read the stored tables from `database`."""
        return cls(
            **{
                table_key: database.read(table_name)
                for table_key, table_name in FACT_TABLES.items()
            },
            medals=database.read(LOOKUP_TABLES["medals"]),
            maps=database.read_optional(LOOKUP_TABLES["maps"]),
        )

    def store(
        self,
        database: Database,
        buckets: int | None = None,
        fallback_readers: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> Database:
        """Overwrite the stored tables, creating the database if it is missing.

        By default, the bucket count is derived from the fact table sizes. `fallback_readers` maps
        field names to readers to retry with if a fact table's files turn out to be unreadable.
        """
        bucketing = Bucketing(
            "match_id", buckets or choose_bucket_count(self.details, self.awards)
        )

        def overwrite_fact(table_key: str) -> None:
            df = getattr(self, table_key)
            if fallback_reader := (fallback_readers or {}).get(table_key):
                with unless_unreadable():
                    database.overwrite(FACT_TABLES[table_key], df, bucketing)
                    return
                df = fallback_reader()
            database.overwrite(FACT_TABLES[table_key], df, bucketing)

        def overwrite_table(table_key: str) -> None:
            if table_key in FACT_TABLES:
                overwrite_fact(table_key)
            elif getattr(self, table_key) is not None:
                database.overwrite(LOOKUP_TABLES[table_key], getattr(self, table_key))

        database.create()
        run_concurrently(database.spark, overwrite_table, FACT_TABLES | LOOKUP_TABLES)
        return database


def choose_bucket_count(*fact_dfs: DataFrame) -> int:
    """Scale the bucket count (at least 16) with the row count, as joins run one task per bucket."""
    row_count = union_all(df.select() for df in fact_dfs).count()
    buckets = DEFAULT_BUCKETS
    while buckets < MAX_BUCKETS and row_count > buckets * ROWS_PER_BUCKET:
        buckets *= 2
    return buckets


def ingest_csv(
    database: Database,
    details: str,
    matches: str,
    awards: str,
    medals: str,
    maps: str | None = None,
    schemas: Mapping[str, str] | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> dict[str, StructType]:
    """Load the CSV files at the given paths into the match database and return their schemas.

    `schemas` maps argument names, such as `details`, to DDL strings; other schemas are inferred.
    Large fact files are split across tasks unless they contain multiline records. If a fact table
    has an explicit schema and such records would fail its write, that check runs only on failure.
    """
    paths = dict(
        details=details, matches=matches, awards=awards, medals=medals, maps=maps
    )
    table_keys = [table_key for table_key, path in paths.items() if path is not None]
    fallback_readers = {}

    def read_table(table_key: str) -> DataFrame:
        schema = (schemas or {}).get(table_key)
        read_files = partial(read_csv, database.spark, paths[table_key], schema)
        if table_key in LOOKUP_TABLES:
            df = read_files(line_breaks=True)
        elif schema and can_detect_multiline_records(
            splittable_df := read_files(line_breaks=False)
        ):
            df, fallback_readers[table_key] = splittable_df, read_files
        else:
            df = read_files()
        log.info("%s: %s", paths[table_key], df.schema.simpleString())
        return df

    sources = dict(
        zip(
            table_keys,
            run_concurrently(database.spark, read_table, table_keys),
            strict=True,
        )
    )
    MatchTables(**sources).store(database, buckets, fallback_readers)
    return {table_key: df.schema for table_key, df in sources.items()}


def measure_bucket_skew(tables: MatchTables, bucket_counts: Sequence[int]) -> DataFrame:
    """For each bucket count, return the largest bucket's row count and its ratio to the mean.

    The largest bucket is the slowest task of the bucketed join.
    """
    match_ids = union_all(
        getattr(tables, table_key).select("match_id") for table_key in FACT_TABLES
    )
    bucket_assignments = [
        F.struct(
            F.lit(bucketing.buckets).alias("buckets"),
            bucketing.bucket().alias("bucket"),
        )
        for bucketing in (Bucketing("match_id", count) for count in bucket_counts)
    ]
    total_rows = F.sum("count")
    max_bucket_rows = F.max("count")
    return (
        match_ids.select(F.inline(F.array(*bucket_assignments)))
        .groupBy("buckets", "bucket")
        .count()
        .groupBy("buckets")
        .agg(
            total_rows.alias("total_rows"),
            max_bucket_rows.alias("fullest_bucket_rows"),
            (max_bucket_rows * F.col("buckets") / total_rows).alias("imbalance"),
        )
    )


def profile_database(database: Database) -> DataFrame:
    """Return bucket, row, null and exact distinct counts for each column of the stored tables."""

    def build_aggregates(table_name: str, column: Column, _: str) -> list[Column]:
        bucketing = get_bucketing(table_name)
        return [
            F.lit(bucketing.buckets if bucketing else 0).alias("buckets"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        ]

    get_bucketing = cache(database.bucketing)
    return _aggregate_per_column(database, build_aggregates)


def describe_types(database: Database) -> DataFrame:
    """Return each stored column's data type, non-null count, and min and max as strings."""

    def build_aggregates(_: str, column: Column, data_type: str) -> list[Column]:
        def format_value(value: Column) -> Column:
            text = value.cast("string")
            return (
                F.substring_index(text, ".", 1)
                if data_type == "timestamp_ntz"
                else text
            )

        return [
            F.lit(data_type).alias("data_type"),
            F.count(column).alias("value_count"),
            format_value(F.min(column)).alias("min_value"),
            format_value(F.max(column)).alias("max_value"),
        ]

    return _aggregate_per_column(database, build_aggregates)


def match_bucket_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report fact table skew at 16 or more buckets, to help choose a bucket count."""
    return measure_bucket_skew(
        MatchTables.from_source(spark, sf_dir), [DEFAULT_BUCKETS, 256, 4096]
    )


def _aggregate_per_column(
    database: Database, build_aggregates: Callable[[str, Column, str], list[Column]]
) -> DataFrame:
    """Return one row per stored column using `build_aggregates(table_name, column, data_type)`."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                *build_aggregates(table_name, df[index], data_type),
            )
            for index, (name, data_type) in enumerate(df.dtypes)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    tables = {
        name: database.read_optional(name)
        for name in (FACT_TABLES | LOOKUP_TABLES).values()
    }
    profiles = union_all(
        profile_table(name, df) for name, df in tables.items() if df is not None
    )
    with scoped_settings(database.spark, DISABLE_BUCKETING_CONF):
        return materialize(profiles)
