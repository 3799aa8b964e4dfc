"""Parse, load and upsert new and corrected match details from raw CSV lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import csv_value, parse_int, split_csv_line
from tallyhouse.operators.bucketed import DISABLE_BUCKETING_CONF
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.merge import apply_corrections
from tallyhouse.operators.rows import RowCounter, with_column_no_inline
from tallyhouse.plans.arena.tables import (
    FACT_TABLES,
    PLAYER_MATCH_KEY,
    choose_bucket_count,
)
from tallyhouse.session import scoped_settings
from tallyhouse.sources.catalog import Bucketing, Database
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import Table, TableSpec
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAT_COLUMNS = ["player_total_kills", "player_total_deaths", "player_total_assists"]
FIELDS = [*PLAYER_MATCH_KEY, *STAT_COLUMNS]

MATCH_DETAIL_RECORDS = TableSpec(
    "match_detail_records",
    "line_id bigint, match_id string, player_gamertag string, player_total_kills int, "
    "player_total_deaths int, player_total_assists int",
)
QUARANTINED_LINES = TableSpec(
    "match_detail_quarantine",
    "line_id bigint, file_name string, line string, reason string",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` and five typed fields, which are valid only if the status is `ok`.

    The first matching status applies: `skipped` (empty line or header), `malformed` (invalid
    quoting or wrong field count), `missing_key`, `bad_number`, `ok`. Whitespace is not trimmed.
    """
    line = F.col("line")
    values = F.transform(split_csv_line(line, len(FIELDS)), csv_value)
    raw_fields = {name: F.col("values")[index] for index, name in enumerate(FIELDS)}
    keys = F.array(*(raw_fields[name] for name in PLAYER_MATCH_KEY))
    stats = F.array(*(raw_fields[name] for name in STAT_COLUMNS))
    status = (
        F.when((line == "") | line.startswith("match_id,"), "skipped")
        .when(F.isnull("values"), "malformed")
        .when(F.exists(keys, F.isnull), "missing_key")
        .when(
            F.exists(stats, lambda x: x.isNotNull() & parse_int(x).isNull()),
            "bad_number",
        )
        .otherwise("ok")
    )
    return with_column_no_inline(lines, "values", values).select(
        *lines.columns,
        status.alias("status"),
        *(raw_fields[name].alias(name) for name in PLAYER_MATCH_KEY),
        *(raw_fields[name].try_cast("int").alias(name) for name in STAT_COLUMNS),
    )


def load_lines(lines: DataFrame, warehouse: Warehouse) -> tuple[Table, Table]:
    """Overwrite the typed records and quarantine tables from the input lines and return both.

    Invalid lines never fail the load: they are quarantined with their file name, text and reason.
    """
    parsed = parse_lines(lines)
    records = warehouse.table(MATCH_DETAIL_RECORDS)
    quarantine = warehouse.table(QUARANTINED_LINES)
    records.overwrite(parsed.where("status = 'ok'").select("line_id", *FIELDS))
    rejected = parsed.where("status NOT IN ('ok', 'skipped')")
    quarantine.overwrite(
        rejected.selectExpr("line_id", "file_name", "line", "status AS reason")
    )
    return records, quarantine


def merge_lines(lines: DataFrame, database: Database) -> int:
    """Upsert valid lines into the match details table and return the number of ignored lines.

    Lines are deduplicated by player and match, keeping the latest. Bucketing is preserved, and
    `merge_action` records this merge's effect on each row. A replay leaves the stats unchanged.
    """
    table = FACT_TABLES["details"]
    ignored_counter = RowCounter(parse_lines(lines), F.col("status") != "ok")
    valid_lines = ignored_counter.rows.where("status = 'ok'")
    with Scratch(database.spark) as scratch, scoped_settings(
        database.spark, DISABLE_BUCKETING_CONF
    ):
        latest = first_per_key(valid_lines, PLAYER_MATCH_KEY, F.desc("line_id"))
        corrections = scratch.keep(latest.select(FIELDS))
        merged = apply_corrections(database.read(table), corrections, PLAYER_MATCH_KEY)
        database.overwrite(table, merged, database.bucketing(table))
    ignored_count = ignored_counter.total()
    log.info("%s: %d delivered lines ignored", table, ignored_count)
    return ignored_count


def match_detail_csv_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV lines and return their statuses, with parsed values for valid lines."""
    lines = read_source(spark, sf_dir, "match_detail_csv")
    records, quarantine = load_lines(lines, Warehouse.fresh(spark))
    loaded = records.read().selectExpr("line_id", "'ok' AS status", *FIELDS)
    rejected = quarantine.read().selectExpr("line_id", "reason AS status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def match_details_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write match details to a bucketed table, upsert the CSV corrections, and return the table."""
    database = Database.fresh(spark)
    table = FACT_TABLES["details"]
    details = read_source(spark, sf_dir, "match_details")
    database.overwrite(
        table, details, Bucketing("match_id", choose_bucket_count(details))
    )
    merge_lines(read_source(spark, sf_dir, "match_detail_csv"), database)
    return database.read(table)
