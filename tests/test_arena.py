"""Tests for the match database: CSV ingestion, bucketed joins, reports, corrections and layouts."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import bucketed, joins, skew
from tallyhouse.operators.bucketed import BUCKETED_JOIN_CONF, CoBucketedTables
from tallyhouse.plans.arena import corrections, rankings, star
from tallyhouse.plans.arena.match_reports import write_match_reports
from tallyhouse.plans.arena.tables import (
    FACT_TABLES,
    LOOKUP_TABLES,
    MatchTables,
    measure_bucket_skew,
    choose_bucket_count,
    ingest_csv,
)
from tallyhouse.session import scoped_settings
from tallyhouse.sources import csv_files
from tallyhouse.sources.catalog import Bucketing, Database
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.streaming.arena import load_match_map_lookup
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.datasets import create_dataframe


@pytest.fixture(scope="module")
def tables(spark, awkward_source):
    return MatchTables.from_source(spark, awkward_source)


@pytest.fixture(scope="module")
def database_without_maps(spark, tables):
    return replace(tables, maps=None).store(Database.fresh(spark), buckets=4)


@pytest.fixture(scope="module")
def untidy_tables(spark):
    """Return tables with null and duplicate join keys, and with keys missing from the lookups."""
    players = [
        ("m", "a"),
        ("m", "a"),
        ("m", None),
        (None, "a"),
        ("n", ""),
        ("unknown", "a"),
    ]
    details = [
        (*player, 0, kills, 0, 0, 0, True) for kills, player in enumerate(players)
    ]
    awards = [(*player, medal, 1) for player in players for medal in (1, 2, 3, None)]
    matches = [("m", "p", "x"), ("m", None, None), ("n", "p", "y"), (None, "p", "x")]
    medals = [(1, "Spree"), (1, "Streak"), (2, None), (None, "Nameless")]
    return MatchTables(
        create_dataframe(spark, details, "match_details"),
        create_dataframe(
            spark, [(*match, True, None) for match in matches], "arena_matches"
        ),
        create_dataframe(spark, awards, "medals_matches_players"),
        create_dataframe(spark, [(*medal, None, None) for medal in medals], "medals"),
        create_dataframe(
            spark,
            [("x", "Dock", None), ("x", "Pier", None), (None, "Void", None)],
            "maps",
        ),
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the names of the paths that get an extra scan for multiline values."""
    scanned_names = []
    original_scan = csv_files._by_line_breaks

    def scan_spy(spark, path):
        scanned_names.append(Path(path).name)
        return original_scan(spark, path)

    monkeypatch.setattr(csv_files, "_by_line_breaks", scan_spy)
    return scanned_names


def test_csv_ingest_preserves_all_values(spark, tables, tmp_path):
    source_dfs = {role: getattr(tables, role) for role in FACT_TABLES | LOOKUP_TABLES}
    paths = {role: str(tmp_path / role) for role in source_dfs}
    for role, df in source_dfs.items():
        write_csv(df, paths[role])
    database = Database.fresh(spark)
    schemas = {role: df.schema.toDDL() for role, df in source_dfs.items()}
    assert (
        ingest_csv(database, **paths, schemas=schemas, buckets=2)["maps"]
        == tables.maps.schema
    )
    stored_tables = MatchTables.from_database(database)
    for role, df in source_dfs.items():
        assert collect_sorted_rows(getattr(stored_tables, role)) == collect_sorted_rows(
            df.replace("", None)
        )
    assert database.bucketing(FACT_TABLES["awards"]) == Bucketing("match_id", 2)
    assert database.bucketing(LOOKUP_TABLES["medals"]) is None


def ingest_with_declared_schema(database, source_dir, details_csv, details_schema):
    """Ingest the CSV text `details_csv` along with single-row files for the other sources."""
    schemas = dict.fromkeys([*FACT_TABLES, "medals"], "match_id string, n int")
    for role in schemas:
        (source_dir / role).write_text(
            details_csv if role == "details" else "match_id,n\nm,1\n"
        )
    paths = {role: str(source_dir / role) for role in schemas}
    ingest_csv(
        database, **paths, schemas=schemas | {"details": details_schema}, buckets=2
    )


@pytest.mark.parametrize(
    ("last_type", "lines", "expected", "searches"),
    [
        (
            "int",
            '"m,""",1\n\n \n,\r\n"",',
            [(None, None), (None, None), ('m,"', 1)],
            [],
        ),
        ("int", "", [], []),
        ("int", 'm,1\n"n,2\no",3\n', [("m", 1), ("n,2\no", 3)], ["details"]),
        ("string", 'm,"1\nn,2"\n', [("m", "1\nn,2")], ["details"]),
    ],
    ids=["no break", "no rows", "first field", "last field"],
)
def test_declared_schema_ingest_scans_for_multiline_values_only_if_write_cannot_rule_them_out(
    spark, tmp_path, searched, last_type, lines, expected, searches
):
    database = Database.fresh(spark, str(tmp_path / "database"))
    ingest_with_declared_schema(
        database, tmp_path, f"match_id,n\n{lines}", f"n {last_type}, match_id string"
    )
    assert collect_sorted_rows(database.read(FACT_TABLES["details"])) == expected
    assert database.bucketing(FACT_TABLES["details"]) == Bucketing("match_id", 2)
    assert searched == searches
    for table in FACT_TABLES.values():
        assert len(list((tmp_path / "database" / table).glob("[!_]*"))) == 1


@pytest.mark.parametrize(
    ("kind", "value"),
    [("int", "1"), ("boolean", "true"), ("timestamp_ntz", "2023-01-01T00:00:00")],
)
def test_ingest_fails_on_malformed_multiline_value_whose_lines_look_like_records(
    spark, tmp_path, kind, value
):
    # Synthetic malformed CSV.
    details_csv = f'match_id,n\nm,"{value}\nn,{value}"\n'
    database = Database.fresh(spark)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ingest_with_declared_schema(
            database, tmp_path, details_csv, f"match_id string, n {kind}"
        )
    assert database.read_optional(FACT_TABLES["details"]) is None


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    path = tmp_path / "medals.csv"
    path.write_bytes(b"name,medal_id\r\n007,1\r\n")
    assert collect_sorted_rows(
        read_csv(spark, str(path), "medal_id bigint, name string")
    ) == [("007", 1)]
    inferred_df = read_csv(spark, str(path), line_breaks=False)
    assert inferred_df.dtypes == [("name", "int"), ("medal_id", "int")]
    with pytest.raises(ValueError, match="has the columns"):
        read_csv(spark, str(path), "medal_id bigint, title string")


def test_schema_inference_uses_all_rows_and_infers_timestamp_ntz(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    repeated_line = "1,1,1,1,true,2023-03-12 02:30:00,\n"
    last_line = "2,3000000000,0.5, 1,FALSE,2023-01-01T00:00:00.5,\n"
    path.write_text(
        "small,large,ratio,padded,flag,time,blank\n" + repeated_line * 2000 + last_line
    )
    dtypes = [dtype for _, dtype in read_csv(spark, str(path)).dtypes]
    assert dtypes == [
        "int",
        "bigint",
        "double",
        "string",
        "boolean",
        "timestamp_ntz",
        "string",
    ]


def test_integer_widths_are_inferred_without_overflowing_casts(
    spark, tmp_path, monkeypatch
):
    boundary_values = [
        -(2**31),
        2**31 - 1,
        "+" + "0" * 30 + "7",
        "",
        -(2**31) - 1,
        2**31,
        2**63,
    ]
    path = tmp_path / "edges.csv"
    path.write_text(
        "a,b,c,d,e,f,g\n1,1,1,1,1,1,1\n" + ",".join(map(str, boundary_values))
    )
    dataframe_cls, plans = type(spark.range(0)), []

    def first_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().simpleString(10_000))
        return df.head()

    monkeypatch.setattr(dataframe_cls, "first", first_spy)
    dtypes = [dtype for _, dtype in read_csv(spark, str(path)).dtypes]
    assert dtypes == ["int", "int", "int", "int", "bigint", "bigint", "string"]
    (plan,) = plans
    assert "as bigint)" in plan and "as int)" not in plan


def test_only_multiline_files_are_read_by_a_single_task(spark, tmp_path):
    (tmp_path / "plain 1.csv").write_text("id,note\n" + '1,"a ""b"", c"\n' * 5000)
    (tmp_path / "broken.csv").write_text('id,note\n2,"two\nlines"\n')
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        df = read_csv(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
        counts_df = df.groupBy("id", "note").agg(
            F.count("*"), F.count_distinct("task") > 4
        )
        assert sorted(map(tuple, counts_df.collect())) == [
            (1, 'a "b", c', 5000, True),
            (2, "two\nlines", 1, False),
        ]


@pytest.mark.parametrize(
    ("text", "expected", "searches"),
    [
        (
            'a,b\n"x,""y""",1\n\n \n,\r\n"",',
            [(None, None), (None, None), ('x,"y"', 1)],
            0,
        ),
        ("a,b\n1,x\n", [(1, "x")], 1),
        ("a,b\n", [], 1),
        ('a,b\n"x\ny",1\n', [("x\ny", 1)], 1),
        ('a,b\nx,"1\ny,2"\n', [("x", "1\ny,2")], 1),
        ('a,b\nx,"1\ny,"\n', [("x", "1\ny,")], 1),
        ('"a\nb",c\nx,1\n', [("x", 1)], 1),
    ],
    ids=[
        "no break",
        "text last",
        "no rows",
        "first field",
        "last field",
        "lone quote",
        "header",
    ],
)
def test_schema_inference_scans_for_multiline_values_only_if_it_cannot_rule_them_out(
    spark, tmp_path, searched, text, expected, searches
):
    path = tmp_path / "rows.csv"
    path.write_text(text)
    assert collect_sorted_rows(read_csv(spark, str(path))) == expected
    assert len(searched) == searches


def test_multiline_values_are_detected_with_a_partition_column(spark, tmp_path):
    (tmp_path / "final=true").mkdir()
    (tmp_path / "final=true" / "rows.csv").write_text('id,note\n1,"two\n2,lines"\n')
    assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
        (1, "two\n2,lines", True)
    ]


def test_interrupted_rebucketing_leaves_table_readable(spark, monkeypatch):
    database = Database.fresh(spark)
    original_sql = spark.sql
    database.overwrite("numbers", spark.range(2), Bucketing("id", 2))

    def fail_on_rename(statement):
        if "RENAME" in statement:
            raise InterruptedError
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_rename)
    with pytest.raises(InterruptedError):
        database.overwrite("numbers", spark.range(3), Bucketing("id", 3))
    assert database.read("numbers").count() == 3
    assert database.bucketing("numbers") == Bucketing("id", 3)


def test_hot_key_detection_uses_product_of_row_counts(spark, at_scale, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 2000)
    skewed_df = spark.range(600).selectExpr(
        "IF(id < 500, 'hot', string(id)) AS match_id", "id"
    )

    def join_on_match_id(join, left_df, right_df):
        return join(left_df, right_df.toDF("match_id", "other"), ["match_id"])

    joined_df = CoBucketedTables("match_id", skewed_df, skewed_df).run(join_on_match_id)
    partition_stats_df = (
        joined_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
    )
    total_rows, max_partition_rows = partition_stats_df.first()
    assert total_rows == 250_100 and max_partition_rows < 200_000


def test_streaming_awards_join_does_not_shuffle_stored_map_lookup(
    tables, warehouse, at_scale
):
    lookup_df = load_match_map_lookup(tables.matches, warehouse)
    assert (
        get_physical_plan(tables.awards.join(lookup_df, "match_id")).count("Exchange")
        == 1
    )
    assert set(load_match_map_lookup(tables.matches, warehouse).inputFiles()) == set(
        lookup_df.inputFiles()
    )
    assert load_match_map_lookup(tables.matches.limit(1), warehouse).count() == 1


def test_invalid_lines_are_quarantined_with_source_file_and_raw_text(spark, warehouse):
    raw_rows = [
        (1, "a.csv", "m,p,1,2,3"),
        (2, "b.csv", 'm,"p,1'),
        (3, "c.csv", "m,p, 1,2,3"),
    ]
    _, quarantine = corrections.load_lines(
        create_dataframe(spark, raw_rows, "match_detail_csv"), warehouse
    )
    expected = [(*raw_rows[1], "malformed"), (*raw_rows[2], "bad_number")]
    assert collect_sorted_rows(quarantine.read()) == expected


def test_bucketed_facts_join_without_shuffle_or_maps_table(
    spark, database_without_maps
):
    with scoped_settings(spark, BUCKETED_JOIN_CONF):
        fact_df = star.match_fact(MatchTables.from_database(database_without_maps))
        plan = get_physical_plan(fact_df)
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastHashJoin") == 1
    assert "Exchange hashpartitioning" not in plan
    assert collect_sorted_rows(fact_df.select("map_name").distinct()) == [(None,)]


def test_unbucketed_facts_shuffle_once_with_partitions_scaled_to_row_count(
    spark, tables, monkeypatch
):
    total_rows = sum(getattr(tables, role).count() for role in FACT_TABLES)
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for num_tasks in (1, 2, min_partitions + 3):
        monkeypatch.setattr(bucketed, "ROWS_PER_JOIN_TASK", total_rows // num_tasks + 1)
        with scoped_settings(spark, BUCKETED_JOIN_CONF):
            plan = get_physical_plan(star.match_fact(tables, bucketed=False))
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*?)\)", re.sub(r"#\d+", "", plan)
        )
        assert shuffles == [f"match_id, {max(num_tasks, min_partitions)}"] * 3


@pytest.mark.parametrize("large", [False, True])
def test_match_fact_equals_plain_joins_for_null_and_duplicate_keys(
    untidy_tables, warehouse, request, large
):
    if large:
        request.getfixturevalue("at_scale")
    expected_df = (
        untidy_tables.details.join(
            untidy_tables.awards, ["match_id", "player_gamertag"]
        )
        .join(untidy_tables.matches, "match_id")
        .join(
            untidy_tables.medals.withColumnRenamed("name", "medal_name"),
            "medal_id",
            "left",
        )
        .join(untidy_tables.maps.withColumnRenamed("name", "map_name"), "mapid", "left")
        .withColumnRenamed("count", "medal_count")
    )
    fact_df = star.store_match_fact(untidy_tables, warehouse, bucketed=False)
    assert fact_df.columns[-4:] == ["playlist_id", "mapid", "medal_name", "map_name"]
    assert fact_df.count() == 65 and collect_sorted_rows(
        fact_df
    ) == collect_sorted_rows(expected_df, *fact_df.columns)


def test_measured_bucket_skew_matches_stored_buckets(tables, database_without_maps):
    rows_per_bucket = Counter()
    for table in FACT_TABLES.values():
        for file in database_without_maps.read(table).inputFiles():
            bucket = re.search(r"_(\d+)\.c\d+\.", file).group(1)
            rows_per_bucket[bucket] += pq.read_metadata(file).num_rows
    total_rows = rows_per_bucket.total()
    max_bucket_rows = max(rows_per_bucket.values())
    assert collect_sorted_rows(measure_bucket_skew(tables, [1, 4])) == [
        (1, total_rows, total_rows, 1.0),
        (4, total_rows, max_bucket_rows, 4 * max_bucket_rows / total_rows),
    ]


def test_bucket_count_scales_with_fact_row_count(spark):
    assert choose_bucket_count(spark.range(10)) == 16
    assert (
        choose_bucket_count(spark.range(200_000_000), spark.range(200_000_000)) == 128
    )


def test_reports_are_single_sorted_files_and_may_be_empty(
    database_without_maps, warehouse
):
    reports = write_match_reports(
        database_without_maps, warehouse, medal_name="no such medal"
    )
    (file,) = Path(warehouse.path("map_counts")).glob("*.parquet")
    counts = pq.read_table(file)["times_played"].to_pylist()
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)
    medal_counts_df = reports["map_killing_spree_counts"]
    assert medal_counts_df.isEmpty()
    assert medal_counts_df.dtypes == [
        ("mapid", "string"),
        ("num_spree_medals", "bigint"),
    ]


def test_reports_with_missing_source_columns_are_skipped(spark, tables, warehouse):
    database = replace(tables, matches=tables.matches.drop("mapid")).store(
        Database.fresh(spark), 1
    )
    reports = write_match_reports(database, warehouse)
    assert list(reports) == ["avg_kills_per_player", "playlist_counts"]


def test_unknown_medal_returns_empty_ranking(tables):
    assert rankings.count_medals_by_map(tables, "no such medal").isEmpty()


def test_corrections_preserve_bucketing_and_are_idempotent(spark):
    database = Database.fresh(spark)
    table = FACT_TABLES["details"]
    details_df = create_dataframe(
        spark, [("m", "a", 0, 1, 1, 1, 1, True)], "match_details"
    )
    bucketing = Bucketing("match_id", 2)
    database.overwrite(table, details_df, bucketing)
    raw_lines = ["m,a,5,5,5", "m,a,6,,6", "m,b,7,7,7", "m,a,x,8,8", ""]
    lines_df = create_dataframe(
        spark,
        [(seq, "f", line) for seq, line in enumerate(raw_lines)],
        "match_detail_csv",
    )
    for _ in range(2):
        assert corrections.merge_lines(lines_df, database) == 2
        assert collect_sorted_rows(database.read(table).drop("merge_action")) == [
            ("m", "a", 0, 6, None, 6, 1, True),
            ("m", "b", None, 7, 7, 7, None, None),
        ]
    assert database.bucketing(table) == bucketing
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables(database.name)
    ] == [table]


def test_catalog_table_is_intact_after_failed_write_and_can_be_rebucketed(spark):
    database = Database.fresh(spark)
    database.overwrite("numbers", spark.range(2), Bucketing("id", 2))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).selectExpr(
            "IF(id = 8, raise_error('stopped'), id) AS id"
        )
        database.overwrite("numbers", failing_df, Bucketing("id", 2))
    database.overwrite("numbers", database.read("numbers"), Bucketing("id", 3))
    assert collect_sorted_rows(database.read("numbers")) == [(0,), (1,)]
    assert database.bucketing("numbers") == Bucketing("id", 3)


@pytest.mark.parametrize("rows_per_file", [1000, 50])
def test_sort_layouts_colocate_equal_keys_in_one_sorted_partition(
    spark, warehouse, monkeypatch, rows_per_file
):
    monkeypatch.setattr(star, "ROWS_PER_SORTED_FILE", rows_per_file)
    df = spark.range(600).selectExpr(
        "-id AS payload", "id", "IF(id % 3 = 0, 0, id % 20) AS key"
    )
    (report,) = star.compare_sort_layouts(
        df, ["key"], warehouse, partitions=3
    ).collect()
    output_dir = Path(warehouse.path("sorted_by_key"))
    partitions = [
        [
            pq.read_table(file)["key"].to_pylist()
            for file in sorted(partition.glob("*.parquet"))
        ]
        for partition in output_dir.glob("partition=*")
    ]
    partition_keys = [sum(files, []) for files in partitions]
    assert len(partition_keys) <= 3 and all(
        keys == sorted(keys) for keys in partition_keys
    )
    assert sum(len(set(keys)) for keys in partition_keys) == 20
    assert max(len(file) for files in partitions for file in files) <= 2 * rows_per_file
    for partition in output_dir.glob("partition=*"):
        stored_table = pq.read_table(sorted(partition.glob("*.parquet"))).select(
            ["key", "id"]
        )
        assert stored_table == stored_table.sort_by(
            [("key", "ascending"), ("id", "ascending")]
        )
    size_bytes = sum(file.stat().st_size for file in output_dir.rglob("*.parquet"))
    assert tuple(report) == ("key", 600, 20, size_bytes, True)


@pytest.mark.parametrize("lookup", ["small", "empty", "repeats an id", "too large"])
def test_medal_names_skip_shuffle_only_if_lookup_is_unique_and_broadcastable(
    untidy_tables, warehouse, monkeypatch, lookup
):
    predicate = {"empty": "false", "repeats an id": "true"}.get(
        lookup, "name IS DISTINCT FROM 'Streak'"
    )
    medals_df = untidy_tables.medals.where(predicate)
    awards_df = warehouse.write_report(
        "named", star.with_medal_name(untidy_tables.awards, medals_df)
    )
    if lookup == "too large":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    original_repartition = type(awards_df).repartitionByRange
    names_shuffled = []

    def repartition_spy(df, *args):
        names_shuffled.append("medal_name" in df.columns)
        return original_repartition(df, *args)

    def write_and_read_layout(**options):
        star.compare_sort_layouts(awards_df, ["player_gamertag"], warehouse, **options)
        output_dir = Path(warehouse.path("sorted_by_player_gamertag"))
        return pq.read_table(sorted(output_dir.rglob("*.parquet")))

    monkeypatch.setattr(type(awards_df), "repartitionByRange", repartition_spy)
    assert write_and_read_layout() == write_and_read_layout(medals=medals_df)
    assert names_shuffled == [True, lookup in ("repeats an id", "too large")]


def test_sort_keys_are_validated_before_writing(spark, warehouse):
    with pytest.raises(ValueError, match="cannot sort by"):
        star.compare_sort_layouts(spark.range(1), ["id", "absent"], warehouse)
    assert not Path(warehouse.root).exists()
