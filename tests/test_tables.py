"""Test table constraints, atomic commits, partitioning and exactly-once batch writes."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import Constraints, ConstraintViolation
from tallyhouse.sources import files, tables
from tallyhouse.sources.scratch import Scratch, materialize, new_scratch_path, whole_job
from tallyhouse.sources.tables import Batch, TableSpec
from tests.compare import collect_sorted_rows
from tests.datasets import create_dataframe

ITEMS_SPEC = TableSpec(
    "items",
    "id int, label string, stocked boolean",
    Constraints(unique=[["id"]], required=["id"], checks={"id is negative": "id >= 0"}),
    defaults={"stocked": "true"},
)
DAILY_SPEC = TableSpec("daily", "day date, label string", partition_by="day")
JAN_1, JAN_2, JAN_3 = (date(2023, 1, day) for day in (1, 2, 3))


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table(ITEMS_SPEC).read()
    assert df.schema.simpleString() == "struct<id:int,label:string,stocked:boolean>"
    assert df.isEmpty()


def test_omitted_columns_use_default_or_null(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    table.overwrite(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0, None, True)]


def test_unknown_columns_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="no columns"):
        warehouse.table(ITEMS_SPEC).overwrite(spark.range(1).toDF("identifier"))


@pytest.mark.parametrize(
    ("ids", "problem"),
    [([1, 1], "is repeated"), ([None], "id is null"), ([-1], "id is negative")],
)
def test_constraint_violation_leaves_table_unchanged(spark, warehouse, ids, problem):
    table = warehouse.table(ITEMS_SPEC)
    table.overwrite(spark.range(1))
    with pytest.raises(ConstraintViolation, match=problem):
        table.overwrite(create_dataframe(spark, [(value,) for value in ids], "id int"))
    assert collect_sorted_rows(table.read(), "id") == [(0,)]
    assert table.unused_folders() == []


def test_interrupted_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    table.overwrite(spark.range(1))
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df)
    table.overwrite(table.read().withColumn("label", F.lit("rerun")))
    assert collect_sorted_rows(table.read()) == [(0, "rerun", True)]


def test_expire_deletes_only_own_superseded_loads_after_retention_period(
    spark, warehouse
):
    table = warehouse.table(ITEMS_SPEC)
    other_writer_path = files.join_path(
        table.path, "table_load=written-1-by-another-process"
    )
    spark.range(1).write.parquet(other_writer_path)
    table.overwrite(spark.range(1))
    old_snapshot = table.read()
    table.overwrite(spark.range(2))
    table.expire(timedelta(hours=1))
    assert old_snapshot.count() == 1 and len(table.unused_folders()) == 2
    table.expire(timedelta(0))
    assert table.unused_folders() == [other_writer_path]
    assert table.read().count() == 2


def test_batch_writes_are_idempotent_per_source(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    assert table.append(spark.range(0, 1), Batch("left", 0))
    assert table.append(spark.range(1, 2), Batch("left", 1))
    assert not table.append(spark.range(2, 3), Batch("left", 0))
    assert table.append(spark.range(3, 4), Batch("right", 0))
    table.compact()
    assert not table.overwrite(spark.range(4, 5), Batch("left", 1))
    assert collect_sorted_rows(table.read(), "id") == [(0,), (1,), (3,)]
    assert len(table.read().inputFiles()) == 1


def test_frequent_appends_are_compacted_periodically(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_MERGE", 2)
    table = warehouse.table(DAILY_SPEC)
    for batch_id in range(6):
        table.append(
            create_dataframe(spark, [(JAN_1, str(batch_id))], DAILY_SPEC.columns),
            Batch("stream", batch_id),
        )
    assert collect_sorted_rows(table.read()) == [(JAN_1, label) for label in "012345"]
    assert len(table.read().inputFiles()) == 2
    assert table.holds(Batch("stream", 5))


def test_unaffected_partitions_are_not_rewritten(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.overwrite(
        create_dataframe(
            spark, [(JAN_1, "a"), (JAN_2, "b"), (JAN_3, "c")], DAILY_SPEC.columns
        )
    )
    first_day_files = table.read([JAN_1]).inputFiles()
    table.overwrite_partitions(
        create_dataframe(spark, [(JAN_2, "B")], DAILY_SPEC.columns), partitions=[JAN_3]
    )
    assert collect_sorted_rows(table.read()) == [(JAN_1, "a"), (JAN_2, "B")]
    table.merge(
        create_dataframe(spark, [(JAN_2, "more")], DAILY_SPEC.columns),
        lambda old, new: old.union(new),
    )
    assert collect_sorted_rows(table.read()) == [
        (JAN_1, "a"),
        (JAN_2, "B"),
        (JAN_2, "more"),
    ]
    assert table.read([JAN_1]).inputFiles() == first_day_files


def test_append_missing_treats_nulls_as_equal(spark, warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.append_missing(create_dataframe(spark, [(JAN_1, None)], DAILY_SPEC.columns))
    table.append_missing(
        create_dataframe(
            spark, [(JAN_1, None), (JAN_1, ""), (JAN_2, None)], DAILY_SPEC.columns
        )
    )
    assert collect_sorted_rows(table.read()) == [
        (JAN_1, None),
        (JAN_1, ""),
        (JAN_2, None),
    ]


def test_add_column_backfill_can_be_rerun(spark, warehouse):
    table = warehouse.table(ITEMS_SPEC)
    table.overwrite(spark.range(2))
    table.add_column("scaled", "bigint", F.col("id") * 2)
    table.add_column("scaled", "bigint", F.col("id") * 3)
    assert collect_sorted_rows(warehouse.table(ITEMS_SPEC).read()) == [
        (0, None, True, 0),
        (1, None, True, 3),
    ]


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "version.json")
    files.create_json(spark, path, {"writer": "first"})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {"writer": "second"})
    assert files.read_json(spark, path) == {"writer": "first"}


def test_scratch_removes_only_its_own_directory(spark):
    sibling_path = new_scratch_path(spark, "neighbour")
    spark.range(1).write.parquet(sibling_path)
    with Scratch(spark) as scratch:
        materialized_df = scratch.keep(spark.range(3).coalesce(1))
        (scratch_file,) = materialized_df.inputFiles()
        assert materialized_df.count() == 3
        assert str(Path(sibling_path).parent) in scratch_file
    assert not files.exists(spark, scratch_file)
    assert files.exists(spark, sibling_path)


def test_job_cleans_up_only_its_own_materialized_data(spark):
    outer_df = materialize(spark.range(1))
    with whole_job(spark):
        job_file = materialize(spark.range(1)).inputFiles()[0]
    assert not files.exists(spark, job_file) and outer_df.count() == 1
