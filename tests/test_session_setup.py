"""Test that the caller's SparkSession config is restored and clusters require shared storage."""

from types import SimpleNamespace

import pytest

from tallyhouse.session import scoped_settings, run_concurrently
from tallyhouse.sources.scratch import new_scratch_path


def create_stub_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scoped_settings_are_restored_after_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.codegen.wholeStage": "false",
    }
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), scoped_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    def divide_six_by(divisor):
        return spark.sql(f"SELECT 6 div {divisor}").first()[0]

    assert run_concurrently(spark, divide_six_by, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_concurrently(spark, divide_six_by, [1, 0])


def test_scratch_path_requires_shared_storage_on_cluster():
    configured_session = create_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/tallyhouse-rows-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(create_stub_session("yarn", {}), "rows")
