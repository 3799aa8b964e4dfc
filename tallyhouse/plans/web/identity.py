"""Identity resolution: group user accounts that share devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.rows import filter_not_null
from tallyhouse.sources.raw import read_source
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse


def group_accounts(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return each user's group: their connected component in the shared-device graph.

    A device's users are linked only to its owner (the minimum `user_id`), so the edge count grows
    linearly with users per device. Each device is counted once, through its owner.
    """
    with Scratch(warehouse.spark) as scratch:
        user_devices = filter_not_null(events, "user_id", "device_id").select(
            "user_id", "device_id"
        )
        user_devices = scratch.keep(user_devices.distinct())
        owners = user_devices.groupBy("device_id").agg(F.min("user_id").alias("owner"))
        edges = scratch.keep(
            salted_join(user_devices, owners, ["device_id"]).select("user_id", "owner")
        )
        components = connected_components(edges, scratch).toDF("user_id", "component")
        users = scratch.keep(
            edges.groupBy("user_id")
            .agg(F.count_if(F.col("user_id") == F.col("owner")).alias("devices"))
            .join(components, "user_id", "left")
            .withColumn("component", F.coalesce("component", "user_id"))
        )
        groups = users.groupBy("component").agg(
            F.min("user_id").alias("group_id"),
            F.count("*").alias("group_users"),
            F.sum("devices").alias("group_devices"),
        )
        user_groups = salted_join(users.drop("devices"), groups, ["component"]).drop(
            "component"
        )
        return warehouse.write_report("identity_groups", user_groups)


def user_device_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts that are linked directly or transitively through shared devices."""
    return group_accounts(
        read_source(spark, sf_dir, "web_events"), Warehouse.fresh(spark)
    )
