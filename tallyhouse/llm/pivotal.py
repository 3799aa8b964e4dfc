"""Pivotal sampling (Deville and Tillé, 1998) using built-in Spark functions.

Each unit has a `size` and a `mass`, and its inclusion probability is `mass / size`. A pivotal step
transfers mass between two units until one is selected (mass equals size) or rejected (zero mass),
with probabilities that preserve both expected masses. The other unit, the survivor, carries the
residual mass into the next step. Mass is conserved, so a group's total selected size differs from
its total mass by less than one unit. With independent draws, the error would grow with the square
root of the number of units.

The steps run as a tree reduction: each node reduces its units to one survivor for its parent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallyhouse.operators.rows import union_all
from tallyhouse.sources.scratch import Scratch

FAN_IN = 64


def pivotal_sample(
    units: DataFrame, largest_group: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Sample rows of (`group`, `group_units`, `unit`, `size`, `mass`) and return their `unit`.

    `unit` identifies a row and `size` must be positive. `group_units` is the group's row count, and
    `largest_group` is the maximum such count. A group's final survivor is selected if its mass is
    at least half its size. Pairings and random draws are derived from hashes of `seed` and the
    units, so the result is independent of row order and partitioning. It reads from `scratch`.
    """
    unit_hash = F.xxhash64(F.lit(seed), "unit")
    candidate = F.struct(unit_hash.alias("lot"), "unit", "size", "mass").alias(
        "contender"
    )
    node = F.pmod(unit_hash, F.ceil(F.col("group_units") / FAN_IN)).alias("node")
    candidates = units.select("group", node, candidate)
    selected = []
    level = 0
    while True:
        level += 1
        nodes = candidates.groupBy("group", "node").agg(
            F.collect_list("contender").alias("all")
        )
        outcome = _run_pivotal_round(
            F.sort_array("all"), units.schema["unit"].dataType, level
        )
        reduced = scratch.keep(nodes.select("group", "node", outcome.alias("outcome")))
        selected.append(reduced.select(F.explode("outcome.full").alias("unit")))
        parent = F.expr(f"node DIV {FAN_IN}").alias("node")
        candidates = reduced.select(
            "group", parent, F.col("outcome.survivor").alias("contender")
        )
        if FAN_IN**level >= largest_group:
            rounded_up = (
                candidates.select("contender.*")
                .where("2 * mass >= size")
                .select("unit")
            )
            return union_all([*selected, rounded_up])


def _run_pivotal_round(candidates: Column, unit_type: DataType, level: int) -> Column:
    """Reduce `candidates` pairwise to one `survivor` and an array of selected units (`full`)."""

    def pivotal_step(acc: Column, candidate: Column) -> Column:
        survivor = acc["survivor"]
        total_mass = survivor["mass"] + candidate["mass"]
        gain = F.least(survivor["size"], total_mass) - survivor["mass"]
        loss = F.least(candidate["size"], total_mass) - candidate["mass"]
        uniform_draw = F.xxhash64(F.lit(level), candidate["lot"]) / 2.0**64 + 0.5
        return F.when(
            uniform_draw * (gain + loss) < loss,
            _transfer_mass(total_mass, survivor, candidate, acc["full"]),
        ).otherwise(_transfer_mass(total_mass, candidate, survivor, acc["full"]))

    empty_array = F.array().cast(ArrayType(unit_type))
    initial_state = F.struct(candidates[0].alias("survivor"), empty_array.alias("full"))
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )


def _transfer_mass(
    total_mass: Column, recipient: Column, donor: Column, selected: Column
) -> Column:
    """Assign `total_mass` to `recipient`, capped at its size, and return the updated state."""

    def build_state(
        survivor: Column, residual_mass: Column, selected_units: Column
    ) -> Column:
        return F.struct(
            survivor.withField("mass", residual_mass).alias("survivor"),
            selected_units.alias("full"),
        )

    overflow_state = build_state(
        donor,
        total_mass - recipient["size"],
        F.array_append(selected, recipient["unit"]),
    )
    return F.when(total_mass >= recipient["size"], overflow_state).otherwise(
        build_state(recipient, total_mass, selected)
    )
