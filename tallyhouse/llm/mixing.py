"""Resample sources to target mixture weights by choosing a copy count for each document.

Only built-in Spark functions are used. Word counts are computed map-side, so planning shuffles
only narrow rows, and a source of any size is distributed over the nodes of a reduction tree.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN, document_key, text_or_empty, pack_row
from tallyhouse.llm.pivotal import pivotal_sample
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.skew import hot_keys_from_counts
from tallyhouse.sources.scratch import Scratch, materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return `unit`, `size` in words, `source_size`, the source's `target` and `copies` per row.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each target
    is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Each document gets the integer part of its source's sampling rate in copies. Pivotal sampling
    rounds the fractional parts, so a source misses its target by at most half a document. The plan
    is deterministic for a given `seed`.

    A null source is treated as its own source, and sources with a null or zero weight get no
    copies. Null and empty texts have size 0 and no copies; texts are never truncated. Ids may be
    null. Rows with the same id, text and source are rounded together as one document. Other
    columns are ignored, and empty input produces empty output.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    with Scratch(documents.sparkSession) as scratch:
        sizes_df = scratch.keep(
            documents.select(_sampling_unit(), word_count.alias("size"))
        )
        units_df = scratch.keep(
            sizes_df.groupBy("unit", "size").agg(F.count("*").alias("repeats"))
        )
        sources_df = units_df.groupBy("unit.source").agg(
            F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
            F.count("*").alias("group_units"),
        )
        sources_df = scratch.keep(weighting(scratch.keep(sources_df)))
        targets_df = _with_targets(sources_df, budget, max_epochs)
        rates_df = lookup_join(
            units_df.withColumn("group", F.struct("unit.source")),
            targets_df.withColumn("group", F.struct("source")),
            ["group"],
        ).withColumn("rate", F.expr("IF(size > 0, target / source_size, 0)"))

        fractional_df = rates_df.where("rate % 1 > 0").withColumn(
            "size", F.expr("size * repeats")
        )
        max_group_units = sources_df.agg(F.max("group_units")).first()[0] or 0
        sampled_df = pivotal_sample(
            fractional_df.withColumn("mass", F.expr("rate % 1 * size")),
            max_group_units,
            seed,
            scratch,
        )
        rounded_df = rates_df.join(
            sampled_df.withColumn("extra", F.lit(1)), "unit", "left"
        )
        copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).alias("copies")
        unit_plan_df = rounded_df.select("unit", "source_size", "target", copies)
        hot_units = hot_keys_from_counts(units_df, ["unit"], "repeats")
        return materialize(salted_join(sizes_df, unit_plan_df, ["unit"], hot=hot_units))


def apply_mix(documents: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row according to the mix plan, adding a zero-based `copy` index.

    `plan_df` must be the plan for these documents. All columns are preserved, except that an
    existing `copy` column is overwritten.
    """
    selected_df = materialize(
        plan_df.where("copies > 0").groupBy("unit", "copies").count()
    )
    hot_units = hot_keys_from_counts(selected_df, ["unit"], "count")
    joined_df = salted_join(
        documents.select(_sampling_unit(), pack_row()),
        selected_df,
        ["unit"],
        hot=hot_units,
    )
    exploded_df = joined_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    indexed_df = exploded_df.withColumn(
        "row", F.col("row").withField("copy", F.col("copy"))
    )
    return indexed_df.select("row.*")


def weights_from_table(weights_df: DataFrame) -> Weighting:
    """Build a weighting from (`source`, `weight`) rows, summing weights of duplicate sources."""
    totals_df = weights_df.groupBy(F.struct("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources_df: sources_df.join(
        totals_df, F.struct("source") == F.col("named"), "left"
    )


def repeating_weights(pattern: Sequence[float]) -> Weighting:
    """Build a weighting that cycles `pattern` over the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        # Sources can have high cardinality (e.g. web domains), so rank them per range partition.
        sort_order = F.asc_nulls_last("source")
        partitioned_df = sources_df.repartitionByRange(sort_order).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned_df = materialize(partitioned_df)
        offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        offsets_df = (
            partitioned_df.groupBy("range")
            .count()
            .select("range", offset.alias("before"))
        )
        rank = (
            F.col("before")
            + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
            - 1
        )
        weight = F.lit(list(pattern))[(rank % len(pattern)).cast("int")].alias("weight")
        return partitioned_df.join(offsets_df, "range").select(
            *sources_df.columns, weight
        )

    return assign_weights


def _sampling_unit() -> Column:
    return F.struct(document_key(), "source").alias("unit")


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add `target`: the source's weight times a shared scale factor, limited to the source's cap.

    Each iteration caps the sources that exceed their limit and increases the scale factor to
    redistribute the excess (water-filling).
    """
    weight = F.coalesce("weight", F.lit(0))
    cap = max_epochs * F.col("source_size")
    scale, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = scale * weight <= cap
        total_words, capped_words, uncapped_weight, num_uncapped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_uncapped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(is_uncapped, weight.cast("decimal(30,15)"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources_df.withColumn(
                "target", F.least(cap, scale * weight).cast("double")
            )
        remaining_budget = budget * total_words - max_epochs * capped_words
        scale = max(scale, remaining_budget / float(uncapped_weight))
        prev_num_uncapped = num_uncapped
