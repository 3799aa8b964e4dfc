"""Test source targets against a reference redistribution, and pivotal sampling properties."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing, reports
from tallyhouse.llm.pivotal import pivotal_sample
from tallyhouse.sources.scratch import Scratch
from tests.datasets import create_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, split_words


def reference_redistributed_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_pivotal_sample_preserves_inclusion_probabilities_and_total_size(spark):
    units = spark.range(30_000).selectExpr(
        "0 AS group", "30000 AS group_units", "id AS unit", "1 + id % 2 * 49 AS size"
    )
    units = units.withColumn("chance", (1 + 4 * (F.col("unit") % 3)) / 10)
    units = units.withColumn("mass", F.expr("chance * size"))
    with Scratch(spark) as scratch:
        sampled_df = pivotal_sample(
            units, largest_group=30_000, seed=1, scratch=scratch
        )
        counts = to_multiset(units.join(sampled_df, "unit"), "size", "chance")
    assert len(counts) == 6
    assert all(
        abs(count / 5000 - probability) < 0.025
        for (_, probability), count in counts.items()
    )
    assert (
        abs(sum(size * count for (size, _), count in counts.items()) - 15_000 * 51 / 2)
        <= 25
    )


def test_each_source_is_within_one_document_of_target(
    spark, sample_rows, corpus_folder
):
    rows = [*sample_rows, (-1, None, "wordless"), (-2, "a b", "😀"), (-3, "a b", "￿")]
    rows += [(-i, "hot " * (i % 50), "hot") for i in range(4, 500)]
    result = reports.source_mixture(spark, corpus_folder(rows)).collect()
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in result
    ) == to_multiset(doc_sizes)
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in reference_redistributed_targets(source_sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_follows_weights_regardless_of_partitioning(spark, at_scale):
    rows = [
        (doc_id, "one two", ["x", "y", "z", None][doc_id % 4]) for doc_id in range(400)
    ]
    corpus = documents(spark, rows + EDGE_CASE_ROWS[:3])
    weights = create_dataframe(
        spark, [("x", 9.0), ("y", 1.0), (None, 3.0)], "source string, weight double"
    )
    plans = [
        mixing.plan_mix(
            df, mixing.weights_from_table(weights), budget=1.0, max_epochs=2.4
        )
        for df in (corpus, corpus.repartition(7))
    ]
    assert to_multiset(plans[0]) == to_multiset(plans[1])
    mixed_df = mixing.apply_mix(corpus, plans[0])
    assert mixed_df.columns == [*corpus.columns, "copy"]
    assert to_multiset(mixed_df, "source", "copy") == {
        ("x", 0): 100,
        ("x", 1): 100,
        ("x", 2): 40,
        ("y", 0): 40,
        (None, 0): 100,
        (None, 1): 20,
    }
