"""Rule-based quality filtering as a short-circuit cascade, using built-in Spark functions.

A document is rejected by the first rule it fails, so rule order affects the cost of filtering but
not the result. Each rule is timed on a sample of the corpus, and the rules are ordered greedily by
how many of the remaining documents they reject per second.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.text_measures import TEXT_METRICS
from tallyhouse.operators.rows import with_column_no_inline
from tallyhouse.sources.scratch import Scratch

# Job timings are too noisy to distinguish costs below this threshold.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if `fails` is true for the named `TEXT_METRICS`."""

    name: str
    measures: tuple[str, ...]
    fails: Callable[..., Column]

    def on(self, metrics: Mapping[str, Column]) -> Column:
        """Build the rule's rejection predicate from the given metric expressions."""
        return self.fails(*(metrics[name] for name in self.measures))


@dataclass(frozen=True)
class CascadeStep:
    """A cascade rule, its runtime on the sample, and its rejection rate among rows reaching it."""

    rule: QualityRule
    seconds: float
    rejection: float


CORE_RULES = (
    QualityRule("too_short", ("n_words",), lambda words: words < 50),
    QualityRule(
        "repeated_phrases",
        ("n_repeat_words", "n_words"),
        lambda count, words: 2 * count > words,
    ),
)

RULES = (
    *CORE_RULES,
    QualityRule(
        "symbols",
        ("n_symbols", "n_words"),
        lambda symbols, words: symbols > 0.1 * words,
    ),
    QualityRule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, n: ~chars.between(2 * n, 12 * n),
    ),
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda count, lines: 2 * count > lines,
    ),
    QualityRule(
        "capitals", ("n_capitals", "word_chars"), lambda count, chars: 2 * count > chars
    ),
    QualityRule(
        "no_letters",
        ("n_letterless_words", "n_words"),
        lambda count, words: count > 0.3 * words,
    ),
    QualityRule(
        "bullet_lines",
        ("n_bullet_lines", "n_lines"),
        lambda count, lines: count > 0.9 * lines,
    ),
    QualityRule(
        "cut_off_lines",
        ("n_cut_off_lines", "n_lines"),
        lambda count, lines: count > 0.3 * lines,
    ),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Return `doc_id`, the metrics named in `report` and a `kept` flag for each input row.

    Reported metrics are computed once per row and reused by the rules. At most `sample_rows` rows
    are used to order the rules.

    Null texts are treated as empty, with all metrics 0, and long texts are not truncated. Null and
    duplicate ids pass through. Other columns are ignored, and empty input produces empty output.
    """
    metrics = _compute_metrics(text_or_empty())
    reported = F.struct("doc_id", *(metrics[name].alias(name) for name in report))
    rows = documents.select("doc_id", "text")
    metrics |= {name: F.col("reported")[name] for name in report}
    sample = _sample(rows, sample_rows).withColumn("reported", reported)
    cascade = plan_cascade(sample, rules, metrics)
    metrics_df = with_column_no_inline(rows, "reported", reported)
    return metrics_df.select(
        "reported.*", _passes_rules(cascade, metrics).alias("kept")
    )


def drop_failing(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """Filter to the rows that `apply_quality_rules` marks as kept, preserving all columns."""
    metrics = _compute_metrics(text_or_empty())
    cascade = plan_cascade(
        _sample(documents.select("text"), sample_rows), rules, metrics
    )
    return documents.where(_passes_rules(cascade, metrics))


def plan_cascade(
    sample: DataFrame, rules: Sequence[QualityRule], metrics: Mapping[str, Column]
) -> list[CascadeStep]:
    """Choose the rule evaluation order by profiling each rule's cost and rejections on `sample`."""
    predicates = [rule.on(metrics) for rule in rules]
    with Scratch(sample.sparkSession) as scratch:
        sample = scratch.keep(sample)
        patterns = sample.groupBy(F.array(*predicates)).count().collect()
        scan_seconds = min(
            _time_expression(sample, F.col("text").isNull()) for _ in range(2)
        )
        seconds = [
            max(_time_expression(sample, predicate) - scan_seconds, _MIN_SECONDS)
            for predicate in predicates
        ]
    return order_rules(rules, seconds, patterns)


def order_rules(
    rules: Sequence[QualityRule],
    seconds: Sequence[float],
    patterns: Sequence[tuple[list[bool], int]],
) -> list[CascadeStep]:
    """Order rules by rejections per second, given the document count for each failure pattern.

    Rejections are counted only among documents that pass the earlier rules, so redundant rules
    rank lower. Ties go to the cheaper rule, then to the one listed first.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        rejected = {
            i: sum(count for failed, count in patterns if failed[i]) for i in pending
        }
        _, _, best = min((-rejected[i] / seconds[i], seconds[i], i) for i in pending)
        remaining_docs = sum(count for _, count in patterns)
        steps.append(
            CascadeStep(
                rules[best], seconds[best], rejected[best] / max(remaining_docs, 1)
            )
        )
        patterns = [(failed, count) for failed, count in patterns if not failed[best]]
        pending.remove(best)
    return steps


def _compute_metrics(text: Column) -> dict[str, Column]:
    return {
        name: metric_fn(text).cast("long") for name, metric_fn in TEXT_METRICS.items()
    }


def _passes_rules(
    cascade: Sequence[CascadeStep], metrics: Mapping[str, Column]
) -> Column:
    """Return whether a row passes all rules. `coalesce` short-circuits at the first failure."""
    failures = [F.when(step.rule.on(metrics), False) for step in cascade]
    return F.coalesce(*failures, F.lit(True))


def _sample(rows: DataFrame, size: int) -> DataFrame:
    return rows.sample(min(size / max(rows.count(), 1), 1.0), seed=0).limit(size)


def _time_expression(sample: DataFrame, expr: Column) -> float:
    start_time = time.perf_counter()
    sample.select(expr).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time
