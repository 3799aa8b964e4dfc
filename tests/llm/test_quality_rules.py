"""Test text metrics against a Python reference, and rule cascade ordering and short-circuiting."""

from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import quality_rules, reports
from tallyhouse.llm.quality_rules import RULES, QualityRule, CascadeStep
from tallyhouse.llm.text_measures import TEXT_METRICS
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    split_words,
)

WORDS = generate_text(1, 120).split(" ")
LINES = [" ".join(WORDS[start : start + 10]) for start in range(0, 120, 10)]

# Synthetic texts that each fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join(WORDS + WORDS[:50]),
    "symbols": "# ".join(WORDS),
    "word_length": " ".join(word * 4 for word in WORDS),
    "repeated_lines": "\n".join(f"{line}\nHome\nTop" for line in LINES),
    "capitals": " ".join(WORDS).upper(),
    "no_letters": " ".join(f"{word} {i}" for i, word in enumerate(WORDS)),
    "bullet_lines": "\n".join(f" • {line}" for line in LINES),
    "cut_off_lines": "...\r\n".join(LINES),
}


def test_each_rule_rejects_only_its_failing_example(spark):
    metrics = {
        name: metric_fn(F.col("text")) for name, metric_fn in TEXT_METRICS.items()
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(rule.on(metrics), rule.name) for rule in RULES)
    )
    corpus = documents(
        spark, list(enumerate([*FAILING_TEXT_BY_RULE.values(), "\n".join(LINES)]))
    )
    assert to_multiset(corpus.select("doc_id", failed_rules)) == to_multiset(
        enumerate([*FAILING_TEXT_BY_RULE, ""])
    )


def test_cascade_keeps_only_documents_passing_all_rules(spark):
    valid_df = quality_rules.drop_failing(
        documents(spark, [*enumerate(FAILING_TEXT_BY_RULE.values()), *EDGE_CASE_ROWS])
    )
    assert to_multiset(valid_df) == to_multiset(documents(spark, EDGE_CASE_ROWS[5:-1]))


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    rules = [
        QualityRule(name, (), F.lit) for name in ["thorough", "cheap", "echo", "idle"]
    ]
    failure_patterns = [
        ([True, True, True, False], 30),
        ([True] + [False] * 3, 20),
        ([False] * 4, 50),
    ]
    steps = quality_rules.order_rules(rules, [10, 1, 2, 0.5], failure_patterns)
    assert [(step.rule.name, step.rejection) for step in steps] == [
        ("cheap", 0.3),
        ("thorough", 2 / 7),
        ("idle", 0),
        ("echo", 0),
    ]


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    asserting_rule = QualityRule(
        "guarded",
        ("n_words",),
        lambda n_words: F.assert_true(n_words >= 50).isNotNull(),
    )
    cascade = [CascadeStep(rule, 0, 0) for rule in (RULES[0], asserting_rule)]
    monkeypatch.setattr(quality_rules, "plan_cascade", lambda *_: cascade)
    result = quality_rules.apply_quality_rules(
        documents(spark, [(1, "short"), (2, generate_text(2, 50))])
    )
    assert to_multiset(result) == to_multiset([(1, False), (2, True)])


def test_reported_metrics_match_python_reference(spark, sample_rows, corpus_folder):
    rows = sample_rows + [
        (-1, "a a a a", "a"),
        (-2, "a b c x a b\tc\n\n \n \nx\nx\r\nx ab c a bc <#*$%&|>", "a"),
        (-3, "x y " * 30_000, "a"),
    ]

    def build_expected_row(doc_id, text, _):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
        symbol_count = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
        metrics = (
            len(words),
            len("".join(words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        return doc_id, *metrics, failed

    report = reports.rule_verdicts(spark, corpus_folder(rows))
    assert "Python" not in get_physical_plan(report)
    result = report.collect()
    assert to_multiset(row[:7] for row in result) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)
    assert 0.6 < sum(row.kept for row in result) / len(result) < 0.9
