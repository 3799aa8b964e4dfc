"""Test trigram queries and the secret scan against a full regex scan of every text.

All credentials in this file are synthetic test data.
"""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm import reports, secret_scan
from tallyhouse.llm.secret_scan import SecretRule
from tallyhouse.llm.trigram_index import build_index, search_index
from tallyhouse.llm.trigram_query import AllOf, build_trigram_query
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, to_multiset, documents

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 3
GITHUB = "ghp_" + "x" * 36
ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", r"()(AKIA[A-Z0-9]+)", 20),
    ("hex", r"()([0-9a-f]+)", 24),
]

REGEX_ATOMS = st.sampled_from(
    ["a", "b", "C", "é", "abC", "[ab]", "[^a]", ".", r"\w", r"\b", "(?=a)"]
)
REGEX_PATTERNS = st.recursive(
    st.lists(REGEX_ATOMS, min_size=1, max_size=4).map("".join),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "({}|{})", "({})?{}", "(?:{})+{}", "(?i:{}){}", "({}){{2,3}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=4,
)


def matches_query(query, text):
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


@given(REGEX_PATTERNS, st.data())
@settings(deadline=None, max_examples=300)
def test_trigram_query_has_no_false_negatives(pattern, data):
    fragments = st.lists(
        st.sampled_from(["a", "b", "C", "c", "A", "é", "abC", " "]), max_size=10
    )
    query = build_trigram_query(pattern)
    for text in data.draw(st.lists(fragments.map("".join), min_size=10, max_size=10)):
        assert (
            query is None
            or matches_query(query, text)
            or not re.search(pattern, text, re.ASCII)
        )


def test_only_rule_without_required_trigram_needs_full_scan():
    queries = {
        rule.kind: build_trigram_query(rule.pattern) for rule in secret_scan.RULES
    }
    assert [kind for kind, query in queries.items() if query is None] == ["hex"]
    assert matches_query(queries["assign"], "ApiKey") and not matches_query(
        queries["assign"], "pass the api"
    )


def test_materialized_index_supports_new_rules(spark, at_scale):
    corpus = documents(
        spark, [(1, "PIN 1234"), (2, "pin code"), (3, "code 1234"), *EDGE_CASE_ROWS[:5]]
    )
    index = materialize(build_index(corpus))
    rule = SecretRule("pin", r"(?i)pin \d{4}")
    candidates = search_index(index, {0: build_trigram_query(rule.pattern)})
    hashed_df = corpus.select("doc_id", F.xxhash64("text").alias("text_hash"))
    assert to_multiset(
        hashed_df.join(candidates, "text_hash"), "doc_id"
    ) == to_multiset([(1,), (2,)])
    findings = secret_scan.scan_secrets(corpus, [rule], index).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert to_multiset(findings) == to_multiset([(1, 0, 0, 8, "pin")])


def test_redaction_replaces_only_secrets(spark):
    rows = [
        (1, f"😀 token = '{HEX}' and {ACCESS}"),
        (None, f"{GITHUB} db://me:made-up@host"),
    ] * 2
    redacted_rows = [
        (1, "😀 token = '[REDACTED]' and [REDACTED]"),
        (None, "[REDACTED] db://me:[REDACTED]@host"),
    ]
    result = secret_scan.redact_secrets(documents(spark, rows + EDGE_CASE_ROWS))
    expected = documents(spark, redacted_rows * 2 + EDGE_CASE_ROWS)
    assert to_multiset(result.drop("n_chars")) == to_multiset(expected.drop("n_chars"))


def test_report_matches_full_scan(spark, sample_rows, corpus_folder):
    rows = sample_rows + [
        (
            -1,
            f'😀 PassWord" : "{HEX} api_key={ACCESS} {ACCESS[:-1]} {HEX[1:]} {GITHUB}',
            "a",
        ),
        (-2, "token: token: hidden1 secret=short toKen=kelvin1 passwd\t=tabbed1", "a"),
        (-3, f"{LONG_TEXT} apikey:abc.def", "a"),
        (-4, "tok", "a"),
        (-5, "en=abcdefg", "a"),
    ]

    def build_expected_row(doc_id, text, _):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[2]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
        )

    result = reports.secret_findings(spark, corpus_folder(rows)).collect()
    assert to_multiset(row[:5] for row in result) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert [row.spans for row in result if row.doc_id == -1] == [
        "assign:2:39,hex:15:39,assign:40:68,access:48:68,github:113:153"
    ]
