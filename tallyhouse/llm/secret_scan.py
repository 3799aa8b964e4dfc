"""Detect and redact credentials using a trigram index.

Each rule's regular expression is compiled to a Boolean trigram query. The index returns a small
set of candidate texts, and the regex runs only on those. Only rules without a required trigram
need a full scan.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.corpus import pack_row
from tallyhouse.llm.trigram_index import build_index, search_index
from tallyhouse.llm.trigram_query import build_trigram_query, trigrams_of
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

PLACEHOLDER = "[REDACTED]"

_SPANS_TYPE = "array<struct<start long, rule int, end long, kind string>>"


class SecretRule(NamedTuple):
    """A regex (using `re.ASCII`) whose capture `group` is a secret if at least `min_length` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", group=1),
    SecretRule("url_login", r"://[^\s:/@]+:([^\s/@\[\]]+)@", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

RULES = CORE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the matched `spans`, sorted by `start` then `rule`, for each input row.

    A span covers the whole match in code points (`end` is exclusive) and identifies the rule by its
    index and `kind`. Each rule's matches are leftmost and non-overlapping; a match whose secret is
    too short is dropped but still consumes its text. Pass the stored result of `build_index` for
    these documents as `index` to try new rules without reindexing.

    Null and empty texts have no spans, and long texts are not truncated. Null and duplicate ids
    pass through. Other columns are ignored, and empty input produces empty output.
    """

    def find_spans(texts: pa.Array, candidate_rules: pa.Array) -> list[list[tuple]]:
        return [
            sorted(
                (m.start(), i, m.end(), rules[i].kind)
                for i, m in _iter_matches(text, rules, rule_ids)
            )
            for text, rule_ids in zip(
                texts.to_pylist(), candidate_rules.to_pylist(), strict=True
            )
        ]

    rows = _with_candidate_rules(documents.select("doc_id", "text"), rules, index)
    return rows.select(
        "doc_id",
        make_text_udf(find_spans, _SPANS_TYPE)("text", "to_try").alias("spans"),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each secret in `text` with `PLACEHOLDER`, preserving all rows and columns.

    Secrets are detected as in `scan_secrets`, and overlapping secrets share one placeholder. Null
    texts stay null.
    """

    def redact(text: str | None, rule_ids: list[int]) -> str | None:
        secret_spans = sorted(
            match.span(rules[i].group)
            for i, match in _iter_matches(text, rules, rule_ids)
        )
        segments, offset = [], 0
        for start, end in secret_spans:
            if start >= offset:
                segments.append(text[offset:start])
            offset = max(offset, end)
        return PLACEHOLDER.join([*segments, text[offset:]]) if secret_spans else None

    def redact_batch(texts: pa.Array, candidate_rules: pa.Array) -> list[str | None]:
        return list(map(redact, texts.to_pylist(), candidate_rules.to_pylist()))

    rows = _with_candidate_rules(
        documents.select(pack_row()), rules, index, text="row.text"
    )
    redacted = F.coalesce(
        make_text_udf(redact_batch, "string")("row.text", "to_try"), "row.text"
    )
    return rows.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _with_candidate_rules(
    rows: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    text: str = "text",
) -> DataFrame:
    """Add `to_try`: the indices of the rules that pass the trigram prefilter for the row's text."""
    queries = dict(enumerate(build_trigram_query(rule.pattern) for rule in rules))
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query is not None
    }
    full_scan_rules = F.lit(sorted(queries.keys() - indexed_queries.keys())).cast(
        "array<int>"
    )
    with Scratch(rows.sparkSession) as scratch:
        if index is None:
            query_trigrams = set().union(*map(trigrams_of, indexed_queries.values()))
            index = scratch.keep(build_index(rows.select(text), query_trigrams))
        candidates = materialize(search_index(index, indexed_queries))
    joined = lookup_join(
        rows.withColumn("text_hash", F.xxhash64(text)), candidates, ["text_hash"]
    )
    return joined.withColumn(
        "to_try", F.coalesce(F.concat(full_scan_rules, "numbers"), full_scan_rules)
    )


def _iter_matches(
    text: str | None, rules: Sequence[SecretRule], rule_ids: list[int]
) -> Iterator[tuple[int, re.Match]]:
    for rule_id in rule_ids:
        rule = rules[rule_id]
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match[rule.group] or "") >= rule.min_length:
                yield rule_id, match
