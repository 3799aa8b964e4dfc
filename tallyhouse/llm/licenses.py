"""Detect licence names and notices in documents, including edited notices.

Each document is streamed through a single suffix automaton built from all templates, which finds
the longest exact match ending at each word. Long matches that appear in the same order in the
document and a template are chained into a span, which is scored by its coverage of the template.
The scan takes one pass and no shuffle, regardless of the number of templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.hashing import LETTER_OR_DIGIT, hash_words, lookup_sorted
from tallyhouse.llm.license_templates import TEMPLATES, Template
from tallyhouse.llm.suffix_automaton import SuffixAutomaton

# Limits the size of the automaton sent to every executor, which has at most two states per word.
MAX_TEMPLATE_WORDS = 200_000

_SCAN_RESULT_TYPE = (
    "struct<n_words long, spans array<struct<"
    "first_word long, end_word long, template int, label string, coverage double>>>"
)


class _ExactMatch(NamedTuple):
    """A run of matching words, with exclusive end offsets in the document and the template."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    """Chained matches from word `start` to word `end` of a document, totalling `covered` words."""

    covered: int
    start: int
    end: int
    template_end: int


class _Span(NamedTuple):
    first_word: int
    end_word: int
    template: int
    label: str
    coverage: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match_words: int = 4,
    max_gap: int = 12,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `spans` that match a template for each input row.

    Words are runs of digits, letters and non-ASCII characters, compared after ASCII lowercasing.
    A span has `first_word` and `end_word` (zero-based, end exclusive), the `template` index, its
    `label` and the `coverage`. Templates that require full coverage are reported at every
    occurrence. Other templates are matched by chaining exact matches of at least `min_match_words`
    words that are at most `max_gap` words apart. When chained spans overlap, only the one with the
    highest coverage is reported, with ties going to the earlier span.

    Null and empty texts have no words or spans. Texts are never truncated, and null or duplicate
    ids are passed through. Other columns are ignored, and empty input produces empty output.
    """
    scan_udf = make_text_udf(
        _Scanner(templates, min_match_words, max_gap).scan, _SCAN_RESULT_TYPE
    )
    return documents.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], min_match_words: int, max_gap: int
    ):
        template_texts = pa.array(
            [template.wording for template in templates], pa.string()
        )
        words = hash_words(template_texts, LETTER_OR_DIGIT)
        if len(words.values) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
            )
        self._templates = templates
        self._min_piece = min_match_words
        self._max_gap = max_gap
        self._sizes = words.sizes().tolist()
        self._vocabulary, token_ids = np.unique(words.values, return_inverse=True)
        sequences = words.holding(token_ids)
        self._automaton = SuffixAutomaton(
            [sequences[i].tolist() for i in range(len(words))]
        )
        self._completes_any = np.array(list(map(bool, self._automaton.completed)))

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[_Span]]]:
        words = hash_words(texts, LETTER_OR_DIGIT)
        token_ids = words.holding(lookup_sorted(self._vocabulary, words.values))
        lengths, states = self._automaton.matching_statistics(token_ids)
        match_stats = words.owners(), words.positions() + 1, lengths, states

        def filter_match_stats(mask: np.ndarray) -> Iterator[tuple[int, ...]]:
            return zip(*(column[mask].tolist() for column in match_stats), strict=True)

        spans = [[] for _ in range(len(words))]
        for row, end, length, state in filter_match_stats(self._completes_any[states]):
            for template_id in self._automaton.completed[state]:
                size = self._sizes[template_id]
                if length >= size and self._templates[template_id].min_coverage >= 1:
                    spans[row].append(
                        self._span(
                            template_id, _MatchChain(size, end - size, end, size)
                        )
                    )

        matches_by_row = defaultdict(lambda: defaultdict(list))
        is_maximal = (lengths >= self._min_piece) & (np.roll(lengths, -1) <= lengths)
        for row, end, length, state in filter_match_stats(is_maximal):
            for template_id, template_end in self._automaton.endings[state]:
                if self._templates[template_id].min_coverage < 1:
                    matches_by_row[row][template_id].append(
                        _ExactMatch(end, template_end, length)
                    )
        for row, matches_by_template in matches_by_row.items():
            spans[row] += self._notices(matches_by_template)
        return words.sizes(), [sorted(row_spans) for row_spans in spans]

    def _notices(
        self, matches_by_template: dict[int, list[_ExactMatch]]
    ) -> list[_Span]:
        """Select a document's non-overlapping spans that meet `min_coverage`, best coverage first."""
        candidates = [
            span
            for template_id, matches in matches_by_template.items()
            for chain in _chain_matches(matches, self._max_gap)
            if (span := self._span(template_id, chain)).coverage
            >= self._templates[template_id].min_coverage
        ]
        selected_spans, covered_positions = [], set()
        for span in sorted(candidates, key=lambda span: (-span.coverage, span)):
            if covered_positions.isdisjoint(
                positions := range(span.first_word, span.end_word)
            ):
                selected_spans.append(span)
                covered_positions.update(positions)
        return selected_spans

    def _span(self, template_id: int, chain: _MatchChain) -> _Span:
        coverage = chain.covered / self._sizes[template_id]
        return _Span(
            chain.start,
            chain.end,
            template_id,
            self._templates[template_id].label,
            coverage,
        )


def _chain_matches(matches: list[_ExactMatch], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match, given `matches` in document order."""
    chains = []
    for end, template_end, length in matches:
        best = _MatchChain(length, end - length, end, template_end)
        for previous in reversed(chains):
            doc_advance = end - previous.end
            template_advance = template_end - previous.template_end
            if doc_advance - length > max_gap:
                break
            gain = min(length, doc_advance, template_advance)
            if gain > 0 and template_advance - length <= max_gap:
                best = max(
                    best,
                    _MatchChain(
                        previous.covered + gain, previous.start, end, template_end
                    ),
                )
        chains.append(best)
    return chains
