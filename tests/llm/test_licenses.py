"""Test the suffix automaton and license scan against brute-force references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import licenses, reports
from tallyhouse.llm.license_templates import NOTICES
from tallyhouse.llm.lists import Lists
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    LONG_TEXT,
    to_multiset,
    documents,
    replace_words,
    lower,
    generate_text,
)

NOTICE_TEXT_BY_LABEL = {
    template.label: " ".join(template.wording.split()) for template in NOTICES
}
LICENSE_BY_PHRASE = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@given(
    st.lists(st.text("012", max_size=9), max_size=4),
    st.lists(st.text("012x", max_size=15)),
)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_and_end_positions_match_brute_force(templates, texts):
    templates = [*templates, "012"]
    automaton = SuffixAutomaton([list(map(int, template)) for template in templates])
    tokens = np.array(["012".find(char) for char in "".join(texts)], int)
    token_lists = Lists.counting(np.array(list(map(len, texts)), int)).holding(tokens)
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    for prefix, length, state in zip(
        prefixes, *automaton.matching_statistics(token_lists), strict=True
    ):
        suffixes = (prefix[start:] for start in range(len(prefix) + 1))
        longest_match = next(
            suffix for suffix in suffixes if any(suffix in t for t in templates)
        )
        assert length == len(longest_match)
        assert set(automaton.endings[state]) == {
            (template_index, end)
            for template_index, template in enumerate(templates)
            for end in range(1, len(template) + 1)
            if template[:end].endswith(longest_match)
        }


def test_chains_partial_matches_of_edited_notice(spark):
    bsd_words = NOTICE_TEXT_BY_LABEL["bsd"].split(" ")
    rows = [
        (
            1,
            f"{generate_text(1, 10)} {replace_words(NOTICE_TEXT_BY_LABEL['mit'], range(8, 85, 9))} {generate_text(2, 10)}",
        ),
        (
            2,
            f"{LONG_TEXT} {NOTICE_TEXT_BY_LABEL['isc'].upper()} {NOTICE_TEXT_BY_LABEL['isc']}",
        ),
        (
            3,
            f" {generate_text(3, 40)} ".join(
                " ".join(bsd_words[n : n + 15]) for n in range(0, 75, 15)
            ),
        ),
        (4, NOTICE_TEXT_BY_LABEL["lgpl"]),
    ]
    spans_by_id = dict(
        licenses.scan_licenses(documents(spark, rows)).drop("n_words").collect()
    )
    (mit_span,) = spans_by_id[1]
    assert (mit_span.label, mit_span.first_word) == (
        "mit",
        10,
    ) and 0.8 < mit_span.coverage < 0.95
    assert [
        (s.label, s.first_word, s.end_word, s.coverage) for s in spans_by_id[2]
    ] == [
        ("isc", 120_000, 120_034, 1.0),
        ("isc", 120_034, 120_068, 1.0),
    ]
    assert spans_by_id[3] == []
    assert [
        span.label for span in spans_by_id[4] if span.end_word - span.first_word > 9
    ] == ["lgpl"]


def test_report_includes_all_key_phrase_occurrences(spark, sample_rows, corpus_folder):
    rows = sample_rows + [
        (
            -1,
            "CC-BY cc cc_by, all all\nRIGHTS... reserved; écc by, general public licenses",
            "a",
        ),
        (-2, "cc", "a"),
        (
            -3,
            f"by {NOTICE_TEXT_BY_LABEL['gpl']} Licensed under the Apache License, Version 2.0",
            "a",
        ),
    ]

    def build_expected_row(doc_id, text, _):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        label_by_position = {
            start: label
            for phrase, label in LICENSE_BY_PHRASE.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        return (
            doc_id,
            len(words),
            len(label_by_position),
            *position_bounds,
            ",".join(sorted(set(label_by_position.values()))),
        )

    result = reports.license_findings(spark, corpus_folder(rows)).collect()
    assert to_multiset(row[:6] for row in result) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in result
    )
    assert [row.labels for row in result if row.doc_id == -3] == ["apache-2.0,gpl"]
