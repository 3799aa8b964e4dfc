"""Tests for Smith-Waterman alignment and detection of injected benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, reports
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.decontamination import GAP, MATCH, MISMATCH, smith_waterman
from tests.datasets import create_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    generate_text,
)

BENCHMARK_ITEMS = [generate_text(500 + item_id, 40) for item_id in range(6)]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
@settings(deadline=None, max_examples=300)
def test_alignment_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_verbatim_and_edited_copies_without_false_positives(spark, at_scale):
    words = BENCHMARK_ITEMS[2].split(" ")
    contaminated_rows = [
        (
            1,
            f"{generate_text(1, 250)} {BENCHMARK_ITEMS[0].upper()} {generate_text(2, 20)}",
        ),
        (
            2,
            f"{generate_text(3, 10)} {replace_words(BENCHMARK_ITEMS[1], range(2, 40, 5))}",
        ),
        (3, " ".join([*words[:10], "so to speak", *words[10:25], *words[28:]])),
        (4, f"{LONG_TEXT} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[0]}"),
        (None, BENCHMARK_ITEMS[3]),
        (None, BENCHMARK_ITEMS[3]),
        *(
            (doc_id, f"{generate_text(doc_id, doc_id)} {BENCHMARK_ITEMS[4]}")
            for doc_id in range(100, 160)
        ),
    ]
    clean_rows = [
        (5, f"{generate_text(4, 30)} {' '.join(BENCHMARK_ITEMS[5].split(' ')[:9])}"),
        *EDGE_CASE_ROWS,
    ]
    edge_case_items = [
        (7, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (8, None),
        (9, ""),
        (None, generate_text(9, 20)),
        (10, "One"),
    ]
    benchmark = create_dataframe(
        spark, [*enumerate(BENCHMARK_ITEMS), *edge_case_items], SCHEMAS["benchmark"]
    )
    corpus = documents(spark, contaminated_rows + clean_rows)
    leaks = decontamination.find_leaks(corpus, benchmark)

    report = decontamination.contamination_report(corpus, leaks).collect()
    expected = [
        (row[0], row in contaminated_rows) for row in contaminated_rows + clean_rows
    ]
    assert to_multiset(row[:2] for row in report) == to_multiset(expected)
    results_by_doc_id = {row.doc_id: row[2:] for row in report}
    assert results_by_doc_id[1] == (1, 0, 1.0, 250, 290)
    assert results_by_doc_id[2] == (1, 1, 0.7, 10, 50)
    assert results_by_doc_id[3] == (1, 2, 0.85, 0, 40)
    assert results_by_doc_id[4] == (2, 3, 1.0, 120_000, 120_040)
    assert to_multiset(decontamination.drop_contaminated(corpus, leaks)) == to_multiset(
        documents(spark, clean_rows)
    )


def test_detects_partial_matches_of_long_benchmark_items(spark, corpus_folder):
    suffix = " ".join(LONG_TEXT.split(" ")[-300:])
    rows = [
        (1, LONG_TEXT),
        (2, f"{generate_text(2, 50)} {suffix}"),
        (3, generate_text(3, 500)),
        (4, "a b " * 9000),
    ]
    corpus_dir = corpus_folder(rows, benchmark=[(7, LONG_TEXT), (8, "a b " * 50_000)])
    result = reports.benchmark_contamination(spark, corpus_dir)
    expected = [(1, 7, 1.0), (2, 7, 0.75), (3, None, None), (4, 8, 1.0)]
    assert to_multiset(result, "doc_id", "item_id", "score") == to_multiset(expected)


def test_empty_benchmark_reports_no_contamination(spark, corpus_folder):
    result = reports.benchmark_contamination(
        spark, corpus_folder([(1, BENCHMARK_ITEMS[0])])
    )
    assert to_multiset(result) == to_multiset([(1, False, 0, None, None, None, None)])
