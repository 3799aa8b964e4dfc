"""Test language model scores against a reference implementation using in-memory counts."""

import math
import re
import zlib
from collections import Counter

import pytest

from tallyhouse.llm import bloom, language_model, ngram_counts, reports
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower,
    generate_text,
    split_words,
)

END_TOKEN = " "


def reference_tokens(text):
    return [*split_words(lower(text)), END_TOKEN]


def reference_ngrams(text, order):
    """Yield the n-grams ending at each token as (history, token) pairs, shortest first."""
    previous = [((), END_TOKEN)] * order
    for token in reference_tokens(text):
        previous = [((), token), *(((n, previous[n]), token) for n in range(order - 1))]
        yield previous


def reference_score(text, counts, order, prior):
    def quantised_count(ngram):
        return 0.75 * 2 ** counts[ngram].bit_length() - 0.5 if counts[ngram] else 0

    unigram_counts = [count for (history, _), count in counts.items() if not history]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    score = 0
    for unigram, *higher_order_ngrams in reference_ngrams(text, order):
        probability = (quantised_count(unigram) + 0.5) / smoothed_total
        for ngram in higher_order_ngrams:
            probability = (quantised_count(ngram) + prior * probability) / (
                quantised_count(ngram[0][1]) + prior
            )
        score += math.log10(probability)
    return score


@pytest.mark.parametrize(
    "filter_bytes", [bloom.MAX_BYTES, 100_000], ids=["whole", "overflowing"]
)
def test_scores_match_quantised_reference(spark, at_scale, monkeypatch, filter_bytes):
    monkeypatch.setattr(bloom, "MAX_BYTES", filter_bytes)
    training_rows = [
        (n, generate_text(n % 12, 20 + 5 * n)) for n in range(20)
    ] + EDGE_CASE_ROWS[:5]
    rows = [
        *training_rows,
        (50, generate_text(50, 60)),
        (51, " ".join(reversed(generate_text(3, 80).split()))),
    ]
    model = language_model.train_language_model(
        documents(spark, training_rows), 3, bits_per_entry=2000
    )
    assert (model.lowest_level > 1) == (filter_bytes == 100_000)
    scores = language_model.score_texts(documents(spark, rows), model, prior=5)
    counts = Counter(
        ngram
        for row in training_rows
        for ngrams in reference_ngrams(row[1], 3)
        for ngram in ngrams
    )
    expected = {row[0]: reference_score(row[1], counts, 3, 5) for row in rows}
    assert {row.doc_id: row.score for row in scores.collect()} == pytest.approx(
        expected
    )


def test_baseline_is_exact_and_model_outperforms_it(
    spark, sample_rows, corpus_folder, monkeypatch
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 100)

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(
        t
        for row in sample_rows
        if not is_held_out(row[0])
        for t in reference_tokens(row[1])
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = {}
    for doc_id, text, _ in sample_rows:
        token_counts = [counts[token] for token in reference_tokens(text)]
        exact_fields = (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        expected[exact_fields] = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )

    result = reports.language_model_scores(spark, corpus_folder(sample_rows)).collect()
    assert len(result) == len(sample_rows)
    assert {row[:5]: row.base_score for row in result} == pytest.approx(expected)
    held_out_rows = [row for row in result if row.held_out and row.doc_id < 9000]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_count_ngrams_shuffles_three_columns_once(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(ngram_counts, "materialize", explain_and_materialize)
    counts = ngram_counts.count_ngrams(
        documents(spark, [(1, "a b a"), (2, "A")]), order=2
    )
    assert (counts.tokens, counts.distinct_tokens) == (6, 3)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["3"]


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train_language_model(documents(spark, []))
    (row,) = language_model.score_texts(
        documents(spark, [(1, "two words")]), model
    ).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0)


def test_quantisation_keeps_log_probability_negative(spark):
    corpus = documents(spark, [(1, "word " * 4096)])
    (row,) = language_model.score_texts(
        corpus, language_model.train_language_model(corpus)
    ).head(1)
    assert row.score < 0
