"""Test the label model on simulated votes and the classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality_model, reports
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.label_model import fit_label_model
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    is_good = rng.random((200_000, 1)) < 0.7
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.95, 0.9, 0.7, 0.99, 0.6], [0.9, 0.6, 0.85, 0.3, 0.7]]
    )
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


@pytest.mark.parametrize("vote", [1, -1])
def test_posterior_matches_label_for_single_class_corpus(vote):
    votes = np.full((1, 4), vote)
    (good_probability,) = fit_label_model(votes, np.array([10**9])).posterior(votes)
    assert good_probability == pytest.approx(max(vote, 0), abs=0.01)


def test_predicts_held_out_labels(spark, large_source):
    corpus, labels = (
        read_table(spark, large_source, name) for name in ["documents", "labels"]
    )
    is_held_out = F.col("doc_id") % 4 == 0
    aspects = quality_model.build_default_aspects(corpus, labels.where(~is_held_out))
    scores = quality_model.score_documents(
        corpus, quality_model.train_scorers(corpus, aspects)
    )
    predictions = scores.join(labels.where(is_held_out), "doc_id").toPandas()
    assert ((predictions.quality_score >= 0.5) == predictions.quality).mean() > 0.99
    retention_rates = predictions.groupby(["quality", "toxic"]).kept.mean()
    assert (
        retention_rates[1, 0] > 0.99
        and retention_rates[1, 1] < 0.15
        and retention_rates[0, 0] < 0.02
    )


def test_drops_low_quality_and_blank_texts_and_keeps_valid_edge_cases(spark):
    word_lists = [generate_text(seed, 80).split(" ") for seed in range(12)]
    # Synthetic texts, deliberately corrupted for this test.
    low_quality_texts = [
        *("### ".join(words) for words in word_lists[:4]),
        *("!! ".join(words).upper() for words in word_lists[4:8]),
        *(" ".join(sorted(words[:4] * 20)) for words in word_lists[8:]),
    ]
    valid_rows = [
        (seed, generate_text(seed, 60 + seed)) for seed in range(100, 160)
    ] + EDGE_CASE_ROWS[5:-1]
    corpus = documents(
        spark,
        [
            *enumerate(low_quality_texts),
            *valid_rows,
            *EDGE_CASE_ROWS[:3],
            EDGE_CASE_ROWS[-1],
        ],
    )
    scorers = quality_model.train_scorers(
        corpus, quality_model.build_default_aspects(corpus)
    )
    assert to_multiset(quality_model.drop_rejected(corpus, scorers)) == to_multiset(
        documents(spark, valid_rows)
    )
    scores = quality_model.score_documents(corpus, scorers).where(
        "doc_id BETWEEN 9001 AND 9003"
    )
    assert to_multiset(scores.drop("doc_id")) == {(False, 0.0, 0.0): 3}


def test_rejects_all_documents_when_corpus_has_no_words(spark, corpus_folder):
    folder = corpus_folder(
        EDGE_CASE_ROWS[:3], labels=[(9001, None, None), (9002, 0, 1), (None, 1, 0)]
    )
    assert to_multiset(reports.weak_label_quality(spark, folder), "kept") == {
        (False,): 3
    }
