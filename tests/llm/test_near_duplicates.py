"""Test DartMinHash against exact similarities, and clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import near_duplicates, near_links, reports
from tallyhouse.llm.darts import dart_minhash_signatures
from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.lists import Lists
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    replace_words,
    lower,
    generate_text,
    split_words,
)


def brute_force_clusters(rows):
    def count_shingles(text):
        words = split_words(lower(text))
        return Counter(
            tuple(words[n : n + 5]) or text or "" for n in range(max(len(words) - 4, 1))
        )

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text, *_ in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for (a, counts_a), (b, counts_b) in combinations(shingle_counts.items(), 2):
        intersection = sum(
            min(counts_a[shingle], counts_b[shingle])
            for shingle in counts_a.keys() & counts_b.keys()
        )
        if 5 * intersection >= 4 * (counts_a.total() + counts_b.total() - intersection):
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


@pytest.mark.parametrize(("elements", "scale"), [(3, 0.1), (50, 1), (5000, 4)])
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).random((2, elements)) * scale + 0.01
    sets = Lists.counting(np.array([elements, 0, elements]))
    signature_a, _, signature_b = dart_minhash_signatures(
        sets.holding(mix64(sets.values)), weights.ravel(), 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)


def test_sample_clusters_match_brute_force(spark, small_source, sample_rows):
    expected = brute_force_clusters(sample_rows[: -len(EDGE_CASE_ROWS)])
    assert to_multiset(
        reports.near_duplicate_groups(spark, small_source)
    ) == to_multiset(expected)


def test_clusters_spanning_many_blocks_match_brute_force(spark, at_scale, monkeypatch):
    monkeypatch.setattr(near_links, "BLOCK_TEXTS", 8)
    rng, texts = random.Random(0), [generate_text(0, 150)]
    for i in range(90):
        parent = rng.choice([texts[0], *texts[-3:]])
        texts.append(
            replace_words(parent, rng.sample(range(150), rng.randint(1, 5)), f"e{i}")
        )
    texts += [f"{texts[0]} {generate_text(i, 50)}" for i in range(1, 30)] + texts[
        :1
    ] * 30
    rows = list(enumerate(texts))
    clusters = near_duplicates.cluster_near_duplicates(documents(spark, rows))
    expected = brute_force_clusters(rows)
    assert 30 < len({row[1] for row in expected}) < 100
    assert to_multiset(
        clusters, "key.doc_id", "class_id", "class_size", "kept"
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    borderline_text = generate_text(1, 54)
    original_rows = [
        (1, borderline_text),
        (2, generate_text(1, 43)),
        (3, "a b c d e " * 9),
        (4, "a b c d e " * 20),
    ]
    duplicate_rows = [
        (5, " ".join(borderline_text.split(" ")[10:])),
        (None, borderline_text),
        (9999, replace_words(LONG_TEXT, range(0, 120_000, 100))),
        (9998, "ONE"),
    ]
    corpus = documents(spark, duplicate_rows + original_rows + EDGE_CASE_ROWS)
    clusters = near_duplicates.cluster_near_duplicates(corpus)
    assert to_multiset(clusters.where("class_id = 1"), "class_size") == {(3,): 3}
    expected_rows = [
        *original_rows,
        EDGE_CASE_ROWS[0],
        *dict.fromkeys(EDGE_CASE_ROWS[2:-1]),
    ]
    assert to_multiset(
        near_duplicates.drop_near_duplicates(corpus, clusters)
    ) == to_multiset(documents(spark, expected_rows))
