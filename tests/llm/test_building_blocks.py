"""Tests for hashing, block splitting, the Bloom filter and behavior shared by all reports."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import blocks, bloom, reports
from tallyhouse.llm.hashing import NOT_SPACE, hash_words, mix64, shingles
from tallyhouse.llm.lists import to_signed
from tests.llm.corpora import lower, split_words

TEXTS = st.lists(st.none() | st.text("aAbé \n\x00", max_size=40), max_size=6)


def assert_one_to_one(hashes, items):
    assert hashes.sizes().tolist() == list(map(len, items))
    flat_items = [item for row in items for item in row]
    assert (
        len(set(zip(hashes.values, flat_items)))
        == len(set(hashes.values))
        == len(set(flat_items))
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_and_shingle_hashes_match_iff_inputs_are_equal(texts):
    words = [split_words(lower(text)) for text in texts]
    word_hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    assert_one_to_one(word_hashes, words)
    trigrams = [
        list(zip(row, row[1:], row[2:])) or [tuple(row)] * bool(row) for row in words
    ]
    assert_one_to_one(shingles(word_hashes, 3), trigrams)


def test_blocks_cover_all_rows_and_are_bounded_by_bytes_and_rows():
    texts = pa.array(["x" * 300_000] * 5 + [None] * 2000)
    block_slices = blocks.blocks(texts)
    assert [row for block in block_slices for row in range(len(texts))[block]] == list(
        range(len(texts))
    )
    assert (
        max(texts[block].nbytes for block in block_slices)
        < blocks.BLOCK_BYTES + 300_000
    )
    assert max(len(texts[block]) for block in block_slices) <= 512


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    keys, absent_keys = mix64(np.arange(200_000)).reshape(2, -1)
    levels = 1 + np.arange(len(keys)) % 4
    df = spark.createDataFrame(pa.table({"key": to_signed(keys), "level": levels}))
    bloom_filter = bloom.build_filter(df, levels.sum(), bits_per_entry=10)
    assert bloom_filter.cells.nbytes * 8 == pytest.approx(10 * levels.sum(), rel=0.7)
    estimated_levels = bloom_filter.levels(keys, highest=9)
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.03
    assert bloom_filter.holds(absent_keys).mean() < 0.03


@pytest.mark.parametrize(
    "run",
    [
        reports.repeated_passage_removal,
        reports.license_findings,
        reports.benchmark_contamination,
        reports.weak_label_quality,
        reports.secret_findings,
        reports.near_duplicate_groups,
        reports.source_mixture,
        reports.archived_pages,
        reports.language_model_scores,
        reports.rule_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, corpus_folder, run):
    assert run(spark, corpus_folder()).collect() == []
