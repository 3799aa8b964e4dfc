"""Detect exact and edited copies of benchmark items in training documents.

An item's rare n-grams are used as seeds. Corpus passages are joined to items on those seeds, and
each pair that shares at least two is aligned word by word with the Smith-Waterman algorithm. A
Bloom filter of the seeds drops nearly all clean passages before the join. Only that filter and a
fixed-size word frequency table are broadcast, so the benchmark can be of any size.

Rarity is based on the corpus frequency of an n-gram's words, not of the n-gram itself. Otherwise
the most frequently leaked items would be left without seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Batches, map_partitions, make_text_udf
from tallyhouse.llm.bloom import LevelFilter, build_filter
from tallyhouse.llm.corpus import KEY_TYPE, document_key, pack_row
from tallyhouse.llm.hashing import LETTER_OR_DIGIT, hash_words, shingles
from tallyhouse.llm.lists import Lists
from tallyhouse.operators.joins import grid_join, lookup_join
from tallyhouse.sources.scratch import Scratch, materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_WORD_COUNTERS = 1 << 18
_SEEDS_TO_ALIGN = 2
_MIN_STRIDE = 128
_FILTER_BITS_PER_SEED = 64


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for matching a benchmark item.

    An n-gram of `seed_words` words is a seed if their total surprisal is at least `seed_bits`, or
    if it is in the rarer half of its item. An alignment must reach `min_score` relative to an exact
    match, and score as much as `min_words` matching words (or the whole item, if shorter). Items
    longer than `piece_words` are split into chunks to bound the size of each alignment; a match on
    any chunk counts.
    """

    seed_words: int = 3
    seed_bits: float = 32.0
    min_score: float = 0.5
    min_words: int = 8
    piece_words: int = 400


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching document `key` and benchmark `item_id`.

    `benchmark_df` has the columns `item_id` and `text`. `score` is 1 for an exact match, and
    `first_word` and `end_word` (zero-based, end exclusive) locate the best match, with ties broken
    by earliest position. Matching ignores case and ASCII punctuation.

    Null and empty texts never match, nor do items of at most `seed_words` words. Texts are never
    truncated. Duplicate documents are reported once, and items with identical words are reported
    under the smallest id; ids may be null. Other columns are ignored. The result is empty if either
    input is empty.
    """
    with Scratch(documents_df.sparkSession) as scratch:
        items_df = scratch.keep(
            _build_item_seeds(benchmark_df, _word_surprisal(documents_df), config)
        )
        passages_df = scratch.keep(
            _find_candidate_passages(documents_df, items_df, config)
        )
        seed_matches_df = grid_join(
            passages_df.select("passage", F.explode("seeds").alias("seed")),
            items_df.select(
                "item", F.size("seeds").alias("owned"), F.explode("seeds").alias("seed")
            ),
            ["seed"],
        )
        seed_counts_df = seed_matches_df.groupBy("passage", "item", "owned").count()
        pairs_df = seed_counts_df.where(
            F.col("count") >= F.least("owned", F.lit(_SEEDS_TO_ALIGN))
        )
        pairs_df = pairs_df.join(passages_df.drop("seeds"), "passage")
        pairs_df = lookup_join(pairs_df, items_df.drop("seeds"), ["item"], "inner")
        return materialize(_best_alignments(pairs_df, config))


def contamination_report(documents_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the `contaminated` flag, `n_items` matched and best match for each input row."""
    match = F.struct("item_id", "score", "first_word", "end_word")
    best_match = F.min_by(match, F.struct(-F.col("score"), "first_word", "item_id"))
    summary_df = leaks_df.groupBy("key").agg(
        F.count("*").alias("n"), best_match.alias("closest")
    )
    return lookup_join(
        documents_df.select("doc_id", document_key()), summary_df, ["key"]
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "closest.*",
    )


def drop_contaminated(documents_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents that appear in `leaks_df`, preserving all input columns."""
    keyed_df = documents_df.select(document_key(), pack_row())
    return lookup_join(keyed_df, leaks_df.select("key"), ["key"], "anti").select(
        "row.*"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in `passage`.

    Each cell packs its score in the high bits and its path's start in the low bits, so taking a
    maximum propagates both. Gaps along the passage are computed as a running maximum, which leaves
    a single loop over the item's words.
    """
    scale = 1 << 32
    columns = np.arange(len(passage) + 1)
    row = columns
    gap_penalties = columns * (GAP * scale)
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int((row >> 32).argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = score, start, end
    return best


def _tokenize(texts: pa.Array) -> Lists:
    return hash_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)


def _word_surprisal(documents_df: DataFrame) -> np.ndarray:
    """Compute corpus word surprisal in bits, indexed by word hash modulo `_WORD_COUNTERS`."""

    def count_words(blocks: Batches) -> Iterator[tuple]:
        counts = np.zeros(_WORD_COUNTERS, np.int64)
        for block in blocks:
            words = _tokenize(block["text"])
            np.add.at(counts, words.values % _WORD_COUNTERS, 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    counts_df = map_partitions(
        documents_df.select("text"), count_words, "counter int, n long"
    )
    totals = counts_df.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(_WORD_COUNTERS)
    counts[totals["counter"].to_numpy()] += totals["n"].to_numpy()
    return np.log2(counts.sum() / counts).astype(np.float32)


def _build_item_seeds(
    benchmark_df: DataFrame, surprisal: np.ndarray, config: ContaminationConfig
) -> DataFrame:
    """Return distinct chunks with a surrogate key `item`, `item_id`, `item_words` and `seeds`."""
    surprisal_bc = benchmark_df.sparkSession.sparkContext.broadcast(surprisal)

    def extract_seeds(blocks: Batches) -> Iterator[tuple]:
        for block in blocks:
            row_idx, words = _split_evenly(_tokenize(block["text"]), config.piece_words)
            ngrams = shingles(words, config.seed_words)
            is_seed = ngrams.holding(np.zeros(len(ngrams.values), bool))
            for chunk in np.flatnonzero(ngrams.sizes() >= _SEEDS_TO_ALIGN):
                word_bits = surprisal_bc.value[words[chunk] % _WORD_COUNTERS]
                bits = np.convolve(word_bits, np.ones(config.seed_words), "valid")
                is_seed[chunk][:] = bits >= min(
                    config.seed_bits, np.sort(bits)[(len(bits) - 1) // 2]
                )
            truncated_hashes = words.holding(words.values.astype(np.int32))
            yield block["item_id"].take(row_idx), truncated_hashes, ngrams.where(
                is_seed.values
            )

    schema = "item_id long, item_words array<int>, seeds array<long>"
    chunks_df = map_partitions(
        benchmark_df.select("item_id", "text"), extract_seeds, schema
    )
    deduped_df = chunks_df.groupBy("item_words", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return deduped_df.withColumns(
        {"item": F.monotonically_increasing_id(), "seeds": F.array_distinct("seeds")}
    )


def _split_evenly(words: Lists, max_words: int) -> tuple[np.ndarray, Lists]:
    """Split each text evenly into the fewest chunks of at most `max_words`.

    Return the source row index and the words of each chunk.
    """
    chunks = Lists.counting(-(-words.sizes() // max_words))
    row_idx = chunks.owners()
    starts = (
        words.bounds[row_idx]
        + words.sizes()[row_idx] * chunks.values // chunks.sizes()[row_idx]
    )
    return row_idx, Lists(words.values, np.append(starts, len(words.values)))


def _find_candidate_passages(
    documents_df: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return passages with enough Bloom filter hits, each with an id, `words` and matched `seeds`.

    Passages overlap by at least twice the longest item, so every match is fully contained in one.
    """
    max_words, num_seeds = items_df.agg(
        F.max(F.size("item_words")), F.sum(F.size("seeds"))
    ).first()
    stride = max(2 * (max_words or 0), _MIN_STRIDE)
    seeds_df = items_df.select(F.explode("seeds").alias("key"), F.lit(1).alias("level"))
    sc = documents_df.sparkSession.sparkContext
    cells_bc = sc.broadcast(
        build_filter(seeds_df, num_seeds or 0, _FILTER_BITS_PER_SEED).cells
    )

    def extract_passages(blocks: Batches) -> Iterator[tuple]:
        for block in blocks:
            words = _tokenize(block["text"])
            ngrams = shingles(words, config.seed_words)
            is_seed = LevelFilter(cells_bc.value).holds(ngrams.values)
            windows = Lists.counting(np.maximum((words.sizes() - 1) // stride, 1))
            row_idx = windows.owners()
            offsets = windows.values * stride
            indices = _window_indices(ngrams, row_idx, offsets, 2 * stride)
            is_candidate = indices.sums(is_seed[indices.values]) >= _SEEDS_TO_ALIGN
            row_idx = row_idx[is_candidate]
            offsets = offsets[is_candidate]
            word_idx = _window_indices(words, row_idx, offsets, 2 * stride)
            ngram_idx = _window_indices(ngrams, row_idx, offsets, 2 * stride)
            yield (
                block["key"].take(row_idx),
                offsets,
                word_idx.holding(words.values[word_idx.values].astype(np.int32)),
                ngram_idx.holding(ngrams.values[ngram_idx.values]).where(
                    is_seed[ngram_idx.values]
                ),
            )

    schema = f"key {KEY_TYPE}, offset long, words array<int>, seeds array<long>"
    passages_df = map_partitions(
        documents_df.select(document_key(), "text"), extract_passages, schema
    ).distinct()
    return passages_df.withColumns(
        {"passage": F.monotonically_increasing_id(), "seeds": F.array_distinct("seeds")}
    )


def _window_indices(
    lists: Lists, row_idx: np.ndarray, offsets: np.ndarray, width: int
) -> Lists:
    """Return indices into `lists.values` for a window of up to `width` at each (row, offset)."""
    windows = Lists.counting(np.clip(lists.sizes()[row_idx] - offsets, 0, width))
    return windows.holding(
        windows.values + windows.for_each_value(lists.bounds[row_idx] + offsets)
    )


def _best_alignments(pairs_df: DataFrame, config: ContaminationConfig) -> DataFrame:
    def align_pairs(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            pairs = zip(batch["item_words"], batch["words"], strict=True)
            results = [
                smith_waterman(a.values.to_numpy(), b.values.to_numpy())
                for a, b in pairs
            ]
            raw_scores, starts, ends = np.array(results, np.int64).reshape(-1, 3).T
            offsets = batch["offset"].to_numpy()
            sizes = batch["item_words"].value_lengths()
            scores = raw_scores / MATCH
            yield batch["key"], batch[
                "item_id"
            ], sizes, scores, starts + offsets, ends + offsets

    aligned_df = map_partitions(
        pairs_df.select("key", "item_id", "offset", "words", "item_words"),
        align_pairs,
        f"key {KEY_TYPE}, item_id long, size long, worth double, first_word long, end_word long",
    )
    threshold = F.greatest(
        config.min_score * F.col("size"), F.least("size", F.lit(config.min_words))
    )
    matches_df = aligned_df.where(F.col("worth") >= threshold).withColumn(
        "score", F.expr("worth / size")
    )
    match = F.struct("score", "first_word", "end_word")
    best_match = F.min_by(match, F.struct(-F.col("score"), "first_word")).alias("best")
    return (
        matches_df.groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
    )
