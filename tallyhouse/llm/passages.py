"""Remove passages duplicated across documents using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed before every word
where the hash is a local minimum. Boundaries depend only on nearby content, so an insertion shifts
only the adjacent ones. Chunks are then matched by digest across the whole corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.hashing import NOT_SPACE, hash_spans, mix64
from tallyhouse.llm.lists import Lists, to_unsigned
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.skew import HotKeys, hot_keys_from_counts, find_hot_keys
from tallyhouse.sources.scratch import Scratch, materialize

GEAR = mix64(np.arange(256)).astype(np.uint32)
GEAR_SHIFT = 2
WINDOW_BYTES = 32 // GEAR_SHIFT

# Characters of three or more bytes include the scripts that are written without spaces.
_WIDE_CHAR_LEAD_BYTE = 0xE0

_TRIM_RESULT_TYPE = (
    "struct<text string, shared_words long, removed_words long, "
    "removed array<struct<start long, end long>>>"
)


@dataclass(frozen=True)
class Chunks:
    """Chunk digests, end byte offsets and word counts for each text in a block."""

    digests: Lists
    ends: Lists
    words: Lists


def remove_repeated_passages(
    documents: DataFrame, horizon: int = 3, min_words: int = 20
) -> DataFrame:
    """Remove passages from each document that also appear in a document with a smaller id.

    Chunks average `2 * horizon + 1` words. A run of matched chunks must have at least `min_words`
    words, which preserves common phrases and makes an isolated hash collision harmless. The few
    words between a passage's edge and the nearest chunk boundary remain; the defaults target
    50-word passages. Matching ignores wrapping and indentation, and the remaining text keeps its
    original whitespace.

    Returns one row per input row with `doc_id`, the remaining `text`, the `removed` spans as code
    point offsets into the original, `removed_words`, and `shared_words`, which is also counted for
    the document that retains the passage.

    Null and empty texts are unchanged, and long texts are not truncated. Rows with the same id are
    treated as one document, and repeats within a document are not removed. Null ids are ordered
    last. Other columns are ignored, and empty input produces empty output.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = documents.select("doc_id", "text", text_hash, _owner_id().alias("holder"))
    shared_by_text, hot_texts = _find_shared_chunks(rows, horizon)
    matched = salted_join(rows, shared_by_text, ["text_hash"], "left", hot=hot_texts)
    trim_udf = make_text_udf(
        partial(_trim_passages, horizon=horizon, min_words=min_words), _TRIM_RESULT_TYPE
    )
    candidate_text = F.when(F.col("shared").isNotNull(), F.col("text"))
    trimmed = trim_udf(candidate_text, "holder", "shared.digest", "shared.first")
    return matched.withColumn("trimmed", trimmed).select(
        "doc_id",
        F.coalesce("trimmed.text", "text").alias("text"),
        "trimmed.removed",
        "trimmed.removed_words",
        "trimmed.shared_words",
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << GEAR_SHIFT) + GEAR[byte]` at each byte by window doubling."""
    hashes, window = GEAR.take(data), 1
    while window < WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << (GEAR_SHIFT * window)
        window *= 2
    return hashes


def chunk_texts(texts: pa.Array, horizon: int) -> Chunks:
    """Split each text where the gear hash is the minimum within `horizon` words on either side.

    Consecutive whitespace is treated as one space. Every tied minimum becomes a boundary, so a
    short repeated phrase produces the same chunks regardless of the number of repetitions.
    """
    original = Lists.of_bytes(texts)
    block, original_offsets = _collapse_whitespace(original)
    non_space = NOT_SPACE.take(block.values)
    is_word_start = non_space.copy()
    is_word_start[1:] &= ~non_space[:-1] | (block.values[1:] >= _WIDE_CHAR_LEAD_BYTE)
    text_starts = block.bounds[:-1][block.sizes() > 0]
    is_word_start[text_starts] = non_space[text_starts]
    word_starts = np.flatnonzero(is_word_start)

    candidates = Lists(word_starts, np.searchsorted(word_starts, block.bounds))
    candidates = candidates.where(
        word_starts - candidates.for_each_value(block.bounds[:-1]) >= WINDOW_BYTES
    )
    hashes = gear_hashes(block.values)[candidates.values - 1]
    position = candidates.positions()
    is_local_min = (position >= horizon) & (
        position + horizon < candidates.for_each_value(candidates.sizes())
    )
    for step in range(1, horizon + 1):
        is_local_min &= (hashes <= np.roll(hashes, step)) & (
            hashes <= np.roll(hashes, -step)
        )

    boundaries = np.sort(
        np.concatenate(
            [text_starts, candidates.values[is_local_min], [len(block.values)]]
        )
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    digests = Lists(
        hash_spans(block.values, starts, ends), np.searchsorted(starts, block.bounds)
    )
    return Chunks(
        digests,
        digests.holding(
            original_offsets[ends] - digests.for_each_value(original.bounds[:-1])
        ),
        digests.holding(np.diff(np.searchsorted(word_starts, boundaries))),
    )


def _collapse_whitespace(texts: Lists) -> tuple[Lists, np.ndarray]:
    """Collapse whitespace runs to one space; return the texts and each byte's original offset."""
    non_space = NOT_SPACE.take(texts.values)
    keep_mask = np.append(non_space, True)
    keep_mask[1:] |= non_space
    keep_mask[texts.bounds] = True
    original_offsets = np.flatnonzero(keep_mask)
    values = np.where(non_space, texts.values, ord(" "))[keep_mask[:-1]]
    return (
        Lists(values, np.searchsorted(original_offsets, texts.bounds)),
        original_offsets,
    )


def _owner_id() -> Column:
    """Return `doc_id`, falling back to a very large surrogate id derived from the text hash."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_id)


def _find_shared_chunks(rows: DataFrame, horizon: int) -> tuple[DataFrame, HotKeys]:
    """Return the chunks `shared` across documents for each `text_hash`, and the hot text hashes.

    Each chunk has its `digest` and `first`, the smallest id of a document containing it. Grouping
    by text bounds each list by the text's length, however many rows share an id or text.
    """
    digests_udf = make_text_udf(
        lambda texts: chunk_texts(texts, horizon).digests, "array<long>"
    )
    digests = F.array_distinct(digests_udf("text"))
    with Scratch(rows.sparkSession) as scratch:
        chunked = scratch.keep(rows.select("text_hash", "holder", digests.alias("all")))
        chunks = chunked.select("text_hash", "holder", F.explode("all").alias("digest"))
        digest_stats = chunks.groupBy("digest").agg(
            F.min("holder").alias("first"),
            F.max("holder").alias("last"),
            F.count("*").alias("n"),
        )
        shared = scratch.keep(digest_stats.where("first < last").drop("last"))
        hot_digests = hot_keys_from_counts(shared, ["digest"], "n")
        matched = salted_join(
            chunks.drop("holder"), shared.drop("n"), ["digest"], hot=hot_digests
        )
        shared_set = F.collect_set(F.struct("digest", "first")).alias("shared")
        by_text = materialize(matched.groupBy("text_hash").agg(shared_set))
        return by_text, find_hot_keys(chunked, ["text_hash"])


def _trim_passages(
    texts: pa.Array,
    holders: pa.Array,
    shared: pa.Array,
    firsts: pa.Array,
    horizon: int,
    min_words: int,
) -> list[tuple]:
    """Remove duplicate passages, returning `_TRIM_RESULT_TYPE` rows with null text if unchanged."""
    chunks = chunk_texts(texts, horizon)
    results = [(None, 0, 0, [])] * len(texts)
    for row in np.flatnonzero(chunks.digests.sizes()):
        digests = to_unsigned(shared[row].values)
        duplicate_digests = digests[
            firsts[row].values.to_numpy() < holders[row].as_py()
        ]
        _, shared_words = _find_long_runs(chunks, row, digests, min_words)
        runs, removed_words = _find_long_runs(chunks, row, duplicate_digests, min_words)
        text, spans = (
            _remove_byte_ranges(texts[row].as_buffer().to_pybytes(), runs)
            if runs
            else (None, [])
        )
        results[row] = text, shared_words, removed_words, spans
    return results


def _find_long_runs(
    chunks: Chunks, row: int, digests: np.ndarray, min_words: int
) -> tuple[list, int]:
    """Return the byte ranges and total word count of matching runs with at least `min_words`."""
    matched = np.concatenate([[False], np.isin(chunks.digests[row], digests), [False]])
    runs = np.flatnonzero(matched[1:] != matched[:-1]).reshape(-1, 2)
    word_counts = np.diff(
        np.concatenate([[0], chunks.words[row].cumsum()])[runs]
    ).ravel()
    offsets = np.concatenate([[0], chunks.ends[row]])
    return offsets[runs[word_counts >= min_words]].tolist(), int(
        word_counts[word_counts >= min_words].sum()
    )


def _remove_byte_ranges(
    data: bytes, byte_ranges: list
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with `byte_ranges` removed, and those ranges as code point offsets."""
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in byte_ranges:
        segments.append(data[byte_offset:start].decode())
        span_start = char_offset + len(segments[-1])
        byte_offset = end
        char_offset = span_start + len(data[start:end].decode())
        spans.append((span_start, char_offset))
    return "".join(segments) + data[byte_offset:].decode(), spans
