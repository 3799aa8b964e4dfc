"""Compute exact n-gram counts for a corpus.

Each text is split on whitespace, ASCII-lowercased and terminated with a single end token.
N-grams are keyed by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import Batches, concat_block_results, map_partitions
from tallyhouse.llm.bloom import SLICES
from tallyhouse.llm.hashing import NOT_SPACE, combine_hashes, hash_words
from tallyhouse.llm.lists import Lists
from tallyhouse.sources.scratch import materialize

END_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class NgramCounts:
    """A `table` of (`order`, `key`, `count`) up to `order`, with total and distinct token counts."""

    table: DataFrame
    order: int
    tokens: int
    distinct_tokens: int

    def of_order(self, order: int) -> DataFrame:
        """Return (`key`, `count`) for the n-grams with `order` tokens."""
        return self.table.where(F.col("order") == order).select("key", "count")

    def unigram_mass(self) -> float:
        """Return the total unigram count after add-0.5 smoothing, including the unknown token."""
        return self.tokens + 0.5 * (self.distinct_tokens + 1)


def count_ngrams(documents: DataFrame, order: int) -> NgramCounts:
    """Count every n-gram of up to `order` tokens in all rows, treating null texts as empty."""

    def count_partition(blocks: Batches) -> Iterator[tuple]:
        for keys_by_length in concat_block_results(
            ngram_keys(tokenize(block["text"]), order) for block in blocks
        ):
            for length, keys in enumerate(keys_by_length, 1):
                unique_keys, counts = np.unique(keys, return_counts=True)
                # Stable-sort by count: rows differing only in ascending keys compress best in the shuffle.
                sort_indices = np.argsort(counts, kind="stable")
                yield np.full(len(unique_keys), length, np.int8), unique_keys[
                    sort_indices
                ], counts[sort_indices]

    spark = documents.sparkSession
    partial_counts_df = map_partitions(
        documents.select("text"), count_partition, "order tinyint, key long, n long"
    )
    # Use a multiple of the Bloom filter's slice count so that each file contains only a few slices.
    num_buckets = SLICES * (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // 32 + 1
    )
    bucket = F.pmod("key", F.lit(num_buckets))
    grouped = partial_counts_df.repartition(bucket).groupBy(bucket, "order", "key")
    counts_df = materialize(
        grouped.agg(F.sum("n").alias("count")).select("order", "key", "count")
    )
    total_tokens, distinct_tokens = (
        counts_df.where("order = 1").agg(F.sum("count"), F.count("*")).first()
    )
    return NgramCounts(counts_df, order, total_tokens or 0, distinct_tokens)


def tokenize(texts: pa.Array) -> Lists:
    """Return each text's word hashes, followed by the end token."""
    words = hash_words(texts, NOT_SPACE)
    bounds = words.bounds + np.arange(len(words.bounds))
    return Lists(np.insert(words.values, words.bounds[1:], END_TOKEN), bounds)


def ngram_keys(tokens: Lists, order: int) -> list[np.ndarray]:
    """Return the key of the n-gram ending at each token, for each length up to `order`."""
    keys = [tokens.values]
    for length in range(2, order + 1):
        keys.append(
            combine_hashes(
                combine_hashes(lag_token_values(tokens, keys[-1], END_TOKEN), length),
                tokens.values,
            )
        )
    return keys


def lag_token_values(
    tokens: Lists, values: np.ndarray, fill_value: object
) -> np.ndarray:
    """Return the previous token's value for each token.

    The first token of each text gets `fill_value`, which represents the end of a preceding text.
    """
    shifted = np.roll(values, 1)
    shifted[tokens.bounds[:-1]] = fill_value
    return shifted
