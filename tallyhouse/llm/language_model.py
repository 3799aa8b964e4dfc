"""Score documents with an n-gram language model stored in a log-frequency Bloom filter.

Counts are quantised to powers of two, so each n-gram takes about a dozen bits and the model can be
broadcast. Tasks recover counts by repeatedly probing the filter and apply Dirichlet smoothing:
`P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)`, recursing down to unigrams with
add-0.5 smoothing.

The filter grows with the corpus until it reaches the broadcast size limit. Beyond that limit it
holds only the most frequent n-grams, and the rest are looked up in a second filter that is sharded
across the cluster. No n-grams are pruned, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import bloom
from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.bloom import LevelFilter
from tallyhouse.llm.hashing import lookup_sorted
from tallyhouse.llm.lists import Lists, to_unsigned
from tallyhouse.llm.ngram_counts import (
    NgramCounts,
    count_ngrams,
    ngram_keys,
    lag_token_values,
    tokenize,
)
from tallyhouse.llm.sharded_filter import ShardedFilter
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.scratch import Scratch, materialize

# Maximum number of words whose exact counts are broadcast; rarer words are looked up with a join.
COMMON_WORDS = 500_000

_UNIGRAM_SCHEMA = "n_tokens long, n_known long, unigram_score double, rare array<long>"


@dataclass(frozen=True)
class LanguageModel:
    """Exact n-gram `counts` and the Bloom filters that store their quantised levels.

    A count's level is its bit length. N-grams at or above `lowest_level` are in the broadcast
    filter; the rest are in the sharded `rarer` filter.
    """

    counts: NgramCounts
    filter_cells: Broadcast
    lowest_level: int
    highest_level: int
    rarer: ShardedFilter

    def typical_counts(self) -> list[float]:
        """Return the midpoint count for each level from 0, capped at the total token count."""
        midpoints = (
            0.75 * 2**level - 0.5 for level in range(1, self.highest_level + 1)
        )
        return [
            0.0,
            *(min(midpoint, float(self.counts.tokens)) for midpoint in midpoints),
        ]


def train_language_model(
    documents: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> LanguageModel:
    """Train on all rows, including duplicates. The default false positive rate is 2% per probe."""
    counts = count_ngrams(documents, order)
    levels_df = counts.table.withColumn("level", _count_to_level(F.col("count")))
    ngrams_by_level = dict(levels_df.groupBy("level").count().collect())
    max_level = max(ngrams_by_level, default=0)

    def count_entries_from(min_level: int) -> int:
        return sum(
            level * count
            for level, count in ngrams_by_level.items()
            if level >= min_level
        )

    capacity = bloom.max_filter_entries(bits_per_entry)
    min_level = next(
        level
        for level in range(1, max_level + 2)
        if count_entries_from(level) <= capacity
    )
    frequent_df = levels_df.where(F.col("level") >= min_level)
    cells = bloom.build_filter(
        frequent_df, count_entries_from(min_level), bits_per_entry
    ).cells
    rare_df = levels_df.where(F.col("level") < min_level)
    num_rare_entries = count_entries_from(1) - count_entries_from(min_level)
    sharded_filter = ShardedFilter(
        rare_df, num_rare_entries, min_level - 1, bits_per_entry
    )
    sc = documents.sparkSession.sparkContext
    return LanguageModel(
        counts, sc.broadcast(cells), min_level, max_level, sharded_filter
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, prior: float = 1000.0
) -> DataFrame:
    """Return `doc_id` and the text's log10 probability (`score`) for each input row.

    `unigram_score` is a baseline computed from the exact unigram counts alone. `n_tokens` is the
    text's token count, and `n_known` is the number of those tokens seen in training.

    Null and empty texts consist of the end token only. Texts are never truncated, and null or
    duplicate ids are passed through. A model trained on no texts scores everything 0. Other
    columns are ignored, and empty input produces empty output.
    """
    with Scratch(documents.sparkSession) as scratch:
        scored_df = _score_with_filters(documents, model, prior, scratch)
        rows = materialize(scored_df.withColumn("row", F.monotonically_increasing_id()))
    partial_scores_df = rows.drop("rare").unionByName(
        _score_rare_unigrams(rows, model.counts), True
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "unigram_score", "score")
    ]
    return (
        partial_scores_df.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), *sum_exprs)
        .drop("row")
    )


def _score_with_filters(
    documents: DataFrame, model: LanguageModel, prior: float, scratch: Scratch
) -> DataFrame:
    """Return `doc_id`, the `_UNIGRAM_SCHEMA` columns based on common words, and the full `score`."""
    order = model.counts.order
    mass = model.counts.unigram_mass()
    cells = model.filter_cells
    min_level = model.lowest_level
    max_level = model.highest_level
    common_tokens = documents.sparkSession.sparkContext.broadcast(
        _collect_common_tokens(model.counts)
    )
    counts_by_level = np.array(model.typical_counts())

    def score_levels(levels: Lists) -> np.ndarray:
        return _smoothed_scores(levels, order, counts_by_level, mass, prior)

    def probe_broadcast_filter(texts: pa.Array) -> tuple:
        tokens = tokenize(texts)
        unigram_stats = tokens.sizes(), *_score_common_unigrams(
            tokens, *common_tokens.value, mass
        )
        keys = Lists(
            np.column_stack(ngram_keys(tokens, order)).ravel(), tokens.bounds * order
        )
        levels = keys.holding(LevelFilter(cells.value).levels(keys.values, max_level))
        if min_level == 1:
            return *unigram_stats, score_levels(levels)
        return *unigram_stats, levels, keys.where(levels.values < min_level)

    def merge_and_score(
        broadcast_levels: pa.Array, sharded_levels: pa.Array
    ) -> np.ndarray:
        levels = Lists.of_arrow(broadcast_levels)
        values = levels.values.copy()
        values[values < min_level] = Lists.of_arrow(sharded_levels).values
        return score_levels(levels.holding(values))

    result_fields = (
        "score double"
        if min_level == 1
        else "levels array<tinyint>, missed array<long>"
    )
    probe_col = make_text_udf(
        probe_broadcast_filter, f"struct<{_UNIGRAM_SCHEMA}, {result_fields}>"
    )("text").alias("probed")
    probed_df = documents.select("doc_id", probe_col).select("doc_id", "probed.*")
    if min_level == 1:
        return probed_df
    resolved_df = model.rarer.with_levels(probed_df, "missed", scratch)
    score_col = make_text_udf(merge_and_score, "double")("levels", "missed")
    return resolved_df.withColumn("score", score_col).drop("levels", "missed")


def _smoothed_scores(
    levels: Lists, order: int, counts_by_level: np.ndarray, mass: float, prior: float
) -> np.ndarray:
    """Compute each text's log10 probability from per-token n-gram `levels`, lowest order first.

    An n-gram cannot be more frequent than its prefix or suffix, so capping its level at theirs
    removes some of the filter's false positives.
    """
    ngram_levels, *higher_order_levels = levels.values.reshape(-1, order).T
    tokens = Lists(ngram_levels, levels.bounds // order)
    end_levels = ngram_levels[tokens.bounds[1:] - 1]
    probability = (counts_by_level[ngram_levels] + 0.5) / mass
    for probed_levels in higher_order_levels:
        context_levels = lag_token_values(tokens, ngram_levels, end_levels)
        ngram_levels = np.min([probed_levels, ngram_levels, context_levels], 0)
        probability = (counts_by_level[ngram_levels] + prior * probability) / (
            counts_by_level[context_levels] + prior
        )
    return tokens.sums(np.log10(probability))


def _count_to_level(count: Column) -> Column:
    return F.length(F.bin(count))


def _collect_common_tokens(counts: NgramCounts) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys and counts of the most frequent tokens, sorted by key."""
    unigrams_df = counts.of_order(1)
    words_by_level = (
        unigrams_df.groupBy(_count_to_level(F.col("count"))).count().collect()
    )
    min_count, total_words = 0, 0
    for level, num_words in sorted(words_by_level, reverse=True):
        if (total_words := total_words + num_words) > COMMON_WORDS:
            min_count = 2**level
            break
    common_tokens = unigrams_df.where(F.col("count") >= min_count).toArrow()
    keys = to_unsigned(common_tokens["key"].combine_chunks())
    sort_indices = np.argsort(keys)
    return keys[sort_indices], common_tokens["count"].to_numpy()[sort_indices]


def _score_common_unigrams(
    tokens: Lists, keys: np.ndarray, counts: np.ndarray, mass: float
) -> tuple[np.ndarray, np.ndarray, Lists]:
    """Return each text's known token count, unigram score and unmatched tokens.

    Tokens that are not in `keys` are scored as out of vocabulary.
    """
    unique_tokens, inverse_indices = np.unique(tokens.values, return_inverse=True)
    token_counts = np.append(counts, 0)[lookup_sorted(keys, unique_tokens)][
        inverse_indices
    ]
    scores = tokens.sums(np.log10((token_counts + 0.5) / mass))
    return tokens.sums(token_counts > 0), scores, tokens.where(token_counts == 0)


def _score_rare_unigrams(rows: DataFrame, counts: NgramCounts) -> DataFrame:
    """Return the `n_known` and `unigram_score` increments for each in-vocabulary `rare` token."""
    tokens_df = rows.select("row", F.explode("rare").alias("key"))
    return salted_join(tokens_df, counts.of_order(1), ["key"]).selectExpr(
        "row", "1L AS n_known", "log10(2 * count + 1) AS unigram_score"
    )
