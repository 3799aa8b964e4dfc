"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation over the counts of all vote
patterns estimates each labeller's accuracy, and the resulting probabilistic labels train a
logistic regression on hashed features, which can also score texts on which all labellers abstain.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.blocks import make_text_udf
from tallyhouse.llm.corpus import pack_row
from tallyhouse.llm.flagged_terms import find_flagged_terms
from tallyhouse.llm.hashing import combine_hashes
from tallyhouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyhouse.llm.labellers import (
    QUALITY_LABELLERS,
    Labeller,
    WordStats,
    build_civility_labellers,
)
from tallyhouse.llm.lists import Lists
from tallyhouse.operators.rows import with_column_no_inline
from tallyhouse.sources.scratch import Scratch

NUM_FEATURES = 1 << 20

_STEPS = 150
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9
_DAMPING = 0.003


@dataclass(frozen=True)
class Scorer:
    """The linear model for one aspect, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def build_default_aspects(
    documents: DataFrame, labels: DataFrame | None = None
) -> dict[str, tuple]:
    """Return the labellers for the `quality` and `civility` aspects.

    If `labels` marks some documents (`doc_id`) as `toxic` (1) or not (0), the civility labellers
    also use abusive terms learned from this corpus, regardless of language.
    """
    terms = ()
    if labels is not None:
        terms = find_flagged_terms(
            documents, labels.selectExpr("doc_id", "toxic = 1 AS flagged")
        )
    return {"quality": QUALITY_LABELLERS, "civility": build_civility_labellers(terms)}


def train_scorers(
    documents: DataFrame,
    aspects: Mapping[str, Sequence[Labeller]],
    sample_texts: int = 10_000,
    sample_words: int = 3_000_000,
) -> dict[str, Scorer]:
    """Train a scorer for each aspect from its labellers.

    Labeller accuracies are estimated on all documents, including duplicates. The linear models are
    fitted on a hash-based sample of at most `sample_texts` distinct texts and `sample_words` total
    words. Texts without words are excluded; with no training data, the model always predicts 0.5.
    """
    labellers = [labeller for group in aspects.values() for labeller in group]

    def apply_labellers(texts: pa.Array) -> tuple[np.ndarray, list]:
        stats = WordStats(texts)
        votes = np.column_stack([labeller.votes(stats) for labeller in labellers])
        return stats.words.sizes(), votes.tolist()

    votes_udf = make_text_udf(
        apply_labellers, "struct<n_words long, votes array<tinyint>>"
    )
    texts = documents.select("text", F.xxhash64("text").alias("lot"))
    with Scratch(documents.sparkSession) as scratch:
        votes_df = texts.withColumn("ballot", votes_udf("text")).select(
            "lot", "ballot.*"
        )
        votes_df = scratch.keep(votes_df).where("n_words > 0")
        patterns = votes_df.groupBy("votes").count().orderBy("votes").toArrow()
        sample = _draw_sample(votes_df, sample_texts, sample_words)
    features, values = _sample_features(texts, sample["lot"].to_numpy())

    scorers, offset = {}, 0
    for aspect, group in aspects.items():
        aspect_columns = slice(offset, offset := offset + len(group))
        counts = patterns["count"].to_numpy()
        label_model = fit_label_model(
            _vote_matrix(patterns, len(labellers))[:, aspect_columns], counts
        )
        targets = label_model.posterior(
            _vote_matrix(sample, len(labellers))[:, aspect_columns]
        )
        scorers[aspect] = Scorer(label_model, *_fit_logistic(features, values, targets))
    return scorers


def score_documents(documents: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Return `doc_id`, a `kept` flag and one `<aspect>_score` in [0, 1] per aspect for each row.

    A document is kept if every score is at least 0.5. Null texts and texts without words score 0,
    and long texts are not truncated. Null and duplicate ids pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    prediction = _make_scoring_udf(documents.sparkSession, scorers)("text")
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_rejected(documents: DataFrame, scorers: Mapping[str, Scorer]) -> DataFrame:
    """Filter to the rows that `score_documents` marks as kept, preserving all columns."""
    prediction = _make_scoring_udf(documents.sparkSession, scorers)("row.text")
    scored = with_column_no_inline(documents.select(pack_row()), "verdict", prediction)
    return scored.where("verdict.kept").select("row.*")


def hashed_features(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return each text's feature indices and values, `sqrt(count / n_words)` capped at 1.

    Features are terms, word shapes, word shape bigrams and phrase repetition counts.
    """
    stats = WordStats(texts)
    shape = combine_hashes(
        stats.kinds.astype(np.uint64) << 8 | stats.last_kinds, stats.stutters
    )
    count_buckets = np.log2(stats.phrase_counts).astype(np.uint64)
    occurrences = Lists.counting(stats.phrases.sums(stats.phrase_counts))
    families = [
        stats.terms,
        stats.words.holding(shape),
        stats.words.holding(combine_hashes(shape, np.minimum(stats.lengths // 3, 6))),
        stats.words.holding(combine_hashes(shape, np.roll(shape, 1) * stats.follows)),
        occurrences.holding(np.repeat(count_buckets, stats.phrase_counts)),
    ]
    row_indices = np.concatenate([family.owners() for family in families])
    feature_indices = np.concatenate(
        [combine_hashes(f.values, i) % NUM_FEATURES for i, f in enumerate(families)]
    )
    merged = Lists(
        feature_indices[np.argsort(row_indices, kind="stable")],
        sum(f.bounds for f in families),
    )
    features, counts = merged.tally()
    values = np.sqrt(counts / features.for_each_value(stats.words.sizes()))
    return features.holding(features.values.astype(np.int32)), np.minimum(values, 1)


def _make_scoring_udf(
    spark: SparkSession, scorers: Mapping[str, Scorer]
) -> Callable[[str], Column]:
    """Build a UDF returning `kept` and the aspect scores. Each model has `NUM_FEATURES` weights."""
    broadcast_models = spark.sparkContext.broadcast(
        [(scorer.weights, scorer.bias) for scorer in scorers.values()]
    )

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        features, values = hashed_features(texts)
        scores = [
            sigmoid(features.sums(weights[features.values] * values) + bias)
            * (features.sizes() > 0)
            for weights, bias in broadcast_models.value
        ]
        return np.min(scores, axis=0) >= 0.5, *scores

    fields = ", ".join(f"`{aspect}_score` double" for aspect in scorers)
    return make_text_udf(predict, f"struct<kept boolean, {fields}>")


def _draw_sample(votes_df: DataFrame, max_texts: int, max_words: int) -> pa.Table:
    """Take distinct texts in ascending hash order, up to `max_texts` and `max_words` in total."""
    eligible = votes_df.where(F.col("n_words") <= max_words).distinct()
    sample = eligible.orderBy("lot").limit(max_texts).toArrow()
    return sample.slice(0, (sample["n_words"].to_numpy().cumsum() <= max_words).sum())


def _sample_features(
    texts: DataFrame, text_hashes: np.ndarray
) -> tuple[Lists, np.ndarray]:
    """Compute `hashed_features` on the executors for texts matching the sorted `text_hashes`."""

    def extract_features(block: pa.Array) -> tuple[Lists, Lists]:
        features, values = hashed_features(block)
        return features, features.holding(values.astype(np.float32))

    sample_keys = texts.sparkSession.createDataFrame(pa.table({"lot": text_hashes}))
    sampled = texts.join(F.broadcast(sample_keys), "lot", "semi").dropDuplicates(
        ["lot"]
    )
    features_udf = make_text_udf(
        extract_features, "struct<features array<int>, values array<float>>"
    )
    rows = (
        sampled.withColumn("vector", features_udf("text"))
        .select("lot", "vector.*")
        .toArrow()
    )
    features, values = (
        column.combine_chunks() for column in rows.sort_by("lot").columns[1:]
    )
    feature_indices = Lists(features.values.to_numpy(), features.offsets.to_numpy())
    return feature_indices, values.values.to_numpy()


def _vote_matrix(table: pa.Table, num_labellers: int) -> np.ndarray:
    return np.array(table["votes"].to_pylist(), np.int8).reshape(-1, num_labellers)


def _fit_logistic(
    features: Lists, values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and bias to soft `targets` using AdaGrad with momentum.

    Damping keeps updates small for rare features, which would otherwise overfit individual texts.
    """
    active_features = np.flatnonzero(np.bincount(features.values))
    columns = np.searchsorted(active_features, features.values)
    parameters, velocity, grad_sq_sum = np.zeros((3, len(active_features) + 1))
    for _ in range(_STEPS):
        lookahead = (parameters + _MOMENTUM * velocity).astype(np.float32)
        errors = (
            sigmoid(features.sums(lookahead.take(columns) * values) + lookahead[-1])
            - targets
        )
        weight_grads = np.bincount(
            columns, features.for_each_value(errors) * values, len(active_features)
        )
        gradient = np.append(weight_grads, errors.sum()) / max(len(targets), 1)
        grad_sq_sum += gradient**2
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient / (
            np.sqrt(grad_sq_sum) + _DAMPING
        )
        parameters += velocity
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[active_features] = parameters[:-1]
    return weights, float(parameters[-1])
