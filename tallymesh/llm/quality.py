"""A document quality classifier trained with weak supervision instead of manual labels.

Heuristic labelling functions vote on every document. A label model estimates their accuracies from
the vote pattern counts, and its posteriors are the soft labels for a logistic regression on hashed
features. That classifier also scores texts on which the heuristics abstain or disagree. Junk votes
are included as features and initialized with the label model's weights, so the classifier can
detect kinds of junk that are missing from its training sample.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymesh.llm.frames import bounded_sample, document_key, unused_column_name
from tallymesh.llm.label_model import LabelModel, fit_label_model, logit, sigmoid
from tallymesh.llm.labellers import (
    ABSTAIN,
    JUNK,
    LABELLING_FUNCTIONS,
    mean_by_text,
    compute_votes,
    word_traits,
)
from tallymesh.llm.segments import Segments
from tallymesh.llm.texts import Texts, map_texts, mix64, struct_array

# Each of the five feature families is hashed into a separate range of buckets.
_BUCKET_BITS = 11
N_FEATURES = 5 << _BUCKET_BITS

_L2_PENALTY = 1e-5
_TRAINING_STEPS = 300
_EXAMPLE_SCHEMA = "label DOUBLE, features ARRAY<SMALLINT>, shares ARRAY<FLOAT>"


class QualityModel(NamedTuple):
    """The fitted label model and the classifier's weight for each hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(docs: DataFrame, max_examples: int = 5000) -> QualityModel:
    """Fit the label model on all documents, and the classifier on up to ``max_examples`` of them.

    Each example has at most ``N_FEATURES`` values, regardless of text length. Documents on which
    all labelling functions abstain, including null and empty ones, do not contribute to training.
    Duplicate rows are not removed. With empty input, the model classifies every text that contains
    words as good.
    """
    spark = docs.sparkSession
    encoded_votes = docs.select(
        map_texts(spark, _encode_votes, "BINARY").alias("votes")
    )
    # Safe to collect: there are at most 3 ** len(LABELLING_FUNCTIONS) distinct vote patterns.
    pattern_counts = sorted(encoded_votes.groupBy("votes").count().collect())
    patterns = np.frombuffer(
        b"".join(pattern for pattern, _ in pattern_counts), np.int8
    )
    labels = fit_label_model(
        patterns.reshape(-1, len(LABELLING_FUNCTIONS)),
        np.array([n for _, n in pattern_counts]),
    )

    example = map_texts(spark, partial(_build_examples, labels), _EXAMPLE_SCHEMA).alias(
        "example"
    )
    examples = bounded_sample(docs, max_examples, document_key(), example)
    training_data = (
        examples.select("example.*").filter(F.col("label").isNotNull()).toArrow()
    )
    return QualityModel(labels, _fit_weights(training_data, labels))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``is_good`` at ``threshold``.

    Null, empty and blank texts score 0. Texts and words are never truncated, and text without
    spaces is split into character n-grams. Each score depends only on the row's text, so there is
    no shuffle.
    """
    scored = docs.withColumn("quality", _quality_score_column(docs, model))
    return scored.withColumn("is_good", F.col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that :func:`score_quality` classifies as good, without adding columns."""
    score_col = unused_column_name(docs)
    return (
        docs.withColumn(score_col, _quality_score_column(docs, model))
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _quality_score_column(docs: DataFrame, model: QualityModel) -> Column:
    return map_texts(docs.sparkSession, partial(_score_batch, model), "DOUBLE")


def _extract_features(
    words: Segments,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse features as parallel arrays of text index, hash bucket and value.

    Word features are each trait, the combination of traits, the bigram of the previous and current
    combinations, the word itself and its last three characters. Their values are fractions of the
    text's word count. A text also gets a value of 1 for each labelling function that votes junk.
    """
    traits = word_traits(words)
    text_indices = np.arange(len(words.counts))
    junk_text_indices, labeller_indices = np.nonzero(
        compute_votes(words, traits) == JUNK
    )
    yield junk_text_indices, _junk_vote_buckets()[labeller_indices], np.ones(
        len(junk_text_indices)
    )
    trait_bits = np.ones(len(words), np.uint16)
    for trait_id, has_trait in enumerate(traits.values(), 1):
        trait_buckets = _feature_bucket(
            0, mix64(np.full(len(text_indices), trait_id, np.uint64))
        )
        yield text_indices, trait_buckets, mean_by_text(words, has_trait)
        trait_bits = trait_bits << 1 | has_trait
    trait_bits = trait_bits.astype(np.uint64)
    prev_trait_bits = np.roll(trait_bits, 1)
    prev_trait_bits[words.first[:-1][words.counts > 0]] = 0
    word_weights = 1 / words.counts[words.owners]
    families = (
        mix64(trait_bits),
        mix64(prev_trait_bits << 32 | trait_bits),
        words.hashes,
        words.ending_hashes,
    )
    for family, hashes in enumerate(families, 1):
        yield words.owners, _feature_bucket(family, hashes), word_weights


def _feature_bucket(family: int, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64) + (family << _BUCKET_BITS)


def _junk_vote_buckets() -> np.ndarray:
    """Return the feature bucket for each labelling function's junk vote."""
    return _feature_bucket(
        0, mix64(~np.arange(len(LABELLING_FUNCTIONS), dtype=np.uint64))
    )


def _intercept(labels: LabelModel) -> float:
    """Return a fixed, non-negative intercept, so texts with unseen features default to good."""
    return max(logit(labels.good_share), 0.0)


def _encode_votes(texts: Texts) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in compute_votes(Segments(texts))], pa.binary()
    )


def _build_examples(labels: LabelModel, texts: Texts) -> pa.StructArray:
    """Build a training example for each text: its soft label and sparse feature vector."""
    words = Segments(texts)
    votes = compute_votes(words)
    text_indices, features, values = map(np.concatenate, zip(*_extract_features(words)))
    unique_keys, key_indices = np.unique(
        text_indices * N_FEATURES + features, return_inverse=True
    )
    values = np.bincount(key_indices, values)
    text_indices, features = np.divmod(unique_keys, N_FEATURES)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32)
    return struct_array(
        label=pa.array(labels.posterior(votes), mask=(votes == ABSTAIN).all(axis=1)),
        features=pa.ListArray.from_arrays(offsets, features.astype(np.int16)),
        shares=pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    )


def _fit_weights(examples: pa.Table, label_model: LabelModel) -> np.ndarray:
    """Minimize the cross-entropy against the soft labels using Nesterov's accelerated gradient."""
    intercept = _intercept(label_model)
    weights = lookahead = prior = np.bincount(
        _junk_vote_buckets(), label_model.junk_vote, N_FEATURES
    )
    if not examples.num_rows:
        return weights
    labels = examples["label"].to_numpy()
    rows = examples["features"].combine_chunks()
    features = rows.flatten().to_numpy().astype(np.int64)
    row_lengths = rows.value_lengths().to_numpy()
    values = examples["shares"].combine_chunks().flatten().to_numpy()
    offsets = np.cumsum(row_lengths) - row_lengths
    curvature = np.square(values).sum(dtype=float) / len(labels) / 4 + _L2_PENALTY
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(intercept + np.add.reduceat(lookahead[features] * values, offsets))
            - labels
        )
        gradient = np.bincount(
            features, np.repeat(errors / len(rows), row_lengths) * values, N_FEATURES
        )
        prev_weights = weights
        weights = lookahead - (gradient + _L2_PENALTY * (lookahead - prior)) / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _score_batch(model: QualityModel, texts: Texts) -> pa.Array:
    words = Segments(texts)
    log_odds = np.full(len(texts), _intercept(model.labels))
    for text_indices, features, values in _extract_features(words):
        log_odds += np.bincount(
            text_indices, model.weights[features] * values, len(texts)
        )
    return pa.array(np.where(words.counts > 0, sigmoid(log_odds), 0.0))
