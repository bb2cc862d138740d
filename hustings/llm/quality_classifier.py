"""Train a document quality classifier with positive-unlabelled (PU) learning.

The unlabelled corpus is a mixture in which a fraction ``prior`` is distributed like the trusted
(positive) documents. The negative-class risk is therefore the loss on the corpus minus ``prior``
times the loss on the positives. This estimator is unbiased, but overfitting can drive it below
zero, so it is clamped at zero (Kiryo et al., 2017). Training alternates with best bin estimation
of the class prior (Garg et al., 2021).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm import documents, sieve, tasks
from hustings.llm.text_signals import fit_surprisal_model, text_signals
from hustings.sources.folders import materialize

_BLOCK_ROWS = 16_384
_POSITIVES_PER_STEP = 4_096
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1.0
_PRIOR_ITERATIONS = 2
_BIN_SHARES = np.array([1, 0.99, 0.98, 0.95, 0.9, 0.8, 0.6, 0.4, 0.2])

# Minimum standard deviation, so that scaling does not amplify near-constant features.
_MIN_SPREAD = 0.03

# Significance level of the confidence bound used to select the bin for the prior estimate.
_BOUND_ALPHA = 0.1

# Training lowers the estimated prior by this fraction plus two standard errors. Overestimating it
# makes the model accept low-quality documents, while a slight underestimate changes no predictions.
_PRIOR_MARGIN = 0.05


class QualityModel(NamedTuple):
    """A linear classifier and the estimated fraction of distinct texts that are high quality."""

    weights: list[float]
    bias: float
    prior: float | None

    def score(self, features: Column | str) -> Column:
        """Return a score from 0 to 1, where 0.5 or more indicates high quality."""
        terms = F.zip_with(
            features, F.lit(self.weights).cast("array<double>"), lambda x, w: x * w
        )
        margin = F.aggregate(
            terms, F.lit(self.bias), lambda acc, x: acc + F.zeroifnull(x)
        )
        return 1 / (1 + F.exp(-margin))


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient for the next descent step.

    The positive risk uses the logistic loss, whose gradient does not vanish for misclassified
    positives. The negative risk uses the bounded sigmoid loss, which also bounds the noise in its
    estimate. When that estimate is below zero, its negated gradient is returned to push it back up.
    """

    def predict_proba(features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(features @ weights / 2)

    def sigmoid_loss_grad(features: np.ndarray, probs: np.ndarray) -> np.ndarray:
        return (probs * (1 - probs)) @ features / len(features)

    pos_probs = predict_proba(positives)
    unl_probs = predict_proba(unlabelled)
    pos_risk = prior * np.logaddexp(0, -positives @ weights).mean()
    pos_grad = prior * (pos_probs - 1) @ positives / len(positives)
    neg_risk = unl_probs.mean() - prior * pos_probs.mean()
    neg_grad = sigmoid_loss_grad(unlabelled, unl_probs) - prior * sigmoid_loss_grad(
        positives, pos_probs
    )
    if neg_risk < 0:
        return pos_risk, -neg_grad
    return pos_risk + neg_risk, pos_grad + neg_grad


def _minimise_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Run Adam with a linearly decaying learning rate on one block of the corpus."""
    batches = np.array_split(positives, math.ceil(len(positives) / _POSITIVES_PER_STEP))
    avg_grad = avg_sq_grad = np.zeros_like(weights)
    for step in range(1, _TRAINING_STEPS + 1):
        _, grad = non_negative_risk(
            weights, batches[step % len(batches)], unlabelled, prior
        )
        grad[:-1] += _WEIGHT_DECAY / len(positives) * weights[:-1]
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.999 * avg_sq_grad + 0.001 * grad**2
        direction = (
            avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.999**step)) + 1e-4)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights


class _FeatureScaler(NamedTuple):
    """The mean and standard deviation of each feature over the corpus."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame, n_features: int) -> _FeatureScaler:
        features = [F.col("features")[index] for index in range(n_features)]
        moments = corpus.agg(
            F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
        )
        mean, std = map(np.array, moments.first())
        return cls(mean, np.maximum(std, _MIN_SPREAD))

    def rows(self, features: pa.Array) -> np.ndarray:
        """Return the standardised features with a trailing column of ones for the bias."""
        matrix = features.flatten().to_numpy().reshape(-1, len(self.centre))
        return np.column_stack(
            [(matrix - self.centre) / self.spread, np.ones(len(matrix))]
        )

    def model(self, weights: np.ndarray, prior: float | None) -> QualityModel:
        unscaled = weights[:-1] / self.spread
        return QualityModel(
            unscaled.tolist(), float(weights[-1] - unscaled @ self.centre), prior
        )


def _estimate_prior(
    pos_scores: np.ndarray, count_above: Callable[[np.ndarray], np.ndarray]
) -> tuple[float, float]:
    """Estimate the class prior and its standard error from the scores of held-out positives.

    For a threshold that no negative reaches, the fraction of the corpus above it divided by the
    fraction of positives above it equals the prior. The threshold that minimises the upper
    confidence bound on this ratio is used.
    """
    thresholds = np.quantile(pos_scores, 1 - _BIN_SHARES, method="lower") - 1e-9
    n_rows, *counts = count_above(np.append(0, thresholds))
    unl_frac = np.array(counts) / n_rows
    pos_frac = (pos_scores[:, None] >= thresholds).mean(axis=0)
    ratio = unl_frac / pos_frac

    def variance(fraction: np.ndarray, size: int) -> np.ndarray:
        return (fraction * (1 - fraction) + 1 / size) / size

    error = np.sqrt(
        variance(unl_frac, n_rows) + ratio**2 * variance(pos_frac, len(pos_scores))
    )
    slack = sum(
        math.sqrt(math.log(4 / _BOUND_ALPHA) / (2 * n))
        for n in (n_rows, len(pos_scores))
    )
    best_bin = np.argmin(ratio + slack / pos_frac)
    return min(1.0, float(ratio[best_bin])), float(error[best_bin] / pos_frac[best_bin])


def _fit_weights_and_prior(
    positives: np.ndarray, corpus: _UnlabelledCorpus
) -> tuple[np.ndarray, float]:
    """Train on half the positives, estimate the prior on the held-out half, then refit on all."""
    prior = training_prior = 0.5
    for _ in range(_PRIOR_ITERATIONS):
        weights = corpus.train(positives[::2], training_prior)
        holdout_scores = 0.5 + 0.5 * np.tanh(positives[1::2] @ weights / 2)
        prior, std_error = _estimate_prior(
            holdout_scores, partial(corpus.count_above, weights)
        )
        training_prior = max(prior * (1 - _PRIOR_MARGIN) - 2 * std_error, 0.75 * prior)
    return corpus.train(positives, training_prior), prior


class _UnlabelledCorpus:
    """Unlabelled ``features``, hash-partitioned into deterministic blocks of similar size."""

    def __init__(self, df: DataFrame, n_rows: int, n_features: int):
        self.rows = df
        self.scale = _FeatureScaler.of(df, n_features)
        block_id = F.pmod(
            F.xxhash64("features"), F.lit(math.ceil(n_rows / _BLOCK_ROWS))
        )
        block_features = F.flatten(F.sort_array(F.collect_list("features"))).alias(
            "members"
        )
        self._blocks = materialize(
            df.groupBy(block_id.alias("number")).agg(block_features)
        )

    def train(self, positives: np.ndarray, prior: float) -> np.ndarray:
        """Minimise the risk on each block independently and average the resulting weights."""
        scaler = self.scale
        init_weights = np.zeros(positives.shape[1])

        def train_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                features = scaler.rows(block["members"])
                weights = _minimise_risk(init_weights, positives, features, prior)
                yield from tasks.update(
                    block["number"][0].as_py(), weights, len(features)
                ).to_batches()

        return tasks.average_parameters(
            self._blocks.mapInArrow(train_blocks, tasks.PARTIAL_SUM_SCHEMA),
            init_weights,
        )

    def count_above(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Count the rows that score at or above each threshold."""
        scores = self.rows.select(
            self.scale.model(weights, None).score("features").alias("score")
        )
        counts = [
            F.count_if(F.col("score") >= threshold) for threshold in thresholds.tolist()
        ]
        return np.array(scores.agg(*counts).first())


def _sample_positives(positives: DataFrame, size: int) -> pa.Array:
    """Sample up to ``size`` distinct feature vectors, selected and ordered by hash."""
    distinct = materialize(positives.select("features").distinct())
    row_hash = F.xxhash64("features")
    fraction = 2 * size / max(distinct.count(), 1)
    candidates = distinct.filter(row_hash / 2.0**64 + 0.5 <= fraction)
    return (
        candidates.orderBy(row_hash).limit(size).toArrow()["features"].combine_chunks()
    )


def fit(
    corpus: DataFrame, positives: DataFrame, max_positives: int = 20_000
) -> QualityModel:
    """Fit a model on the fixed-length ``features`` arrays of the corpus and trusted documents.

    At most ``max_positives`` positives are sampled and serialised with each task. The full corpus
    is partitioned into blocks of similar size, each block is trained from the same initial weights,
    and the results are averaged. Both inputs are deduplicated; otherwise a heavily duplicated
    high-quality document would look like a separate cluster of negatives.

    With fewer than two distinct positives or an empty corpus, the returned model scores everything
    0.5 and has no prior.
    """
    distinct = materialize(corpus.select("features").distinct())
    sample = _sample_positives(positives, max_positives)
    n_rows = distinct.count()
    if len(sample) < 2 or not n_rows:
        return QualityModel([], 0.0, None)
    unlabelled = _UnlabelledCorpus(distinct, n_rows, len(sample[0]))
    return unlabelled.scale.model(
        *_fit_weights_and_prior(unlabelled.scale.rows(sample), unlabelled)
    )


def _train_and_score(
    docs: DataFrame, trusted_ids: DataFrame, max_positives: int
) -> DataFrame:
    features = text_signals(fit_surprisal_model(docs)).alias("features")
    doc_features = materialize(
        docs.select("doc_id", documents.document_key(), features)
    )
    positives = doc_features.join(trusted_ids.select("doc_id"), "doc_id", "left_semi")
    model = fit(doc_features, positives, max_positives)
    prior = F.lit(model.prior).cast("double").alias("class_prior")
    return doc_features.select(
        "doc_id", "doc", model.score("features").alias("score"), prior
    )


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_positives: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its full text, and the ``class_prior``.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality documents; duplicate and unknown ids
    have no effect. Null text is treated as empty, and identical texts get the same score. A row
    with a null id is never trusted, while every row with a trusted id is. Other columns are
    ignored. Empty input returns no rows; see ``fit`` for the case of too few trusted documents.
    """
    return _train_and_score(docs, trusted_ids, max_positives).drop("doc")


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_positives: int = 20_000
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores 0.5 or higher, preserving all columns.

    Text is shuffled only for rows that are candidates for removal.
    """
    rejected = _train_and_score(docs, trusted_ids, max_positives).filter("score < 0.5")
    return sieve.drop_documents(docs, rejected)
