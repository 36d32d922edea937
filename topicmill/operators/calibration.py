"""Confidence calibration for naive Bayes, whose raw posteriors are nearly always close to 1.

Each training article gets an out-of-fold prediction. The correctness of those predictions is then
regressed on the top class's margin and the document length, as in Platt scaling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, exp, greatest, least, lit, log1p, rint

from topicmill.functions.labels import RIGHT
from topicmill.functions.scores import best_label, margin
from topicmill.operators import bayes, holdout
from topicmill.operators.bayes import NaiveBayes
from topicmill.operators.evaluation import count_verdict, judge
from topicmill.operators.experiments import with_fold
from topicmill.session import run_concurrently

MIN_CONFIDENCE, MAX_CONFIDENCE = 0.0001, 0.9999

# Bin width for the log-scaled features. Documents have fewer than 2^31 words, so fewer than
# 260 x 220 bins are collected to the driver, regardless of the number of articles.
GRID_STEP = 0.1

NEWTON_STEPS = 25


def _calibration_features() -> list[Column]:
    """Return the log-scaled margin and length of a scored document."""
    return [log1p(margin("scores")), log1p("length")]


@dataclass(frozen=True)
class Calibrator:
    """A logistic model that maps a prediction's margin and length to the probability that it is correct."""

    intercept: float
    margin_slope: float
    length_slope: float

    def confidence(self) -> Column:
        """Return the calibrated probability for rows with ``scores`` and ``length``."""
        log_margin, log_length = _calibration_features()
        prob = 1 / (
            1
            + exp(
                -(
                    self.intercept
                    + self.margin_slope * log_margin
                    + self.length_slope * log_length
                )
            )
        )
        return greatest(least(prob, lit(MAX_CONFIDENCE)), lit(MIN_CONFIDENCE))


def fit_calibrator(scored: DataFrame, truth: DataFrame) -> Calibrator:
    """Fit a calibrator on the scores of held-out documents."""
    evaluated = judge(
        truth,
        scored.where("size(scores) > 0").withColumn("prediction", best_label("scores")),
    )
    bin_counts = (
        evaluated.where("size(true_topics) > 0")
        .groupBy(*(rint(feature / GRID_STEP) for feature in _calibration_features()))
        .agg(count("*"), count_verdict(RIGHT))
    )
    grid = np.array(bin_counts.collect(), dtype=float).reshape(-1, 4)
    features = np.column_stack([np.ones(len(grid)), grid[:, :2] * GRID_STEP])
    n_total, n_correct = grid[:, 2], grid[:, 3]

    # A standard normal prior keeps the weights finite when all predictions are correct, or there are none.
    weights = np.zeros(3)
    for _ in range(NEWTON_STEPS):
        prob = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_correct - n_total * prob) - weights
        neg_hessian = (features.T * (n_total * prob * (1 - prob))) @ features + np.eye(
            3
        )
        weights += np.linalg.solve(neg_hessian, gradient)
    return Calibrator(*weights.tolist())


def fit_calibrated(
    instances: DataFrame, docs: DataFrame, truth: DataFrame, n_folds: int = 5
) -> tuple[NaiveBayes, Calibrator]:
    """Train the classifier on all ``instances``, and its calibrator by cross-validation on the same ``docs``."""
    fold_models = bayes.fit(with_fold(instances, n_folds), ["fold"])

    def train() -> NaiveBayes:
        return bayes.fit_from_counts(
            bayes.class_term_counts(fold_models.tally, weight="term_count")
        )

    def calibrate() -> Calibrator:
        oof_scores = bayes.score_documents(
            with_fold(docs, n_folds), holdout.pool_other_slices(fold_models)
        )
        return fit_calibrator(oof_scores, truth)

    model, calibrator = run_concurrently(docs.sparkSession, train, calibrate)
    return model, calibrator
