"""Logistic regression on binned features, with evaluation on a holdout set.

The number of bin combinations does not grow with the data. A single aggregation counts the samples
in each combination, and the training iterations read those counts instead of the raw samples.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weektally.session import materialize

log = logging.getLogger(__name__)

# Ascending bin edges for each feature. A value equal to an edge falls into the upper bin.
FeatureBins = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Scorecard:
    """Models a sample's log-odds as ``base`` plus the ``points`` for each feature's bin."""

    bands: FeatureBins
    base: float
    points: Mapping[str, list[float]]

    def probability(self) -> Column:
        weights = (
            F.lit(self.points[name])[_band_index(name, self.bands)]
            for name in self.bands
        )
        return 1 / (1 + F.exp(-sum(weights, self.base)))


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics on the holdout set. ROC AUC is ``None`` unless both classes are present."""

    n_cases: int
    n_positive: int
    mean_score: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class BacktestResult:
    """Holdout scores and metrics. ``model`` is ``None`` unless training data had both classes."""

    scores: DataFrame
    quality: EvaluationMetrics
    model: Scorecard | None


def fit(samples: DataFrame, bins: FeatureBins, label_col: str) -> Scorecard | None:
    """Fit a model of the probability of ``label_col``. Null features fall into the lowest bin."""
    bin_stats = samples.groupBy(
        *(_band_index(name, bins).alias(name) for name in bins)
    ).agg(
        F.count("*").alias("count"),
        (F.count_if(label_col) / F.count("*")).alias("label"),
    )
    one_hot_cols = (
        (F.col(name) == bin_index).cast("double")
        for name, edges in bins.items()
        for bin_index in range(len(edges) + 1)
    )
    # There is at most one row per bin combination. Sorting them in a single partition makes the
    # floating-point sums, and therefore the model, deterministic.
    train_df = materialize(
        bin_stats.repartition(1)
        .sortWithinPartitions(*bins)
        .select(
            "count", "label", array_to_vector(F.array(*one_hot_cols)).alias("features")
        )
    )
    if train_df.agg(F.avg("label")).first()[0] in (None, 0, 1):
        return None
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-3
    ).fit(train_df)
    weights = iter(model.coefficients.toArray().tolist())
    points = {
        name: list(islice(weights, len(edges) + 1)) for name, edges in bins.items()
    }
    return Scorecard(bins, model.intercept, points)


def backtest(
    train_df: DataFrame,
    test_df: DataFrame,
    keys: Sequence[str],
    bins: FeatureBins,
    score_col: str,
    label_col: str,
) -> BacktestResult:
    """Fit on ``train_df``, then score and evaluate ``test_df``.

    The scored rows have columns ``keys, score_col, label_col``. Scores are 0.5 if no model was fit.
    """
    model = fit(train_df, bins, label_col)
    probability = model.probability() if model else F.lit(0.5)
    scores = materialize(test_df.select(*keys, probability.alias(score_col), label_col))
    metrics = _evaluate_scores(scores, score_col, label_col)
    log.info("Held-out %s against %s: %s", score_col, label_col, metrics)
    return BacktestResult(scores, metrics, model)


def _band_index(feature: str, bins: FeatureBins) -> Column:
    return sum(F.when(F.col(feature) >= edge, 1).otherwise(0) for edge in bins[feature])


def _evaluate_scores(
    scores: DataFrame, score_col: str, label_col: str
) -> EvaluationMetrics:
    """Compute evaluation metrics from the label counts per score.

    There is at most one distinct score per bin combination, so the counts are safe to collect.
    """
    counts = scores.groupBy(score_col).agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    )
    positives = negatives = score_sum = concordant_pairs = 0
    for score, n_positive, n_negative in sorted(counts.collect()):
        concordant_pairs += n_positive * (negatives + n_negative / 2)
        score_sum += score * (n_positive + n_negative)
        positives = positives + n_positive
        negatives = negatives + n_negative
    n_samples = positives + negatives
    n_pairs = positives * negatives
    mean_score = score_sum / n_samples if n_samples else None
    return EvaluationMetrics(
        n_samples,
        positives,
        mean_score,
        concordant_pairs / n_pairs if n_pairs else None,
    )
