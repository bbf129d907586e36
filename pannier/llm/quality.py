"""Classify text quality using kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear model, whose
normal equations are aggregated from per-partition partial sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit, pmod, stddev_pop, xxhash64

from pannier.llm.text_statistics import STATISTICS, compute_text_statistics
from pannier.llm.training import Calibration, sample_labelled_documents
from pannier.workspace import materialize_and_count

# Calibration uses out-of-fold scores: each example is scored by a model fitted on the other folds.
NUM_FOLDS = 4

EXAMPLES_PER_TASK = 4096

# Lower bound on the standard deviation used for scaling, so near-constant statistics are not over-amplified.
MIN_FEATURE_SCALE = 0.02


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics, plus an intercept."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        scale: np.ndarray,
        count: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample ``count`` frequencies for the kernel ``exp(-distance**2 / (2 * bandwidth**2))``."""
        return cls(
            centre,
            scale,
            np.random.default_rng(seed).normal(0, 1 / bandwidth, (len(centre), count)),
        )

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) / self.spread @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is a few kilobytes regardless of the training set."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.calibration(
            self.features(compute_text_statistics(texts)) @ self.weights
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    frequencies: int = 128,
    bandwidth: float = 5.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on at most ``max_examples`` labelled documents (see ``sample_labelled_documents``).

    Features are derived from the text only. ``bandwidth`` is measured in standard deviations of the statistics. If
    all labels are the same, the model always predicts that label. With no labels, it always predicts high quality.
    """
    stats_udf = arrow_udf(
        lambda texts: pa.array(list(compute_text_statistics(texts))), "ARRAY<DOUBLE>"
    )
    fold = pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")
    sample = sample_labelled_documents(docs, labels, label_column, max_examples)
    examples, count = materialize_and_count(
        sample.select(stats_udf("text").alias("statistics"), "label", fold)
    )
    examples = examples.coalesce(count // EXAMPLES_PER_TASK + 1)

    features = FourierFeatures.draw(
        *_compute_centre_and_scale(examples), frequencies, bandwidth, seed
    )
    equations = _build_normal_equations(examples, features)
    weights = _solve_ridge(equations.sum(axis=0), ridge)
    fold_weights = np.array(
        [
            _solve_ridge(equations.sum(axis=0) - held_out, ridge)
            for held_out in equations
        ]
    )

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (
                features(_statistics_to_matrix(statistics))
                * fold_weights[folds.to_numpy()]
            ).sum(axis=1)
        )

    scored = examples.select(
        arrow_udf(score_out_of_fold, "DOUBLE")("statistics", "fold"), "label"
    ).toArrow()
    return QualityModel(
        features,
        weights,
        Calibration.isotonic(scored[0].to_numpy(), scored[1].to_numpy(), 1.0),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Set ``column`` to the probability that each row's full text is high quality, without a shuffle.

    Null texts are scored as empty strings, and identical texts get the same score. All other columns pass through
    unchanged, including nulls.
    """
    return docs.withColumn(column, _score(model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, leaving their columns unchanged."""
    return docs.where(_score(model) >= threshold)


def _score(model: QualityModel) -> Column:
    return arrow_udf(lambda texts: pa.array(model.probabilities(texts)), "DOUBLE")(
        "text"
    )


def _compute_centre_and_scale(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    centre, scale = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    return centre, np.maximum(scale, MIN_FEATURE_SCALE)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's feature Gram matrix, augmented with the right-hand side as the last column."""
    shape = (NUM_FOLDS, features.size, features.size + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(_statistics_to_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "term": sums.ravel()})

    cells = (
        examples.mapInArrow(compute_partial_sums, "cell BIGINT, term DOUBLE")
        .groupBy("cell")
        .sum("term")
        .toArrow()
    )
    equations = np.zeros(shape)
    equations.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _statistics_to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
