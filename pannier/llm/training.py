"""Shared classifier training utilities: bounded sampling of labelled texts and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from pannier.llm.rows import select_texts


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, full ``text`` and ``label`` for up to ``max_examples`` documents, sampled by hash.

    Labels other than 0 and 1, null IDs and labels for unknown documents are ignored. Multiple labels for a document are
    resolved by majority vote, with ties going to 1. If an ID has multiple texts, the lexicographic maximum is kept.
    """
    texts = select_texts(docs)
    label = col(label_column).cast("int")
    majority_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.round(avg(label)).cast("int").alias("label"))
    )
    matched_labels = majority_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64(lit("sample"), "doc_id")).limit(
        max_examples
    )
    return (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def isotonic(
        cls, scores: np.ndarray, labels: np.ndarray, default: float
    ) -> "Calibration":
        """Fit isotonic regression to 0/1 ``labels`` (pool adjacent violators). If empty, always predict ``default``."""
        if not len(scores):
            return cls(np.zeros(1), np.array([default]))
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for max_score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), counts, strict=True
        ):
            min_score = max_score
            while pools and pools[-1][2] / pools[-1][3] >= positives / count:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives, count = positives + prev_positives, count + prev_count
            pools.append((min_score, max_score, positives, count))
        knots = {
            bound: positives / count
            for *bounds, positives, count in pools
            for bound in bounds
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
