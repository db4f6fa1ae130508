"""Quality classification using regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a Gaussian over ``text_statistics``. Training sums
each class's moments in a single pass; only those sums leave the executors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from buycast.llm.text_statistics import STATISTICS, text_statistics
from buycast.llm.texts import prepare_text_tasks, sanitised_text, with_computed_columns

# Summing the outer products of (1, features) gives one matrix per class that holds the count,
# feature sums and sums of products.
_MOMENTS_SHAPE = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian with a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build a density using the Cholesky decomposition of ``covariance``."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> float:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = self.whitening @ (features - self.mean)
        return self.log_weight - whitened @ whitened / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for poor and good documents; None for a class with no training examples."""

    poor: ClassDensity | None
    good: ClassDensity | None

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from summed moments; see ``fit_quality``."""
        counts = moments[:, 0, 0]
        total = max(counts.sum(), 1)
        means = moments[:, 0, 1:] / np.maximum(counts, 1)[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum("c,ci,cj->cij", counts, means, means)
        pooled_cov = scatters.sum(axis=0) / total
        diagonal_cov = np.diag(pooled_cov.diagonal() + _MIN_VARIANCE)

        def fit_density(label: int) -> ClassDensity | None:
            if not counts[label]:
                return None
            blended_cov = (1 - pooling) * scatters[label] / counts[
                label
            ] + pooling * pooled_cov
            covariance = (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            return ClassDensity.of(means[label], covariance, counts[label] / total)

        return cls(fit_density(0), fit_density(1))

    def score(self, text: str) -> tuple[float]:
        """Return the probability that ``text`` belongs to the good class."""
        features = text_statistics(text)
        if features is None:
            return (0.0,)
        if self.poor is None or self.good is None:
            return (float(self.poor is None),)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return (np.exp(-np.logaddexp(0, -log_odds)),)


def _sum_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = np.zeros(_MOMENTS_SHAPE)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
            if (features := text_statistics(text.as_py())) is not None:
                augmented = np.concatenate(([1], features))
                moments[label] += np.outer(augmented, augmented)
    yield pa.record_batch([np.arange(moments.size), moments.ravel()], ["cell", "total"])


def fit_quality(
    examples: DataFrame, pooling: float = 0.5, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the classifier to the output of ``labelled_texts``, where label 1 means good.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the pooled diagonal by ``shrinkage``, so it stays positive definite even with few examples.
    Texts without words are ignored.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    prepare_text_tasks(examples.sparkSession)
    partial_sums = examples.mapInArrow(_sum_moments, "cell long, total double")
    moments = np.zeros(_MOMENTS_SHAPE)
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[flat_index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of the good class) and ``predicted`` (1 if score >= threshold).

    Null texts and texts without words score 0. Other texts score 1 if the model was trained with
    no poor examples, and 0 if it was trained with only poor ones. Identical texts score the same.
    """
    scored = with_computed_columns(docs, sanitised_text(), model.score, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
