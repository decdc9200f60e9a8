"""Document quality scoring with regularised quadratic discriminant analysis.

Each class is a Gaussian over a few text features, which are transformed to stabilise their variance. Good prose
has low variance in every feature while low-quality text deviates in many directions, so each class needs its own
covariance. Following Friedman (1989), "Regularized discriminant analysis", each is shrunk towards the pooled
covariance and then towards a spherical one. The Cholesky factors are computed once and stored in the model. A score
is the logistic function of the difference between the two log densities, priors included.

The moments are summed over all labelled documents, without sampling.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import to_list_array, run_offsets
from promolift.llm.corpus import (
    limit_arrow_batch_size,
    apply_blockwise,
    named,
    to_utf8_bytes,
)
from promolift.llm.text import LOWERCASE_TABLE, WordTokens, hash_ngrams
from promolift.operators.joins import HotKeys, lookup, prefilter_by_keys

# ASCII character classes; the fraction of a text in each class is a feature.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:?",
    "exclamations": "!",
    "symbols": "#$%&*+<=>@\\^`{|}~",
}
FEATURE_NAMES = (
    "word_length",
    *CHARACTER_CLASSES,
    "stutters",
    "repeated_trigrams",
    "commonest_word",
)


def extract_document_features(bodies: Sequence[bytes]) -> np.ndarray:
    """Return a row of ``FEATURE_NAMES`` per text: the log mean word length and the arcsine square root of each ratio."""
    words = WordTokens(bodies, LOWERCASE_TABLE)
    codes = words.codes()
    trigrams = hash_ngrams(codes, 3)
    byte_counts = np.zeros((len(bodies), 128), np.int32)
    repeat_counts = np.zeros((len(bodies), 3))
    char_counts = np.zeros(len(bodies))
    for row, (body, (start, stop)) in enumerate(
        zip(bodies, pairwise(words.offsets.tolist()))
    ):
        counts = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
        # Whitespace and UTF-8 continuation bytes do not count as characters.
        byte_counts[row], char_counts[row] = (
            counts[:128],
            counts[0x21:0x80].sum() + counts[0xC0:].sum(),
        )
        if stop - start > 2:
            doc_codes = codes[start:stop]
            doc_trigrams = np.sort(trigrams[start : stop - 2])
            repeat_counts[row] = (
                np.count_nonzero(doc_codes[1:] == doc_codes[:-1]),
                np.count_nonzero(doc_trigrams[1:] == doc_trigrams[:-1]),
                np.diff(run_offsets(np.sort(doc_codes))).max() - 1,
            )
    word_counts = np.diff(words.offsets)
    char_class_counts = np.column_stack(
        [
            byte_counts[:, list(chars.encode())].sum(axis=1)
            for chars in CHARACTER_CLASSES.values()
        ]
    )
    ratios = np.column_stack(
        [
            char_class_counts / (char_counts[:, None] + 1),
            repeat_counts / (word_counts[:, None] + 1),
        ]
    )
    return np.column_stack(
        [np.log((char_counts + 1) / (word_counts + 1)), np.arcsin(np.sqrt(ratios))]
    )


class ClassGaussian(NamedTuple):
    """The parameters of one class: its mean, the lower Cholesky factor of its covariance, and its log prior."""

    mean: np.ndarray
    cholesky: np.ndarray
    log_prior: float

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return the log of prior times density, up to a constant shared by all classes."""
        whitened = features - self.mean
        for index, cholesky_row in enumerate(self.cholesky):
            whitened[:, index] -= (whitened[:, :index] * cholesky_row[:index]).sum(
                axis=1
            )
            whitened[:, index] /= cholesky_row[index]
        return (
            self.log_prior
            - np.log(np.diag(self.cholesky)).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A classifier of poor and good texts. Falls back to the ``prior`` unless both classes were seen in training."""

    prior: float
    classes: tuple[ClassGaussian, ClassGaussian] | None = None

    def scores(self, bodies: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good, or 0 for a blank text."""
        scores = np.full(len(bodies), self.prior)
        if self.classes:
            features = extract_document_features(bodies)
            log_poor, log_good = (
                gaussian.log_weight(features) for gaussian in self.classes
            )
            scores = np.exp(log_good - np.logaddexp(log_poor, log_good))
        return np.where(
            [bool(body) and not body.isspace() for body in bodies], scores, 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    sphering: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on the documents labelled 1 (good) or 0 (poor).

    Other labels and null ids are ignored. An id with several labels takes the lowest; duplicate documents are each
    counted. A null text is treated as empty.

    Args:
        pooling: Shrinkage, from 0 to 1, of each class's covariance towards the pooled covariance.
        sphering: Further shrinkage towards its mean variance, with every feature scaled to unit variance.
    """
    if not (0 <= pooling <= 1 and 0 <= sphering <= 1):
        raise ValueError("pooling and sphering must lie between 0 and 1")
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = labels.select(
        named(id_col).cast("long").alias("id"),
        named(label_col).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    texts = docs.select(
        named(id_col).cast("long").alias("id"),
        to_utf8_bytes(named(text_col)).alias("body"),
    )
    # The features are far smaller than the texts, so compute them before any shuffle.
    feature_vector = apply_blockwise(
        _extract_feature_column, "array<double>", F.col("body")
    )
    features = prefilter_by_keys(texts, doc_labels, "id").select(
        "id", feature_vector.alias("point")
    )
    labelled = lookup(features, doc_labels, "id", how="inner", hot=HotKeys(texts, "id"))
    return fit_discriminant(_compute_moment_sums(labelled), pooling, sphering)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the probability, from 0 to 1, that each whole text is good. A null or blank text scores 0."""
    limit_arrow_batch_size(docs.sparkSession)
    score = apply_blockwise(
        lambda bodies: pa.array(model.scores(bodies)),
        "double",
        to_utf8_bytes(named(text_col)),
    )
    return docs.withColumn(score_col, score)


def _extract_feature_column(bodies: list[bytes]) -> pa.Array:
    return to_list_array(
        extract_document_features(bodies).ravel(),
        np.arange(len(bodies) + 1) * len(FEATURE_NAMES),
    )


def _compute_moment_sums(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *point)`` with itself for each class.

    The aggregation runs in Spark SQL because a second Python step in the same task would need its own worker process.
    """
    terms = ["1D", *(f"point[{index}]" for index in range(len(FEATURE_NAMES)))]
    rows, columns = np.triu_indices(len(terms))
    sum_exprs = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, upper_triangle in (
        labelled.groupBy("label").agg(F.expr(f"array({sum_exprs})")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = upper_triangle
    return moments


def fit_discriminant(
    moments: np.ndarray, pooling: float, sphering: float
) -> QualityModel:
    """Fit the model from the two classes' sums of outer products of ``(1, *point)``."""
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(priors[1])
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    # The variance floor prevents a constant feature from making a covariance singular.
    variances = np.diag(pooled) + priors.prod() * (means[1] - means[0]) ** 2 + 1e-6

    def fit_gaussian(label: int) -> ClassGaussian:
        covariance = (1 - pooling) * covariances[label] + pooling * pooled
        spherical_term = np.diag(variances) * (
            sphering * np.mean(np.diag(covariance) / variances) + 1e-6
        )
        return ClassGaussian(
            means[label],
            np.linalg.cholesky((1 - sphering) * covariance + spherical_term),
            np.log(priors[label]),
        )

    return QualityModel(priors[1], (fit_gaussian(0), fit_gaussian(1)))
