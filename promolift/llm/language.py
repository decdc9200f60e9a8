"""Language identification with a nearest-centroid classifier that has several centroids per language.

Each text is a vector of hashed character n-grams, weighted by sublinear TF-IDF and L2-normalized. Spherical
k-means (Dhillon and Modha 2001) fits a few centroids per language, so that its scripts, dialects or genres need
not share one. A text is assigned the language of the centroid with the highest cosine similarity, unless its
distance exceeds a rejection threshold derived from that language's training texts.

Document frequencies and rejection thresholds come from all labelled documents. Only the clustering uses a sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.llm.corpus import (
    blocks,
    apply_blockwise,
    named,
    to_utf8_bytes,
    with_derived_columns,
)
from promolift.sources.storage import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The model is shipped to every task, and its size grows with the number of languages.
MAX_LANGUAGES = 1_000
KMEANS_ITERATIONS = 10
# Smaller clusters overfit their texts instead of representing the language.
MIN_TEXTS_PER_CENTROID = 10


class NgramHasher:
    """Counts hashed character n-grams of lowercased text. Each run of non-letters is one word boundary."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.size = 1 << bits
        self._is_letter = np.char.isalpha(
            np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        )

    def count(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the features present. Both are empty if the text has no letters."""
        code_points = np.frombuffer(
            f" {text_bytes.decode(errors='replace').lower()} ".encode("utf-32-le"),
            np.uint32,
        )
        is_letter = self._is_letter[code_points]
        keep_mask = np.append(True, is_letter[1:] | is_letter[:-1])
        code_points = (code_points * is_letter)[keep_mask] + np.uint32(1)
        ngram_hashes = [
            (
                code_points * NGRAM_HASH_MULTIPLIER
                if len(code_points) > 1
                else code_points[:0]
            )
        ]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[length:]) * NGRAM_HASH_MULTIPLIER
            )
        counts = np.bincount(np.concatenate(ngram_hashes) >> 32 - self.bits)
        features = np.flatnonzero(counts > 0)
        return features, counts[features]


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Converts a text to a sparse, L2-normalized TF-IDF vector."""

    grams: NgramHasher
    idf: np.ndarray

    def vector(self, text_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of a text and their weights."""
        features, counts = self.grams.count(text_bytes)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with one centroid per column, plus each centroid's language and maximum accepted cosine distance."""

    weighting: TfIdfVectorizer
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(self, text_bytes: bytes) -> dict:
        """Return the nearest centroid's ``language`` and ``cosine``, and whether the text is ``accepted``."""
        features, weights = self.weighting.vector(text_bytes)
        if not (len(features) and self.languages):
            return {"language": UNDETERMINED_LANGUAGE, "cosine": 0.0, "accepted": False}
        similarities = weights @ self.centroids[features]
        best_index = similarities.argmax()
        cosine = min(float(similarities[best_index]), 1.0)
        return {
            "language": self.languages[best_index],
            "cosine": cosine,
            "accepted": 1 - cosine <= self.radii[best_index],
        }


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1_000,
    coverage: float = 0.99,
    margin: float = 0.05,
    feature_bits: int = 15,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on labelled texts. Rows with no label or no letters are ignored.

    Duplicate rows count towards the document frequencies and distances, but are deduplicated in the sample. If
    there are no usable rows, the model classifies every text as undetermined.

    Args:
        sample_per_language: Maximum number of texts to cluster per language. Those with the smallest hashes are used.
        coverage: The quantile of a language's training distances that sets its rejection threshold.
        margin: Extra cosine distance added to that threshold.
    """
    texts = labelled.select(
        named(label_col).cast("string").alias("label"),
        to_utf8_bytes(named(text_col)).alias("body"),
    )
    texts = texts.filter(F.col("label").isNotNull())
    hasher = NgramHasher(feature_bits)
    vectorizer = TfIdfVectorizer(hasher, _compute_idf(texts, hasher))

    def cluster_language(vectors: pa.Table) -> pa.Table:
        return _fit_centroids(vectors, centroids_per_language, hasher.size)

    vector = apply_blockwise(
        partial(_vectorize, vectorizer),
        "features array<long>, weights array<float>",
        F.col("body"),
    )
    vectors = _sample_per_language(texts, sample_per_language).select(
        "label", "draw", vector.alias("vector")
    )
    centroid_table = (
        vectors.groupBy("label")
        .applyInArrow(
            cluster_language, "label string, number long, centroid array<float>"
        )
        .toArrow()
    )
    centroid_table = centroid_table.sort_by(
        [("label", "ascending"), ("number", "ascending")]
    )
    centroids = np.ascontiguousarray(
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, hasher.size)
        .T
    )
    model = LanguageModel(
        vectorizer,
        centroids,
        centroid_table["label"].to_pylist(),
        [1.0] * len(centroid_table),
    )

    # Round the distances to bound the memory used by the exact percentile.
    predictions = texts.select(
        "label", _predict_nearest_language(model, F.col("body")).alias("nearest")
    )
    distance_quantile = F.percentile(F.round(1 - F.col("nearest.cosine"), 3), coverage)
    radii = dict(
        predictions.filter("nearest.language = label")
        .groupBy("label")
        .agg(distance_quantile)
        .collect()
    )
    return replace(
        model, radii=[radii.get(language, 1.0) + margin for language in model.languages]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of each whole text, without a shuffle. Ties go to the language that sorts first.

    Returns:
        The input rows with ``nearest_language``; ``language_score``, its cosine similarity from 0 to 1; and
        ``language``, which is the nearest language, or "und" if the text is beyond its rejection threshold. A text
        that is null or has no letters gets "und" in both language columns and a score of 0.
    """

    def build_output_columns(prediction: Column) -> dict[str, Column]:
        return {
            "language": F.when(
                prediction["accepted"], prediction["language"]
            ).otherwise(UNDETERMINED_LANGUAGE),
            "nearest_language": prediction["language"],
            "language_score": prediction["cosine"],
        }

    return with_derived_columns(
        docs,
        _predict_nearest_language(model, to_utf8_bytes(named(text_col))),
        build_output_columns,
    )


def _predict_nearest_language(model: LanguageModel, text_bytes: Column) -> Column:
    result_type = pa.struct(
        {"language": pa.string(), "cosine": pa.float64(), "accepted": pa.bool_()}
    )

    def classify(bodies: list[bytes]) -> pa.Array:
        return pa.array(map(model.nearest, bodies), result_type)

    return apply_blockwise(
        classify, "language string, cosine double, accepted boolean", text_bytes
    )


def _compute_idf(texts: DataFrame, hasher: NgramHasher) -> np.ndarray:
    """Compute smoothed inverse document frequencies. An extra slot after the last feature counts the documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(hasher.size + 1, np.int64)
        for block in blocks(batches):
            for text_bytes in block["body"].to_pylist():
                features, _ = hasher.count(text_bytes)
                doc_counts[features] += 1
                doc_counts[-1] += len(features) > 0
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "holders": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = texts.select("body").mapInArrow(
        count_doc_frequencies, "feature long, holders long"
    )
    total_counts = partial_counts.groupBy("feature").agg(F.sum("holders")).toArrow()
    doc_frequencies = np.zeros(hasher.size + 1)
    doc_frequencies[total_counts[0].to_numpy()] = total_counts[1].to_numpy()
    return (1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))).astype(
        np.float32
    )


def _sample_per_language(texts: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, ranking hashes so only sampled texts are shuffled."""
    hashed = texts.withColumn("draw", F.xxhash64("body"))
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = (
        hashed.select("label", "draw")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_size)
    )
    cutoffs = materialize(ranked.groupBy("label").agg(F.max("draw").alias("cutoff")))
    if cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return (
        hashed.join(F.broadcast(cutoffs), "label").filter("draw <= cutoff").distinct()
    )


def _vectorize(weighting: TfIdfVectorizer, bodies: Iterable[bytes]) -> pa.Array:
    result_type = pa.struct(
        {"features": pa.list_(pa.int64()), "weights": pa.list_(pa.float32())}
    )
    return pa.array(map(weighting.vector, bodies), result_type)


def _fit_centroids(sample: pa.Table, max_centroids: int, n_features: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialized with a round-robin cluster assignment."""
    features, weights = (
        field.to_numpy() for field in sample.sort_by("draw")["vector"].flatten()
    )
    active_features = np.unique(np.concatenate(features))
    points = np.zeros((len(sample), len(active_features)), np.float32)
    for point, point_features, point_weights in zip(points, features, weights):
        point[np.searchsorted(active_features, point_features)] = point_weights
    points = points[points.any(axis=1)]

    assignments = np.arange(len(points)) % max(
        min(max_centroids, len(points) // MIN_TEXTS_PER_CENTROID), 1
    )
    compact_centroids = points[:0]
    for _ in range(KMEANS_ITERATIONS if len(points) else 0):
        cluster_sizes = np.bincount(assignments)
        valid_clusters = np.flatnonzero(
            cluster_sizes >= min(MIN_TEXTS_PER_CENTROID, cluster_sizes.max())
        )
        compact_centroids = (valid_clusters[:, None] == assignments).astype(
            np.float32
        ) @ points
        compact_centroids /= np.linalg.norm(compact_centroids, axis=1, keepdims=True)
        assignments = (points @ compact_centroids.T).argmax(axis=1)

    centroids = np.zeros((len(compact_centroids), n_features), np.float32)
    centroids[:, active_features] = compact_centroids
    return pa.table(
        {
            "label": pa.repeat(sample["label"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": pa.array(list(centroids), pa.list_(pa.float32())),
        }
    )
