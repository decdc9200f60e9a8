"""Queries that apply each operator, with its production parameters, to a full stored table.

``data_dir`` holds the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
Where the result is modified text, a query returns its digest and counts for auditing a run. Each ``.sql`` file in
this directory defines the expected result of the query with the same name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.decontamination import find_contamination
from promolift.llm.jaccard import find_jaccard_components
from promolift.llm.language import fit_language_model, identify_languages
from promolift.llm.lattice import Vocabulary
from promolift.llm.line_dedup import remove_repeated_lines
from promolift.llm.neighbours import top_k_inner_products
from promolift.llm.quality import QualityModel, fit_quality_model, score_quality
from promolift.llm.segmentation import sample_segmentations
from promolift.llm.substring_dedup import remove_repeated_words
from promolift.llm.suffix_dedup import remove_repeated_bytes

# Documents with a quality score below this threshold are rejected.
MIN_QUALITY = 0.7
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the stored documents and labels, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every twentieth vector, after quantising to steps of 1/64."""
    # Components that are not finite or too large to quantise become null, which excludes their vector.
    quantised = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < 2.0**56, F.floor(64 * x.cast("double"))),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    neighbours = top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def sample_document_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct encodings of each document and decode each as a round-trip check."""
    return sample_segmentations(
        read_table(spark, data_dir, "documents"),
        load_vocabulary(tokenizer_dir),
        samples=2,
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 200-byte substrings duplicated in the corpus; return counts and a digest per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nearest language of each document, using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(5) == 0
    )
    return identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    ).select(
        "doc_id",
        "held_out",
        F.col("nearest_language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.75 over 5-word shingles."""
    components = find_jaccard_components(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )
    return components.select("doc_id", "n_shingles", "component_id")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    return score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines, single or in runs, that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_lines=1
    )
    return cleaned.select("doc_id", "text", "n_lines_removed")


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 35-word windows duplicated in the corpus; return counts and a digest per document."""
    cleaned = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by a 10-word benchmark window and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_index(4) == 2
