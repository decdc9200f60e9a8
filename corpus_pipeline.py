"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``promolift.llm.queries``. All stages but the last return the retained rows with the same columns as their input.
Every stage accepts an empty DataFrame; each docstring describes how null texts and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.corpus import temp_column_name
from promolift.llm.decontamination import drop_contaminated
from promolift.llm.jaccard import drop_near_duplicates
from promolift.llm.line_dedup import remove_repeated_lines
from promolift.llm.quality import score_quality
from promolift.llm.queries import (
    MIN_QUALITY,
    load_vocabulary,
    read_table,
    train_quality_model,
)
from promolift.llm.segmentation import sample_segmentations
from promolift.sources.storage import materialize, release_scratch_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the stored labels.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    score_col = temp_column_name()
    scored_docs = score_quality(
        docs, train_quality_model(spark, sf_dir), score_col=score_col
    )
    return scored_docs.filter(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed when the text changes. Texts that were already null or blank are kept, and identical
    rows count as one document.
    """
    deduplicated = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row")), min_lines=1
    )
    is_unchanged = F.col("n_lines_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster. Texts without words form singleton clusters."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that shares a word 10-gram with the benchmark table. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct encodings of each row, verifying each by decoding it. A null text yields a row of nulls."""
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return final_stage(spark, docs, sf_dir)
