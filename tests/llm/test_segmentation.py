"""Test segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from promolift.llm.lattice import Vocabulary
from promolift.llm.queries import TOKENIZER_MODEL_FILE, load_vocabulary
from promolift.llm.segmentation import decode_pieces, sample_segmentations
from tests.frames import create_df, collect_by_key, get_physical_plan, collect_records
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


def segmentation_probabilities(
    vocabulary: Vocabulary, text: str, alpha: float
) -> dict[tuple[int, ...], float]:
    """Return the probability of every segmentation of ``text``, which must not require byte fallback."""
    piece_id_by_surface = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def enumerate_segmentations(remaining: bytes) -> list[tuple[int, ...]]:
        prefixes = [
            remaining[:size]
            for size in range(1, len(remaining) + 1)
            if remaining[:size] in piece_id_by_surface
        ]
        return (
            [
                (piece_id_by_surface[prefix], *tail)
                for prefix in prefixes
                for tail in enumerate_segmentations(remaining[len(prefix) :])
            ]
            if remaining
            else [()]
        )

    segmentations = enumerate_segmentations(f" {text}".encode())
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def test_requesting_more_samples_than_exist_returns_each_segmentation_once(
    spark, vocabulary
):
    expected = segmentation_probabilities(vocabulary, "the 42 ox", 0.5)
    rows = collect_records(
        sample_segmentations(
            documents(spark, [(1, "the 42 ox")]), vocabulary, len(expected) + 3
        )
    )
    assert len(rows) == len(expected) > 20
    assert {
        tuple(row["piece_ids"]): math.exp(row["log_probability"]) for row in rows
    } == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, vocabulary):
    trials = 20_000
    expected = segmentation_probabilities(vocabulary, "in 1 to", 0.1)
    docs_df = spark.range(trials).select(
        F.col("id").alias("doc_id"), F.lit("in 1 to").alias("text")
    )
    rows = collect_records(
        sample_segmentations(docs_df, vocabulary, samples=3, alpha=0.1)
    )
    sample_counts = Counter((row["sample"], tuple(row["piece_ids"])) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row["piece_ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / trials
        )
    for ids, p in expected.items():
        other_probs = [q for other_ids, q in expected.items() if other_ids != ids]
        p_second = sum(q * p / (1 - q) for q in other_probs)
        pairs = (
            (q, r)
            for i, q in enumerate(other_probs)
            for j, r in enumerate(other_probs)
            if i != j
        )
        p_third = sum(q * r / (1 - q) * p / (1 - q - r) for q, r in pairs)
        for sample_number, probability in enumerate((p, p_second, p_third), 1):
            assert sample_counts[sample_number, ids] / trials == pytest.approx(
                probability, abs=4 * math.sqrt(probability / trials)
            )
        assert estimates[ids] == pytest.approx(p, abs=0.008)


def test_edge_case_texts_round_trip_regardless_of_partitioning(spark, vocabulary):
    texts = [
        "",
        " ",
        "  two  spaces ",
        "tab\tline\r\n\0",
        "▁mark <s> <0x41>",
        "ｆ梦🦀é\U0010fffd",
    ]
    texts += ["a" * 3_000, "so long " * 9_000]
    rows = [*enumerate(texts), (50, None), (None, "without an id")]
    sampled_df = sample_segmentations(documents(spark, rows), vocabulary, samples=3)
    actual = collect_by_key(decode_pieces(sampled_df, vocabulary), "doc_id", "sample")
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )
    assert set(actual.pop((50, None)).values()) == {50, None}
    for (doc_id, _), row in actual.items():
        assert (
            row["round_trip"]
            and row["text"]
            == reference_tokenizer.decode(row["piece_ids"])
            == dict(rows)[doc_id]
        )
    assert len(
        {(doc_id, *row["piece_ids"]) for (doc_id, _), row in actual.items()}
    ) == len(actual)
    assert [sample_number for doc_id, sample_number in actual if doc_id == 0] == [1]

    reordered_df = documents(spark, rows[::-1] * 2).coalesce(1)
    duplicated_samples = collect_records(
        sample_segmentations(reordered_df, vocabulary, 3).dropna(subset="sample")
    )
    assert len(duplicated_samples) == 2 * len(actual)
    assert all(
        row["piece_ids"] == actual[row["doc_id"], row["sample"]]["piece_ids"]
        for row in duplicated_samples
    )
    reseeded = collect_by_key(
        sample_segmentations(documents(spark, rows), vocabulary, seed=1),
        "doc_id",
        "sample",
    )
    assert reseeded[7, 1]["piece_ids"] != actual[7, 1]["piece_ids"]


def test_decoding_skips_control_and_invalid_piece_ids(spark, vocabulary):
    rows = [
        (0, [1, 272, None, -1, 10**6, 2]),
        (1, []),
        (2, None),
        (3, [int(vocabulary.byte_ids[0xFF])]),
    ]
    actual = collect_by_key(
        decode_pieces(
            create_df(spark, "n int, piece_ids array<int>", rows), vocabulary
        ),
        "n",
    )
    assert [actual[n]["text"] for n in range(4)] == ["the", "", None, "�"]


def test_sampling_handles_empty_table_and_does_not_shuffle(spark, vocabulary):
    sampled_df = sample_segmentations(
        create_df(spark, "doc_id long, text string", []), vocabulary
    )
    assert sampled_df.count() == 0 and "Exchange" not in get_physical_plan(sampled_df)
