"""Tests for the language and quality classifiers: held-out accuracy, numerical correctness and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolift.llm import queries
from promolift.llm.language import fit_language_model, identify_languages
from promolift.llm.quality import fit_discriminant, fit_quality_model, score_quality
from tests.frames import create_df, collect_by_key, collect_single_row
from tests.llm.corpora import documents, collect_in_input_order

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(rng: random.Random, alphabet: str, num_words: int = 60) -> str:
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randrange(2, 7)))
            for _ in range(num_words)
        )
        + "."
    )


def test_language_model_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.identify_document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    metrics = collect_single_row(
        predictions_df.filter("held_out").selectExpr(
            "avg(int(lang_pred = lang)) a", "avg(int(rejected)) r"
        )
    )
    assert metrics["a"] > 0.95 and metrics["r"] < 0.05


def test_quality_model_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = queries.score_document_quality(spark, data_dir)
    by_class_df = (
        scored_df.join(labels_df, "doc_id")
        .filter("held_out")
        .groupBy("quality")
        .agg(F.avg("predicted").alias("kept"))
    )
    keep_rates = collect_by_key(by_class_df, "quality")
    assert keep_rates[1]["kept"] > 0.97 and keep_rates[0]["kept"] < 0.1

    flipped_labels_df = scored_df.join(labels_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    before = collect_by_key(scored_df, "doc_id")
    after = collect_by_key(
        queries.score_document_quality(spark, str(tmp_path)), "doc_id"
    )
    assert all(
        row["score"] == pytest.approx(after[doc_id]["score"], abs=1e-6)
        for doc_id, row in before.items()
    )


def test_supports_multiple_scripts_per_language_and_rejects_unknown_languages(spark):
    rng = random.Random(8)
    scripts = [("abcd", "twofold"), ("бвгд", "twofold"), ("wxyz", "other")]
    training_rows = [
        (generate_text(rng, alphabet), lang)
        for alphabet, lang in scripts
        for _ in range(40)
    ]
    training_rows += [
        (None, "other"),
        ("123", "mute"),
        (generate_text(rng, "αβγδ"), None),
        *training_rows[:1] * 30,
    ]
    model = fit_language_model(
        create_df(spark, "text string, lang string", training_rows),
        sample_per_language=60,
    )
    assert (
        set(model.languages) == {"twofold", "other"}
        and model.languages.count("twofold") > 1
    )

    texts = [
        generate_text(rng, "ABCD"),
        generate_text(rng, "бвгд"),
        generate_text(rng, "wxyz", 50_000),
        generate_text(rng, "αβγδ"),
        None,
        "",
        "12 ?!",
    ]
    predictions = collect_in_input_order(
        identify_languages(documents(spark, [(None, text) for text in texts]), model)
    )
    assert [row["language"] for row in predictions] == [
        "twofold",
        "twofold",
        "other",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row["nearest_language"] == "und" for row in predictions] == [False] * 4 + [
        True
    ] * 3
    assert (
        min(row["language_score"] for row in predictions[:3]) > 0.85
        and predictions[-1]["language_score"] == 0
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert (
        collect_in_input_order(
            identify_languages(documents(spark, [(1, "words")]), model)
        )[0]["language"]
        == "und"
    )
    assert collect_in_input_order(identify_languages(documents(spark, []), model)) == []


def test_discriminant_without_shrinkage_matches_gaussian_density_ratio():
    rng = np.random.default_rng(9)
    class_samples = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 3)), rng.normal(
        1, 2, (60, 3)
    )
    moments = np.stack(
        [
            augmented.T @ augmented
            for augmented in (
                np.insert(points, 0, 1, axis=1) for points in class_samples
            )
        ]
    )
    test_points = rng.normal(size=(5, 3))
    for points, gaussian in zip(
        class_samples, fit_discriminant(moments, pooling=0, sphering=0).classes
    ):
        covariance = np.cov(points.T, bias=True)
        centred = test_points - points.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log((len(points) + 1) / 102)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
        assert gaussian.log_weight(test_points) == pytest.approx(expected, rel=1e-3)
    low_quality, high_quality = fit_discriminant(
        moments, pooling=1, sphering=0.3
    ).classes
    assert low_quality.cholesky == pytest.approx(high_quality.cholesky)


def test_quality_scoring_handles_edge_cases(any_size):
    rng = random.Random(10)
    # The low-quality text is synthetic.
    rows = [
        (
            n,
            (
                generate_text(rng, "abcdefgh")
                if n % 3
                else f"{generate_text(rng, 'AB', 1)}!! " * 50
            ),
        )
        for n in range(60)
    ]
    rows += [
        (1, rows[1][1]),
        (None, generate_text(rng, "abcdefgh", 50_000)),
        (70, None),
        (71, ""),
        (72, " \n"),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(45)] + [
        (0, 1),
        (None, 1),
        (50, None),
        (51, 7),
        (999, 0),
    ]
    docs_df = documents(any_size, rows)
    scores = [
        row["score"]
        for row in collect_in_input_order(
            score_quality(
                docs_df,
                fit_quality_model(docs_df, create_df(any_size, LABELS_SCHEMA, labels)),
            )
        )
    ]
    assert [score >= 0.7 for score in scores[:62]] == [n % 3 > 0 for n in range(60)] + [
        True,
        True,
    ]
    assert scores[60] == scores[1] and scores[62:] == [0, 0, 0]


def test_quality_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, [(1, "a"), (2, "b")])
    empty_df = documents(spark, [])
    for training_df, labels, prior in (
        (empty_df, [], 0.5),
        (docs_df, [(1, 1), (2, 1)], 0.75),
    ):
        model = fit_quality_model(training_df, create_df(spark, LABELS_SCHEMA, labels))
        assert [
            row["score"]
            for row in collect_in_input_order(score_quality(docs_df, model))
        ] == [prior, prior]
    assert collect_in_input_order(score_quality(empty_df, model)) == []
