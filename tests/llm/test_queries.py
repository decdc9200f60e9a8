"""Test the built-in queries against their SQL definitions and the corpus pipeline on synthetic documents."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from promolift.llm import queries
from promolift.plans.registry import get_sql_definition
from promolift.sources.storage import materialize
from tests.comparing import assert_tables_equal, run_duckdb_query
from tests.frames import (
    collect_multiset,
    create_df,
    collect_by_key,
    simulate_executor_loss,
    collect_records,
)
from tests.llm.corpora import CONFLICTING_COLUMNS


@pytest.mark.parametrize(
    "job",
    [
        queries.embedding_neighbours,
        queries.unrepeated_bytes,
        queries.near_duplicate_groups,
        queries.unrepeated_words,
        queries.unrepeated_lines,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_sql_before_and_after_executor_loss(spark, data_root, job):
    data_dir = data_root / "sf0.001"
    result_df = job(spark, str(data_dir))
    expected = run_duckdb_query(data_dir, get_sql_definition(job))
    for _ in range(2):
        assert_tables_equal(result_df, expected)
        simulate_executor_loss(spark)


def test_line_dedup_query_and_sql_keep_first_occurrence(spark, tmp_path):
    # Synthetic cases: (input text, expected text, expected number of lines removed).
    cases = [
        ("one\nAll rights reserved\ntwo", "one\nAll rights reserved\ntwo", 0),
        ("three\n\n All rights reserved\r\nfour", "three\n\nfour", 1),
        ("a single line", "a single line", 0),
        ("a single line", "", 1),
        ("echo\nfive\necho", "echo\nfive", 1),
        ("head\n\nbody\n\nfoot", "head\n\nbody\n\nfoot", 0),
        ("head\n\nbody\n\nfoot", "", 3),
        ("six\nbody\n\nhead\nseven", "six\n\nseven", 2),
        ("", "", 0),
        (None, None, 0),
    ]
    docs_df = create_df(
        spark,
        "doc_id long, text string",
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)],
    )
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    result_df = queries.unrepeated_lines(spark, str(tmp_path))
    assert collect_multiset(result_df, "doc_id", "text", "n_lines_removed") == {
        (doc_id, *case[1:]): 1 for doc_id, case in enumerate(cases)
    }
    assert_tables_equal(
        result_df,
        run_duckdb_query(tmp_path, get_sql_definition(queries.unrepeated_lines)),
    )


def test_each_pipeline_stage_removes_only_targeted_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rng = random.Random(11)
    labelled_df = queries.read_table(spark, data_dir, "documents").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    words = " ".join(
        sorted(
            row["text"]
            for row in collect_records(
                labelled_df.filter("quality = 1 AND lang = 'en'")
            )
        )
    ).split()
    benchmark_text = max(
        row["text"]
        for row in collect_records(queries.read_table(spark, data_dir, "benchmark"))
    )
    a, b, c, d, e, f = (" ".join(rng.choices(words, k=300)) for _ in range(6))
    texts = {1: f"{a}\n{b}", 2: "BUY!! " * 99, 3: f"{c}\n{a}\n{b}", 4: f"{a}\n{b}"}
    texts |= {5: d, 6: f"{d} more", 7: f"{e} {benchmark_text}"}
    rows = [*texts.items(), (5, d), (8, None), (9, ""), (None, f)]
    docs_df = create_df(spark, "doc_id long, text string", rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit(None).cast("int")
            for name in (*CONFLICTING_COLUMNS, "score", "n_lines_removed")
        }
    )

    *cleaning_stages, (_, encode_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [1, 3, 4, 5, 5, 6, 7, None],
        [1, 3, 5, 5, 6, 7, None],
        [1, 3, 5, 7, None],
        [1, 3, 5, None],
    ]
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        cleaned_df = materialize(stage(spark, docs_df, data_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
        assert (
            sorted((row["doc_id"] for row in collect_records(cleaned_df)), key=str)
            == expected_ids
        )
        docs_df = cleaned_df
    assert (
        collect_by_key(docs_df, "doc_id")[3]["text"],
        collect_by_key(docs_df, "doc_id")[3]["n_chars"],
    ) == (c, len(c))
    assert collect_multiset(
        encode_stage(spark, docs_df, data_dir), "doc_id", "round_trip"
    ) == {(doc_id, True): 2 for doc_id in expected_ids_by_stage[-1]}


def test_line_dedup_stage_strips_single_lines_shared_by_distinct_documents(
    spark, tmp_path
):
    # The texts are synthetic.
    boilerplate = "Subscribe to our newsletter"
    passage = " ".join(f"word{n}" for n in range(80))
    texts = {
        1: f"a\n{boilerplate}\nb\n{passage}\nc",
        2: f"d\n{passage}\ne\n{boilerplate}\nf",
        3: f"g\n{boilerplate}",
        4: passage,
    }
    docs_df = create_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(doc_id, text, len(text)) for doc_id, text in texts.items()],
    )
    deduplicated_df = corpus_pipeline.strip_repeated_lines(
        spark, docs_df, str(tmp_path)
    )
    expected = {1: texts[1], 2: "d\ne\nf", 3: "g"}
    assert collect_multiset(deduplicated_df, "doc_id", "text", "n_chars") == {
        (doc_id, text, len(text)): 1 for doc_id, text in expected.items()
    }


def test_pipeline_runs_on_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, str(data_root / "sf0.001"), name).limit(
            0
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
