"""Test byte- and word-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from promolift.llm import repeats
from promolift.llm.substring_dedup import remove_repeated_words
from promolift.llm.suffix_dedup import (
    compute_longest_previous_factors,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpora import (
    Document,
    generate_words,
    documents,
    collect_in_input_order,
    find_repeated_positions,
    positions_to_spans,
)


def make_corpus() -> list[Document]:
    rng = random.Random(1)
    passage, duplicate_text, duplicate_row_text = (
        " ".join(generate_words(rng, count)) for count in (30, 25, 20)
    )
    texts = [
        None,
        "",
        " \n ",
        "short",
        "a" * 300,
        "ha " * 90,
        "é" * 99,
        " ".join(generate_words(rng, 30_000)),
    ]
    texts += [duplicate_text] * 12 + [
        duplicate_text.replace(" ", "\t \n"),
        duplicate_text[:90],
        duplicate_text[90:],
        f"x€{passage}€",
        f"y₭{passage}₭",
    ]
    texts += [
        " ".join(
            [
                *generate_words(rng, rng.randrange(9)),
                passage,
                *generate_words(rng, rng.randrange(9)),
            ]
        )
        for _ in range(30)
    ]
    texts += [" ".join(rng.choices(["aaa", "bbb"], k=40)) for _ in range(8)]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, f"no id {passage}"),
        (None, None),
        (500, duplicate_row_text),
        (500, duplicate_row_text),
        (500, " ".join(generate_words(rng, 20))),
    ]
    return [*enumerate(texts, -5), *edge_case_rows]


@pytest.fixture(
    params=[(False, False), (True, False), (False, True), (True, True)], ids=str
)
def keep_first(request, monkeypatch) -> bool:
    """Run both ``keep_first`` modes, each with and without simulated skew.

    The skewed variant disables broadcasting and makes the shared passage's buckets exceed the size limit.
    """
    keep_first_occurrence, simulate_skew = request.param
    if simulate_skew:
        request.getfixturevalue("huge")
        monkeypatch.setattr(repeats, "MAX_BUCKET_WINDOWS", 25)
    return keep_first_occurrence


def test_byte_dedup_matches_brute_force(spark, keep_first):
    rows = make_corpus()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = collect_in_input_order(
        remove_repeated_bytes(documents(spark, rows), 40, keep_first)
    )
    expected = find_repeated_positions(encoded_docs, 40, keep_first)
    for row, (_, text), (_, text_bytes), removed_positions in zip(
        actual, rows, encoded_docs, expected, strict=True
    ):
        assert (row["n_bytes"], row["n_removed"], row["removed_spans"]) == (
            len(text_bytes),
            len(removed_positions),
            positions_to_spans(removed_positions),
        )
        assert row["kept_bytes"] == bytes(
            byte
            for position, byte in enumerate(text_bytes)
            if position not in removed_positions
        )
        assert (
            len(row["text"].encode()) <= len(row["kept_bytes"])
            if removed_positions
            else row["text"] == text
        )


def test_word_dedup_matches_brute_force(spark, keep_first):
    rows = make_corpus()
    tokenized_docs = [(doc_id, (text or "").split()) for doc_id, text in rows]
    actual = collect_in_input_order(
        remove_repeated_words(documents(spark, rows), 9, keep_first)
    )
    for row, (_, text), (_, words), removed_positions in zip(
        actual,
        rows,
        tokenized_docs,
        find_repeated_positions(tokenized_docs, 9, keep_first),
        strict=True,
    ):
        assert (row["n_words"], row["n_removed"], row["removed_spans"]) == (
            len(words),
            len(removed_positions),
            positions_to_spans(removed_positions),
        )
        expected_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (
            row["text"].split() == expected_words
            if removed_positions
            else row["text"] == text
        )


def test_dedup_preserves_whitespace_and_leaves_no_partial_utf8_characters(spark):
    docs_df = documents(spark, [(1, "€ p q r €"), (2, " one\n\n¬ p q r ₭\ttwo ")])
    assert (
        collect_in_input_order(remove_repeated_words(docs_df, 3, keep_first=True))[1][
            "text"
        ]
        == " one\n\n¬ ₭\ttwo "
    )
    assert (
        collect_in_input_order(remove_repeated_bytes(docs_df, 7))[1]["text"]
        == " one\n\n\ttwo "
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table(spark, operator):
    assert collect_in_input_order(operator(documents(spark, []))) == []


@given(st.text("abc", min_size=1, max_size=40))
def test_suffix_array_and_longest_previous_factors_match_brute_force(text):
    padded = np.frombuffer(text.encode() + bytes(len(text)), np.uint8)
    suffix_array, lcp = build_suffix_array(padded, np.arange(len(text)), len(text))
    assert [text[start:] for start in suffix_array] == sorted(
        text[start:] for start in range(len(text))
    )
    for position, (length, source) in enumerate(
        zip(*compute_longest_previous_factors(suffix_array, lcp))
    ):
        prefix_lengths = [
            len(os.path.commonprefix([text[start:], text[position:]]))
            for start in range(position)
        ]
        assert length == max(prefix_lengths, default=0)
        assert prefix_lengths[source] == length if length else source == -1
