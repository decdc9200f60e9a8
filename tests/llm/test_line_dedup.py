"""Tests that the line-level suffix array and the removal of repeated runs match brute-force results."""

from __future__ import annotations

import os
import random

import pytest

from promolift.llm import line_dedup
from promolift.llm.line_dedup import (
    build_lcp_array,
    remove_repeated_lines,
    build_suffix_array,
)
from tests.frames import create_df, get_physical_plan, collect_records
from tests.llm.corpora import (
    Document,
    documents,
    collect_in_input_order,
    find_repeated_positions,
)


def make_corpus() -> list[Document]:
    rng = random.Random(2)
    texts = [
        None,
        "",
        "\n \n",
        "x",
        "x",
        "same\n" * 9,
        "p\nq\nr\ns",
        "lead\n\n p\r\n\n\nq\t\nr\n\ntail\n",
    ]
    texts += [
        "\n".join(rng.choices(["a", "b", "c", "", f"own {n}"], k=rng.randrange(14)))
        for n in range(30)
    ]
    texts += ["menu\nhome\nabout\nhelp"] * 25 + [
        "\n".join(f"line {n}" for n in range(20_000)) + "\np\nq\nr"
    ]
    return [
        *enumerate(texts),
        (None, "p\nq\nr\nnew"),
        (None, None),
        (99, "u\nv\nw"),
        (99, "u\nv\nw"),
        (99, "y\nz"),
    ]


@pytest.mark.parametrize("min_lines, mode", [(1, "spark"), (2, "huge"), (3, "spark")])
def test_removed_lines_match_brute_force(request, monkeypatch, min_lines, mode):
    if mode == "huge":
        monkeypatch.setattr(line_dedup, "MAX_WINDOW_ROWS", 26)
    rows = make_corpus()
    raw_lines = [(text or "").split("\n") for _, text in rows]
    non_blank_lines = [
        [(n, line.strip()) for n, line in enumerate(lines) if line.strip()]
        for lines in raw_lines
    ]
    sequences = [
        (doc_id, [line for _, line in lines])
        for (doc_id, _), lines in zip(rows, non_blank_lines)
    ]
    result_df = remove_repeated_lines(
        documents(request.getfixturevalue(mode), rows), min_lines
    )
    assert "Python" not in get_physical_plan(result_df)

    expected = find_repeated_positions(sequences, min_lines, keep_first=True)
    for row, (_, text), lines, expected_positions in zip(
        collect_in_input_order(result_df), rows, non_blank_lines, expected, strict=True
    ):
        assert row["n_lines_removed"] == len(expected_positions)
        removed_positions, removed_line_numbers = set(), set()
        for run in row["removed_runs"]:
            run_lines = lines[run["position"] :][: run["length"]]
            assert [line for _, line in run_lines] == dict(sequences)[run["first_id"]][
                run["first_position"] :
            ][: len(run_lines)]
            removed_positions.update(
                range(run["position"], run["position"] + run["length"])
            )
            removed_line_numbers.update(range(run_lines[0][0], run_lines[-1][0] + 1))
        assert removed_positions == expected_positions
        assert row["text"] == (
            text
            and "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in removed_line_numbers
            )
        )


def test_reports_maximal_run_once_and_removes_only_interior_blank_lines(spark):
    _, duplicate_row = collect_in_input_order(
        remove_repeated_lines(
            documents(spark, [(1, "a\nb\nc\nd"), (2, "x\n\nb\n\nc\nd\n\ny")])
        )
    )
    assert duplicate_row["text"] == "x\n\n\ny"
    assert duplicate_row["removed_runs"] == [
        {"position": 1, "length": 3, "copies": 2, "first_id": 1, "first_position": 1}
    ]


def test_isolated_duplicate_lines_do_not_split_a_run(any_size):
    rows = [(1, "a\n\nb\n\nc"), (2, "a\n\nb\n\nc"), (3, "a\nx\nb\ny")]
    _, duplicate_row, partial_match_row = collect_in_input_order(
        remove_repeated_lines(documents(any_size, rows), min_lines=1)
    )
    assert (duplicate_row["text"], partial_match_row["text"]) == ("", "x\ny")
    assert duplicate_row["removed_runs"] == [
        {"position": 0, "length": 3, "copies": 2, "first_id": 1, "first_position": 0}
    ]


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    words = ["mississippi", "mississippi", "missis", "a" * 15, "a" * 7 + "b", "s"]
    rows = [
        (doc_id, 0, position, len(word), symbol)
        for doc_id, word in enumerate(words)
        for position, symbol in enumerate(word)
    ]
    suffixes_df = build_suffix_array(
        create_df(
            spark, "doc long, variant int, position int, end int, symbol string", rows
        )
    )
    sorted_suffixes = sorted(
        word[start:] for word in words for start in range(len(word))
    )
    for row in collect_records(suffixes_df):
        suffix = words[row["doc"]][row["position"] :]
        assert (row["rank"], row["ties"]) == (
            sorted_suffixes.index(suffix),
            sorted_suffixes.count(suffix),
        )
    distinct_suffixes = ["", *sorted(set(sorted_suffixes))]
    expected = {
        sorted_suffixes.index(b): len(os.path.commonprefix([a, b]))
        for a, b in zip(distinct_suffixes, distinct_suffixes[1:])
    }
    assert {
        row["rank"]: row["lcp"] for row in collect_records(build_lcp_array(suffixes_df))
    } == expected


def test_empty_table(spark):
    assert collect_in_input_order(remove_repeated_lines(documents(spark, []))) == []
