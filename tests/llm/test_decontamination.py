"""Tests that winnowing-based decontamination matches a brute-force lookup of every n-gram."""

from __future__ import annotations

import random
import re

import pytest

from promolift.llm import decontamination
from promolift.llm.decontamination import drop_contaminated, find_contamination
from tests.frames import collect_multiset, create_df
from tests.llm.corpora import (
    generate_words,
    documents,
    collect_in_input_order,
    positions_to_spans,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


@pytest.mark.parametrize("mode", ["spark", "huge"])
def test_hits_match_brute_force(request, monkeypatch, mode):
    spark = request.getfixturevalue(mode)
    rng = random.Random(5)
    if mode == "huge":
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    passages = [
        [f"q{rng.randrange(999)}" for _ in range(size)]
        for size in (1, 3, 9, 10, 11, 40, 40, 25)
    ]
    items = [(index, " ".join(words)) for index, words in enumerate(passages[:-1])]
    items += [(5, items[3][1]), (20, items[5][1]), (None, " ".join(passages[-1]))]
    items += [(21, None), (22, "?!"), (23, "no " * 12)]
    items += [(30 + index, " ".join(rng.choices("xy", k=14))) for index in range(30)]
    texts = [None, "", "No, " * 30, " ".join(generate_words(rng, 40_000) + passages[4])]
    texts += [" ".join(rng.choices("xy", k=30)) for _ in range(20)]
    for _ in range(80):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 7]) :][
            : rng.choice([9, 10, 11, 50])
        ]
        texts.append(
            " ".join(
                [
                    *generate_words(rng, rng.randrange(4)),
                    ",\n".join(excerpt).upper(),
                    *excerpt * rng.randrange(2),
                ]
            )
        )
    rows = [*enumerate(texts), (None, items[4][1]), (7, items[5][1]), (7, items[5][1])]

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    results = collect_in_input_order(
        find_contamination(
            documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
        )
    )
    for row, words in zip(
        results, (tokenize_words(text) for _, text in rows), strict=True
    ):
        candidates = (
            (start, words[start : start + size])
            for start in range(len(words))
            for size in (1, 3, 9, 10)
        )
        hits = [
            (start, ngram) for start, ngram in candidates if ngram in item_ids_by_ngram
        ]
        hit_positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        assert (row["n_words"], row["n_hit"], row["hit_spans"]) == (
            len(words),
            len(hit_positions),
            positions_to_spans(hit_positions),
        )
        assert row["item_ids"] == sorted(
            {item_id for _, ngram in hits for item_id in item_ids_by_ngram[ngram]}
            - {None}
        )
        assert row["contaminated"] == bool(hit_positions)


def test_common_phrases_do_not_cause_join_explosion(huge, monkeypatch):
    phrase = "which one of the following is the best answer"
    passage = " ".join(f"p{n}" for n in range(60))
    items = [(n, f"i{n} {phrase} j{n}") for n in range(200)] + [
        (n, passage) for n in range(200, 230)
    ]
    rows = [(n, f"d{n} {phrase} e{n}") for n in range(200)] + [
        (200, f"{phrase} j7"),
        (201, f"{passage} {passage}"),
    ]
    join_row_counts = []
    original_join = decontamination.fan_out
    monkeypatch.setattr(
        decontamination,
        "fan_out",
        lambda *args: join_row_counts.append(original_join(*args).count())
        or original_join(*args),
    )
    results = collect_in_input_order(
        find_contamination(documents(huge, rows), create_df(huge, ITEMS_SCHEMA, items))
    )
    expected = [(0, [])] * 200 + [(10, [7]), (120, list(range(200, 230)))]
    assert [(row["n_hit"], row["item_ids"]) for row in results] == expected
    assert join_row_counts == [31]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs_df = documents(
        spark,
        [
            (1, "The Secret answer."),
            (1, "clean"),
            (None, "secret answer"),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df,
        create_df(spark, "item_id string, text string", [("a", "secret answer")]),
    )
    assert (clean_df.columns, set(collect_multiset(clean_df, "doc_id", "text"))) == (
        docs_df.columns,
        {(1, "clean"), (None, None)},
    )


def test_empty_tables(spark):
    assert (
        collect_in_input_order(
            find_contamination(
                documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    (row,) = collect_in_input_order(
        find_contamination(
            documents(spark, [(1, "a b")]), create_df(spark, ITEMS_SCHEMA, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
