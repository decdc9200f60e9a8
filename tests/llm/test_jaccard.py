"""The grouped prefix join, against comparing all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from promolift.llm import group_join, jaccard
from promolift.llm.arrays import lengths_to_offsets
from promolift.llm.group_join import ShingleSets, compute_intersection_sizes
from promolift.llm.jaccard import drop_near_duplicates, find_jaccard_components
from tests.frames import collect_multiset
from tests.llm.corpora import (
    Document,
    generate_words,
    documents,
    collect_in_input_order,
)


def apply_random_edits(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = words.copy()
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place : place + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3), vocabulary=4
        )
    return words


def make_corpus() -> list[Document]:
    rng = random.Random(3)
    base = generate_words(rng, 70)
    boilerplate = generate_words(rng, 30)
    long = generate_words(rng, 20_000)
    chain = [generate_words(rng, 50)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lists = [
        *chain,
        long,
        apply_random_edits(rng, long, 200),
        *(apply_random_edits(rng, base, rng.randrange(5)) for _ in range(70)),
    ]
    lists += [
        boilerplate + generate_words(rng, own)
        for own in (0, 2, 4, 4, 6, 6, 8, 9, 9, 30, 30)
    ]
    texts = [" ".join(words) for words in lists] + [
        None,
        "",
        " ",
        "Two Words",
        "two\twords",
        "two",
        "É x",
        "é x",
    ]
    # Three shingles of four are shared: exactly on the threshold.
    texts += ["a b c d e f g", "A b c d e f g h"]
    rng.shuffle(texts)
    odd = [
        (None, " ".join(base)),
        (None, "no id"),
        (900, "once more"),
        (900, "once more"),
        (900, ""),
    ]
    return [*enumerate(texts), *odd]


def brute_force_jaccard(
    rows: list[Document], threshold: float, size: int
) -> list[tuple]:
    words = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(own[at : at + size])
            for at in range(max(len(own) - size + 1, bool(own)))
        }
        for own in words
    ]
    links = [
        {
            j
            for j, b in enumerate(sets)
            if i != j
            and a
            and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
        }
        for i, a in enumerate(sets)
    ]
    expected = []
    for number in range(len(rows)):
        reached, fresh = set(), {number}
        while fresh:
            reached |= fresh
            fresh = set().union(*(links[other] for other in fresh)) - reached
        least = min(
            (rows[other][0] for other in reached if rows[other][0] is not None),
            default=None,
        )
        expected.append((len(sets[number]), least, len(links[number])))
    return expected


@pytest.mark.parametrize(
    "threshold, size, block", [(0.75, 5, 1_024), (0.75, 5, 8), (0.4, 2, 30)]
)
def test_components_and_links_match_brute_force(
    spark, monkeypatch, threshold, size, block
):
    monkeypatch.setattr(jaccard, "MEMBERS_PER_BLOCK", block)
    found = collect_in_input_order(
        find_jaccard_components(
            documents(spark, make_corpus()), threshold, size, count_links=True
        )
    )
    figures = [
        (row["n_shingles"], row["component_id"], row["n_links"]) for row in found
    ]
    assert figures == brute_force_jaccard(make_corpus(), threshold, size)


def test_a_huge_group_of_near_copies_takes_few_tiles_and_loses_no_link(
    huge, monkeypatch
):
    monkeypatch.setattr(jaccard, "MEMBERS_PER_BLOCK", 8)
    rng = random.Random(4)
    base = generate_words(rng, 200)
    rows = make_corpus() + [
        (1_000 + number, " ".join(apply_random_edits(rng, base, 2)))
        for number in range(480)
    ]
    tiles, solve = [], jaccard._solve
    with mock.patch.object(
        jaccard,
        "_solve",
        lambda *given: tiles.append(given[2].count()) or solve(*given),
    ):
        found = collect_in_input_order(find_jaccard_components(documents(huge, rows)))
    assert [row["component_id"] for row in found] == [
        least for _, least, _ in brute_force_jaccard(rows, 0.75, 5)
    ]
    all_pairs_of_blocks = (480 // 8) ** 2 // 2
    assert 0 < sum(tiles) < all_pairs_of_blocks // 3


def test_one_row_of_each_group_stays(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (None, "a b"),
        (None, "c"),
        (3, None),
        (4, None),
        (4, "d"),
    ]
    docs = documents(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert collect_multiset(kept, "doc_id", "text") == dict.fromkeys(
        [(1, "A b"), (None, "c"), (3, None), (4, None), (4, "d")], 1
    )


def test_empty_table(spark):
    assert collect_in_input_order(find_jaccard_components(documents(spark, []))) == []


@given(*[st.lists(st.sets(st.integers(0, 9)), max_size=6)] * 2)
def test_sparse_and_dense_counting_add_up_to_the_intersections(left, right):
    def ragged(sets: list[set[int]]) -> ShingleSets:
        return ShingleSets(
            np.array([item for own in sets for item in own], np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    with mock.patch.multiple(group_join, DENSE_PAIRS=5, CELLS_PER_STEP=16):
        assert compute_intersection_sizes(ragged(left), ragged(right)).tolist() == [
            [len(a & b) for b in right] for a in left
        ]
