"""Helpers for building small synthetic corpora that cover operator edge cases."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import create_df, collect_records

Document = tuple[int | None, str | None]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "body",
    "start",
    "rank",
    "label",
    "size",
    "position",
    "row",
    "count",
    "id",
    "odd.name",
)


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with a ``number`` row index and ``CONFLICTING_COLUMNS``."""
    indexed_df = create_df(
        spark,
        "number int, doc_id long, text string",
        [(index, *row) for index, row in enumerate(rows)],
    )
    return indexed_df.repartition(3, "number").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_in_input_order(df: DataFrame) -> list[dict]:
    """Collect an operator's output on ``documents``, asserting each row appears once with its extra columns intact."""
    rows = sorted(collect_records(df), key=lambda row: row["number"])
    assert [row["number"] for row in rows] == list(range(len(rows)))
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words, including long and non-ASCII ones."""
    return [
        f"{rng.choice(['w', 'é', 'longer-word-'])}{rng.randrange(vocabulary)}"
        for _ in range(num_words)
    ]


def find_repeated_positions(
    sequences: Sequence[tuple[int | None, Sequence]], window_size: int, keep_first: bool
) -> list[set[int]]:
    """Find by brute force the positions in each ``(id, sequence)`` covered by a repeated window."""
    occurrences: dict[tuple, list[tuple]] = {}
    for doc_id, tokens in sequences:
        for start in range(len(tokens) - window_size + 1):
            occurrences.setdefault(
                tuple(tokens[start : start + window_size]), []
            ).append((doc_id is None, doc_id, start))
    first_occurrence = {
        window: min(locations) for window, locations in occurrences.items()
    }
    covered_positions = []
    for doc_id, tokens in sequences:
        covered_positions.append(set())
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if (
                first_occurrence[window] < (doc_id is None, doc_id, start)
                if keep_first
                else len(occurrences[window]) > 1
            ):
                covered_positions[-1].update(range(start, start + window_size))
    return covered_positions


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    stops = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]
