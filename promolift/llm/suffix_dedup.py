"""Deduplicate byte substrings using suffix arrays and longest previous factors.

The longest previous factor (LPF) of a position is the longest substring that starts both there and at an earlier
position. The best earlier match is one of two suffixes: the nearest predecessor or successor in suffix order that
starts at a smaller position (Crochemore and Ilie 2008, "Computing longest previous factor in linear time and
applications"). A position whose LPF reaches the threshold starts a duplicate, never a first occurrence.

Building one suffix array for the whole corpus would take many times the corpus size. Suffixes that match up to the
threshold share a minimiser, so the array is built in independent partitions, each covering a few ``repeats``
buckets, and sorted only to the threshold depth. This still finds every LPF that reaches the threshold.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import concat_ranges, unpack_ragged
from promolift.llm.corpus import Corpus
from promolift.llm.repeats import WindowSpec, remove_repeats
from promolift.llm.text import ByteTokens


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur in the same document, but never span documents,
    and are detected on the original input. Null and short texts are unchanged. Rows with the same id and text count
    as a single document if ``keep_first`` is set, and as duplicates otherwise.

    Args:
        keep_first: If false, remove every occurrence of a repeated substring, including the first.

    Returns:
        The input rows with deduplicated text, omitting any partially removed character, plus ``kept_bytes``
        (the exact remaining bytes), ``n_bytes``, ``n_removed`` and ``removed_spans``, the maximal removed
        ranges as ``[start, stop)`` byte offsets.
    """
    corpus = Corpus(docs, id_col, text_col)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            text_col: F.coalesce(result["text"], corpus.text),
            "kept_bytes": F.coalesce(result["kept"], corpus.body),
            "n_bytes": result["size"],
            "n_removed": result["removed"],
            "removed_spans": result["spans"],
        }

    return remove_repeats(
        corpus,
        WindowSpec(ByteTokens, min_bytes),
        partial(_flag_duplicate_suffixes, min_bytes, keep_first),
        build_output_columns,
    )


def _flag_duplicate_suffixes(
    min_bytes: int, keep_first: bool, strings: pa.Table
) -> np.ndarray:
    """Return a mask of the suffixes in the packed strings that start a duplicate to remove."""
    data, offsets = unpack_ragged(strings["packed"], np.uint8)
    window_counts = strings["windows"].to_numpy()
    suffix_array, lcp = build_suffix_array(
        data, concat_ranges(offsets[:-1], window_counts), min_bytes
    )
    lpf, sources = compute_longest_previous_factors(suffix_array, lcp, min_bytes)
    remove_mask = lpf >= min_bytes
    if not keep_first:
        # A second occurrence can only match the first, so every first occurrence appears in sources.
        remove_mask[sources[remove_mask]] = True
        remove_mask |= np.repeat(strings["copies"].to_numpy() > 1, window_counts)
    return remove_mask


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Returns:
        The indices into ``starts`` in suffix order, and the LCP array: the length of each suffix's longest common
        prefix with its predecessor, capped at ``depth``.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"V{depth}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def compute_longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's LPF and earlier matching position, or 0 and -1 if the LPF is below ``min_length``."""
    left_lengths, left_sources = _find_previous_smaller(suffix_array, lcp, min_length)
    right_lengths, right_sources = (
        values[::-1]
        for values in _find_previous_smaller(
            suffix_array[::-1], np.roll(lcp, -1)[::-1], min_length
        )
    )
    lpf = np.empty_like(lcp)
    sources = np.empty_like(suffix_array)
    lpf[suffix_array] = np.maximum(left_lengths, right_lengths)
    sources[suffix_array] = np.where(
        left_lengths >= right_lengths, left_sources, right_sources
    )
    return lpf, sources


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's LCP with the previous smaller position in suffix order, and that position.

    Uses vectorised pointer jumping: a suffix that points at a larger position adopts that position's pointer.
    """
    pointers = np.arange(len(suffix_array)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= min_length]
    has_match = match_lengths >= min_length
    return np.where(has_match, match_lengths, 0), np.where(
        has_match, suffix_array[pointers], -1
    )
