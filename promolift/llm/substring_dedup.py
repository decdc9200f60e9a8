"""Deduplicate word sequences by counting windows in super-k-mer buckets.

This follows disk-based k-mer counters (Deorowicz et al. 2015, "KMC 2"), with words in place of bases. Consecutive
windows that share a minimiser are packed into one string and shuffled to that minimiser's bucket by ``repeats``.
A bucket holds every occurrence of its windows, so unpacking and sorting it gives exact counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from promolift.llm.corpus import Corpus
from promolift.llm.repeats import WindowSpec, remove_repeats
from promolift.llm.text import WordTokens


def remove_repeated_words(
    docs: DataFrame,
    window_words: int = 35,
    keep_first: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Matching windows may overlap or occur in
    the same document, but never span documents, and are detected on the original input. Null and short texts are
    unchanged. Rows with the same id and text count as duplicates, or as a single document if ``keep_first`` is set.

    Args:
        keep_first: Keep the first occurrence of each window.

    Returns:
        The input rows with deduplicated text, where each remaining word keeps its trailing whitespace, plus
        ``n_words``, ``n_removed`` and ``removed_spans``, the maximal ranges of removed word indices.
    """
    corpus = Corpus(docs, id_col, text_col)

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            text_col: F.coalesce(result["text"], corpus.text),
            "n_words": result["size"],
            "n_removed": result["removed"],
            "removed_spans": result["spans"],
        }

    return remove_repeats(
        corpus,
        WindowSpec(WordTokens, window_words),
        partial(_flag_duplicate_windows, window_words, keep_first),
        build_output_columns,
    )


def _flag_duplicate_windows(
    window_words: int, keep_first: bool, strings: pa.Table
) -> np.ndarray:
    """Return a mask of the windows to remove from the packed strings. Words are dictionary-encoded, not hashed."""
    window_counts = strings["windows"].to_numpy()
    word_ids = (
        pc.split_pattern(strings["packed"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = concat_ranges(
        lengths_to_offsets(window_counts + window_words - 1)[:-1], window_counts
    )
    windows = (
        sliding_window_view(word_ids, window_words)[starts]
        .view(f"S{word_ids.itemsize * window_words}")
        .ravel()
    )
    order = np.argsort(windows, kind="stable")
    group_offsets = run_offsets(windows[order])
    first_indices = order[group_offsets[:-1]]
    occurrences = np.add.reduceat(
        np.repeat(strings["copies"].to_numpy(), window_counts)[order],
        group_offsets[:-1],
    )
    remove_mask = np.ones(len(windows), bool)
    remove_mask[first_indices] = False if keep_first else occurrences > 1
    return remove_mask
