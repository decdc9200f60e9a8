"""Test tokenization, n-gram hashing, minimisers and array helpers against pure-Python references."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from promolift.llm import text
from promolift.llm.arrays import (
    lengths_to_offsets,
    pack_ragged,
    unpack_ragged,
    rebatch_by_group,
)
from promolift.llm.text import (
    LOWER_ALPHANUMERIC_TABLE,
    ByteTokens,
    WordTokens,
    hash_ngrams,
    find_minimiser_runs,
)

SMALL_ALPHABET_BYTES = st.text("ab \n", max_size=60).map(str.encode)


@given(st.lists(st.binary(max_size=40) | SMALL_ALPHABET_BYTES, max_size=6))
def test_word_tokenization_matches_regex(texts):
    for tokens, pattern, normalize in (
        (WordTokens(texts), rb"[^\x20\x09-\x0D]+", bytes),
        (
            WordTokens(texts, LOWER_ALPHANUMERIC_TABLE),
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            bytes.lower,
        ),
    ):
        actual = list(map(tokens.words, tokens.offsets, tokens.offsets[1:]))
        assert actual == [
            re.findall(pattern, normalize(text_bytes)) for text_bytes in texts
        ]


@given(st.lists(st.text("a\0", min_size=1, max_size=30).map(str.encode), max_size=30))
def test_word_codes_are_equal_iff_words_are_equal(words):
    codes = WordTokens([b" ".join(words)]).codes().tolist()
    assert len(set(codes)) == len(set(words)) == len(set(zip(words, codes)))


@given(SMALL_ALPHABET_BYTES, st.integers(1, 13))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(text_bytes, ngram_size):
    hashes = hash_ngrams(ByteTokens([text_bytes]).codes(), ngram_size).tolist()
    ngrams = [
        text_bytes[start : start + ngram_size]
        for start in range(len(text_bytes) - ngram_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 4), st.integers(0, 6))
def test_runs_cover_each_window_once_and_equal_windows_share_minimiser(
    texts, ngram_size, max_offset
):
    tokens = ByteTokens(texts)
    window_size = ngram_size + max_offset
    selection_by_window = {}
    covered_windows = []
    with mock.patch.object(text, "WINDOWS_PER_SWEEP", 16):
        runs = find_minimiser_runs(
            tokens.codes(), tokens.offsets, window_size, ngram_size
        )
    for doc_index, run_start, run_stop, position, minimiser in zip(*runs):
        for start in range(run_start, run_stop):
            selection = position - start, minimiser
            assert 0 <= position - start <= max_offset
            assert (
                selection_by_window.setdefault(
                    tokens.packed(start, start + window_size), selection
                )
                == selection
            )
            covered_windows.append((doc_index, start - tokens.offsets[doc_index]))
    assert covered_windows == [
        (doc_index, start)
        for doc_index, text_bytes in enumerate(texts)
        for start in range(len(text_bytes) - window_size + 1)
    ]


def test_unpack_ragged_handles_sliced_and_chunked_arrays():
    packed = pack_ragged(np.arange(6, dtype=np.int64), lengths_to_offsets([1, 0, 2, 3]))
    values, offsets = unpack_ragged(
        pa.chunked_array([packed[1:3], packed[3:]]), np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 2, 5])


@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_rebatch_by_group_does_not_split_groups(keys, batch_size, weight_limit):
    table = pa.table(
        {
            "key": pa.array(keys, pa.int64()),
            "weight": pa.array([2] * len(keys), pa.int64()),
        }
    )
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(
            table.to_batches(batch_size), "key", "weight", weight_limit
        )
    ]
    assert sum(keys_by_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))
