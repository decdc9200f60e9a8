"""Tokenise a block of texts into one sequence of bytes or words, and compute n-gram hashes and minimisers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from promolift.llm.arrays import (
    GOLDEN_GAMMA,
    SPLITMIX_MULTIPLIERS,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

SPACE_BYTE = ord(" ")
ALL_BYTES = [bytes([code]) for code in range(256)]

# Translation tables for the ``alphabet`` parameter. Each maps word delimiter bytes to a space.
CASE_SENSITIVE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in ALL_BYTES)
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in ALL_BYTES
).lower()

# Compute minimisers in batches of this many windows so that the arrays fit in the CPU cache.
WINDOWS_PER_SWEEP = 1 << 15
POSITION_MASK = np.uint64(0xFFFFFFFF)
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteTokens:
    """Byte-level tokens for a block of texts. Text ``i`` spans tokens ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.data = b"".join(texts)
        self.offsets = lengths_to_offsets([len(text) for text in texts])

    def codes(self) -> np.ndarray:
        """Return an integer code for each token. Equal tokens have equal codes."""
        return np.frombuffer(self.data, np.uint8)

    def packed(self, start: int, stop: int) -> bytes:
        """Serialise a token range within one text. Equal token sequences produce equal bytes."""
        return self.data[start:stop]

    def byte_positions(self, text: int, units: np.ndarray) -> np.ndarray:
        """Map token indices to byte offsets within a text. The index after the last token maps to the text's end."""
        return units


class WordTokens:
    """Word-level tokens for a block of texts, with the same interface as ``ByteTokens``."""

    def __init__(
        self, texts: Sequence[bytes], alphabet: bytes = CASE_SENSITIVE_TABLE
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
        is_word_byte = np.frombuffer(self.data, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.stops = boundaries[1::2] + 1
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.stops - self.starts
        first_chunks = (
            uint64_view[self.starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.view(np.uint64) * SPLITMIX_MULTIPLIERS[0])
        long_word_indices = np.flatnonzero(lengths > 8)
        if len(long_word_indices):
            extra_chunk_counts = (lengths[long_word_indices] - 1) >> 3
            word_indices = np.repeat(long_word_indices, extra_chunk_counts)
            chunk_offsets = concat_ranges(1, extra_chunk_counts) << 3
            chunks = (
                uint64_view[self.starts[word_indices] + chunk_offsets]
                & LEADING_BYTE_MASKS[
                    np.minimum(lengths[word_indices] - chunk_offsets, 8)
                ]
            )
            np.add.at(
                hashes,
                word_indices,
                mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            )
        return hashes

    def words(self, start: int, stop: int) -> list[bytes]:
        """Return the words in ``[start, stop)``, a range within one text."""
        return (
            self.data[self.starts[start] : self.stops[stop - 1]].split()
            if start < stop
            else []
        )

    def packed(self, start: int, stop: int) -> bytes:
        """Join a range of words within one text with single spaces."""
        return b" ".join(self.words(start, stop))

    def byte_positions(self, text: int, units: np.ndarray) -> np.ndarray:
        """Map word indices to byte offsets. Whitespace belongs to the preceding word, or the first word if leading."""
        later_word_starts = self.starts[self.offsets[text] + 1 : self.offsets[text + 1]]
        boundaries = np.concatenate(
            [
                [self.text_starts[text]],
                later_word_starts,
                [self.text_starts[text + 1] - 1],
            ]
        )
        return boundaries[units] - self.text_starts[text]


Tokens = ByteTokens | WordTokens


def hash_ngrams(codes: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every n-gram of ``size`` codes by repeated doubling."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    hashes = unigram_hashes = codes.astype(np.uint64) * GOLDEN_GAMMA
    current_size = 1
    for bit in f"{size:b}"[1:]:
        hashes = _combine_hashes(
            hashes[:-current_size], hashes[current_size:], current_size
        )
        current_size *= 2
        if bit == "1":
            hashes = _combine_hashes(hashes[:-1], unigram_hashes[current_size:], 1)
            current_size += 1
    return hashes


def _combine_hashes(left: np.ndarray, right: np.ndarray, right_size: int) -> np.ndarray:
    hashes = left * np.uint64(pow(int(SPLITMIX_MULTIPLIERS[1]), right_size, 1 << 64))
    hashes += right
    return hashes


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser. Positions are token offsets from the start of the block."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    position: np.ndarray
    minimiser: np.ndarray


def find_minimiser_runs(
    codes: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> MinimiserRuns:
    """Group windows of ``length`` tokens by minimiser: their n-gram of ``gram`` tokens with the smallest hash.

    Ties go to the leftmost n-gram, so equal windows have the same minimiser at the same relative offset. Each window
    contained in a single text belongs to exactly one run, which covers the windows in ``[start, stop)``.
    """
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - length + 1, 0)] = True
    window_count = max(len(codes) - length + 1, 0)
    local_positions = np.arange(
        min(WINDOWS_PER_SWEEP, window_count) + length, dtype=np.uint64
    )
    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, window_count, WINDOWS_PER_SWEEP):
        ngram_hashes = hash_ngrams(
            codes[batch_start : batch_start + WINDOWS_PER_SWEEP + length - 1], gram
        )
        min_keys = _sliding_min(
            ngram_hashes & ~POSITION_MASK | local_positions[: len(ngram_hashes)],
            length - gram + 1,
        )
        run_starts = np.flatnonzero(
            run_start_mask(min_keys)
            | is_boundary[batch_start : batch_start + len(min_keys)]
        )
        min_positions = (min_keys[run_starts] & POSITION_MASK).view(np.int64)
        run_batches.append(
            np.stack(
                [
                    batch_start + run_starts,
                    batch_start + min_positions,
                    ngram_hashes[min_positions].view(np.int64),
                ]
            )
        )
    start, position, minimiser = np.concatenate(run_batches, axis=1)
    stop = np.append(start, window_count)[1:]
    text = np.searchsorted(offsets, start, "right") - 1
    is_within_text = start + length <= offsets[text + 1]
    return MinimiserRuns(
        *(values[is_within_text] for values in (text, start, stop, position, minimiser))
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
