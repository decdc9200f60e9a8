"""Set-similarity join with grouped prefix filtering on one tile: two blocks of sets, or one self-joined block.

See Bouros, Ge and Mamoulis (2012), "Spatio-textual similarity joins". Sets with the same size and prefix pass or
fail every filter together, so they are collapsed into a group. Group pairs are filtered first, and only the
candidates that pass are expanded to member pairs and verified by computing their intersection sizes.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from promolift.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
)

# Shingles that generate more pairs than this are counted by matrix multiplication instead of pair by pair.
DENSE_PAIRS = 256
# Maximum number of pairs or matrix cells to materialize at a time.
CELLS_PER_STEP = 1 << 21


class ShingleSets(NamedTuple):
    """Sets of shingle hashes, stored as a ragged array."""

    shingles: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> ShingleSets:
        """Return the sets at the given row indices."""
        sizes = np.diff(self.offsets)[rows]
        return ShingleSets(
            self.shingles[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )


class MemberBlock:
    """A block of sets with ``size``, ``prefix`` and ``shared`` shingle columns, grouped by size and prefix."""

    def __init__(self, members: pa.Table) -> None:
        self.sizes = members["size"].to_numpy()
        self.shared = ShingleSets(*unpack_ragged(members["shared"], np.int64))
        prefixes = members["prefix"].to_numpy()
        group_ids: dict[tuple[int, bytes], int] = {}
        group_keys = zip(self.sizes.tolist(), map(np.ndarray.tobytes, prefixes))
        self.group = np.array(
            [group_ids.setdefault(key, len(group_ids)) for key in group_keys]
        )
        representatives = np.unique(self.group, return_index=True)[1]
        self.group_sizes = self.sizes[representatives]
        self.group_shared_sizes = np.diff(self.shared.offsets)[representatives]
        self.group_prefixes = ShingleSets(
            np.concatenate(prefixes[representatives]),
            lengths_to_offsets(list(map(len, prefixes[representatives]))),
        )


def compute_match_matrix(
    left: MemberBlock, right: MemberBlock, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the ``left`` and ``right`` member pairs that meet the Jaccard threshold."""
    max_overlap = np.minimum.outer(left.group_shared_sizes, right.group_shared_sizes)
    group_pairs = _meets_threshold(
        max_overlap, left.group_sizes, right.group_sizes, threshold
    )
    group_pairs &= (
        compute_intersection_sizes(left.group_prefixes, right.group_prefixes) > 0
    )

    pairs = group_pairs[np.ix_(left.group, right.group)]
    if left is right:
        pairs = np.triu(pairs, 1)
    rows = np.flatnonzero(pairs.any(axis=1))
    columns = np.flatnonzero(pairs.any(axis=0))
    overlap = compute_intersection_sizes(
        left.shared.take(rows), right.shared.take(columns)
    )
    pairs[np.ix_(rows, columns)] &= _meets_threshold(
        overlap, left.sizes[rows], right.sizes[columns], threshold
    )
    return pairs


def _meets_threshold(
    overlap: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    return threshold.denominator * overlap >= threshold.numerator * (
        np.add.outer(left_sizes, right_sizes) - overlap
    )


def compute_intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute the intersection size of each left set with each right set, using an inverted index over both."""
    num_left = len(left.offsets) - 1
    num_right = len(right.offsets) - 1
    shingles = np.concatenate([left.shingles, right.shingles])
    order = np.argsort(shingles, kind="stable")
    # Each posting is a set index. Right sets are numbered after the left sets and follow them in each posting list.
    postings = np.concatenate(
        [
            lengths_to_row_indices(np.diff(left.offsets)),
            num_left + lengths_to_row_indices(np.diff(right.offsets)),
        ]
    )[order]
    shingle_ids = np.cumsum(run_start_mask(shingles[order])) - 1
    is_left = postings < num_left
    posting_counts = np.bincount(shingle_ids)
    left_counts = np.bincount(shingle_ids[is_left], minlength=len(posting_counts))
    right_counts = posting_counts - left_counts
    right_starts = lengths_to_offsets(posting_counts)[:-1] + left_counts
    is_dense = left_counts * right_counts > max(
        DENSE_PAIRS, num_left * num_right // DENSE_PAIRS
    )

    sizes = np.zeros((num_left, num_right), np.int64)
    probes = np.flatnonzero(is_left & ~is_dense[shingle_ids])
    for start, stop in split_by_weight(
        right_counts[shingle_ids[probes]], CELLS_PER_STEP
    ):
        rows = postings[probes[start:stop]]
        probe_shingles = shingle_ids[probes[start:stop]]
        columns = (
            postings[
                concat_ranges(
                    right_starts[probe_shingles], right_counts[probe_shingles]
                )
            ]
            - num_left
        )
        flat_indices = (
            np.repeat(rows * num_right, right_counts[probe_shingles]) + columns
        )
        sizes += np.bincount(flat_indices, minlength=sizes.size).reshape(sizes.shape)

    dense_postings = postings[is_dense[shingle_ids]]
    dense_ids = (np.cumsum(is_dense) - 1)[shingle_ids[is_dense[shingle_ids]]]
    num_dense = int(is_dense.sum())
    chunk_size = CELLS_PER_STEP // (num_left + num_right + 1) + 1
    for chunk_start in range(0, num_dense, chunk_size):
        start, stop = np.searchsorted(
            dense_ids, [chunk_start, chunk_start + chunk_size]
        )
        incidence = np.zeros(
            (num_left + num_right, min(chunk_size, num_dense - chunk_start)), np.float32
        )
        incidence[dense_postings[start:stop], dense_ids[start:stop] - chunk_start] = 1
        sizes += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
    return sizes


def find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges ``(src, dst)``."""
    root = np.arange(node_count)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
