"""Build shingle sets and their rarest-first prefixes for a prefix-filtered similarity join.

Two sets with a Jaccard similarity of at least t share one of their first ``size - ceil(t * size) + 1`` shingles,
under any global ordering. Ordering by ascending frequency makes that *prefix* selective and keeps boilerplate out
of it. Shingles that occur once in the corpus sort first and cannot match, so they are counted but not stored. A
document whose prefix contains only such shingles has no join candidates, which is true of most documents.

Frequencies are counted over all documents. Each block of documents pre-aggregates its shingle counts, shuffles them
as one packed row per bucket, and receives global counts only for shingles that occur more than once. This avoids
skew: even a shingle that appears in a third of the corpus costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_ragged,
    run_start_mask,
    run_offsets,
    unpack_ragged,
)
from promolift.llm.corpus import DOC_KEY_COLUMNS, Corpus
from promolift.llm.text import LOWERCASE_TABLE, WordTokens, hash_ngrams

# Target text size per block. The bucket count equals the block count, so both hold a similar number of shingles.
TEXT_BYTES_PER_BLOCK = 4 << 20


def build_prefix_filter_sets(
    corpus: Corpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with its key, shingle set ``size`` and prefix filter columns.

    For a document that may have a match, ``shared`` packs the sorted 64-bit hashes of the shingles that also occur
    in other documents, ``prefix`` lists those that fall in its prefix, and ``label`` is a locality-sensitive hash
    that similar documents are likely to share. For all other documents, ``shared`` and ``prefix`` are empty.
    """
    bodies_df = corpus.bodies()
    (text_bytes,) = bodies_df.agg(F.sum(F.octet_length("body"))).first()
    block_count = max(
        math.ceil((text_bytes or 0) / TEXT_BYTES_PER_BLOCK),
        bodies_df.sparkSession.sparkContext.defaultParallelism,
    )
    docs_by_block = bodies_df.withColumn(
        "block", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(block_count))
    ).groupBy("block")

    def count_shingles(docs: pa.Table) -> pa.Table:
        return _count_block_shingles(docs, shingle_words, block_count)

    def build_prefixes(docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _compute_prefixes(
            docs, global_counts, shingle_words, block_count, threshold
        )

    counts_schema = "asker long, bucket long, slots binary, counts binary"
    global_counts_df = (
        docs_by_block.applyInArrow(count_shingles, counts_schema)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, counts_schema)
    )
    sets_schema = "doc long, variant int, size long, shared binary, prefix array<long>, label long"
    return docs_by_block.cogroup(global_counts_df.groupBy("asker")).applyInArrow(
        build_prefixes, sets_schema
    )


def compute_shingle_sets(
    bodies: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array. A short text forms a single shingle."""
    words = WordTokens(bodies, LOWERCASE_TABLE)
    codes = words.codes()
    ngram_hashes = hash_ngrams(codes, shingle_words)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_words:
            shingles = np.sort(ngram_hashes[start : stop - shingle_words + 1])
            shingle_sets.append(shingles[run_start_mask(shingles)])
        else:
            shingle_sets.append(hash_ngrams(codes[start:stop], max(stop - start, 1)))
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def _compute_counter_ids(shingles: np.ndarray, bucket_count: int) -> np.ndarray:
    """Map shingles to counter ids, with the bucket in the high 32 bits and the slot in the low 32 bits.

    About one shingle in 10,000 has a slot collision, which overestimates its frequency. This changes the ordering
    identically for all sets, so no matching pair is missed.
    """
    return (shingles >> 32) * np.uint64(
        bucket_count
    ) >> 32 << 32 | shingles & 0xFFFFFFFF


def _count_block_shingles(
    docs: pa.Table, shingle_words: int, bucket_count: int
) -> pa.Table:
    """Return one row per bucket with the slots used by this block and their document counts."""
    counter_ids = np.sort(
        _compute_counter_ids(
            compute_shingle_sets(docs["body"].to_pylist(), shingle_words)[0],
            bucket_count,
        )
    )
    counter_offsets = run_offsets(counter_ids)
    counter_ids = counter_ids[counter_offsets[:-1]]
    row_offsets = run_offsets(counter_ids >> 32)
    return pa.table(
        {
            "asker": pa.repeat(docs["block"][0], len(row_offsets) - 1),
            "bucket": (counter_ids[row_offsets[:-1]] >> 32).view(np.int64),
            "slots": pack_ragged(counter_ids.astype(np.uint32), row_offsets),
            "counts": pack_ragged(
                np.diff(counter_offsets).astype(np.uint32), row_offsets
            ),
        }
    )


def _sum_bucket_counts(asked: pa.Table) -> pa.Table:
    """Replace one bucket's per-block counts with corpus-wide totals, dropping slots that occur only once."""
    (slots, row_offsets), (counts, _) = unpack_ragged(
        asked["slots"], np.uint32
    ), unpack_ragged(asked["counts"], np.uint32)
    sort_keys = np.sort(
        slots.astype(np.uint64) << 32 | np.arange(len(slots), dtype=np.uint64)
    )
    order = sort_keys.astype(np.uint32)
    slot_offsets = run_offsets(sort_keys >> 32)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.minimum(
            np.diff(lengths_to_offsets(counts[order])[slot_offsets]), 0xFFFFFFFF
        ),
        np.diff(slot_offsets),
    )
    is_repeated = totals > 1
    row_offsets = lengths_to_offsets(is_repeated)[row_offsets]
    columns = [
        asked["asker"],
        asked["bucket"],
        pack_ragged(slots[is_repeated], row_offsets),
        pack_ragged(totals[is_repeated], row_offsets),
    ]
    return pa.table(columns, names=asked.column_names).filter(np.diff(row_offsets) > 0)


def _lookup_frequencies(counter_ids: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Look up the corpus-wide count for each counter id, defaulting to 1 if it is missing."""
    if not len(global_counts):
        return np.ones(len(counter_ids), np.int64)
    global_counts = global_counts.sort_by("bucket")
    (slots, row_offsets), (counts, _) = unpack_ragged(
        global_counts["slots"], np.uint32
    ), unpack_ragged(global_counts["counts"], np.uint32)
    known_ids = (
        np.repeat(
            global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(row_offsets)
        )
        << 32
        | slots
    )
    indices = np.minimum(np.searchsorted(known_ids, counter_ids), len(known_ids) - 1)
    return np.where(known_ids[indices] == counter_ids, counts[indices], 1).astype(
        np.int64
    )


def _compute_prefixes(
    docs: pa.Table,
    global_counts: pa.Table,
    shingle_words: int,
    bucket_count: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, offsets = compute_shingle_sets(docs["body"].to_pylist(), shingle_words)
    frequencies = _lookup_frequencies(
        _compute_counter_ids(shingles, bucket_count), global_counts
    )
    sizes = np.diff(offsets)
    shared_sizes = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    min_overlaps = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_sizes = np.maximum(shared_sizes - min_overlaps + 1, 0)

    keep_mask = (frequencies > 1) & np.repeat(prefix_sizes > 0, sizes)
    shingles = shingles[keep_mask].view(np.int64)
    frequencies = frequencies[keep_mask]
    offsets = lengths_to_offsets(shared_sizes * (prefix_sizes > 0))
    prefixes = [shingles[:0]]
    labels = np.zeros(len(docs), np.int64)
    for row in np.flatnonzero(prefix_sizes):
        doc_slice = slice(offsets[row], offsets[row + 1])
        prefix_indices = np.argsort(frequencies[doc_slice], kind="stable")[
            : prefix_sizes[row]
        ]
        prefixes.append(shingles[doc_slice][prefix_indices])
        # MinHash over the shingles whose frequency is close to that of the last prefix shingle. These are typical
        # of the document's near-duplicates, unlike its own edits or corpus-wide boilerplate.
        ratios = frequencies[doc_slice] / frequencies[doc_slice][prefix_indices[-1]]
        labels[row] = shingles[doc_slice][(ratios > 0.5) & (ratios < 2)][0]
    columns = {
        "size": sizes,
        "shared": pack_ragged(shingles, offsets),
        "prefix": to_list_array(
            np.concatenate(prefixes), lengths_to_offsets(prefix_sizes)
        ),
        "label": labels,
    }
    return pa.table({name: docs[name] for name in DOC_KEY_COLUMNS} | columns)
