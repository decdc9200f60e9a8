"""Co-locating identical windows of a corpus in one task, and removing the duplicates.

A window is a fixed number of consecutive tokens (bytes or words). Identical windows have the same minimiser, so the
minimiser serves as the partition key:

1. A first pass counts the minimisers. A window whose minimiser occurs once in the corpus is retained immediately,
   and its text is never shuffled. In ordinary text this applies to most windows.
2. The other windows are shuffled as super-k-mers: consecutive windows with the same minimiser form one packed
   string. Identical strings are deduplicated before the shuffle, so a passage with a million copies becomes one
   row with a count.
3. Each minimiser's bucket goes to a ``DuplicateDetector``, which compares the actual windows and flags duplicates.
   Hashes are used only for partitioning, so a collision costs time but never changes the result.
4. Every token covered by a window that was not retained is removed from its document.

Only retained windows are joined back to the documents. The copies of a hot string need no join: they are removed
by default because they are absent from the retained set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    to_struct_array,
    rebatch_by_group,
)
from promolift.llm.corpus import (
    DOC_KEY_COLUMNS,
    ColumnsBuilder,
    Corpus,
    blocks,
    apply_blockwise,
    temp_column_name,
)
from promolift.llm.text import Tokens, WordTokens, find_minimiser_runs
from promolift.operators.joins import lookup
from promolift.sources.storage import materialize, materialize_with_metrics

# Buckets with more windows than this are split into single windows, which bounds the bucket size a detector sees.
MAX_BUCKET_WINDOWS = 200_000
# Small buckets are batched together, with about this many windows per detector call.
WINDOWS_PER_CALL = 8_192

# Takes complete buckets in corpus order, with the columns ``packed``, ``windows`` (the string's window count) and
# ``copies`` (its number of occurrences in the corpus). Returns a boolean mask of the windows to remove.
DuplicateDetector = Callable[[pa.Table], np.ndarray]

REMOVAL_RESULT_SCHEMA = "size long, removed long, spans array<struct<start: long, stop: long>>, kept binary, text string"


@dataclass(frozen=True)
class WindowSpec:
    """Sliding windows of ``length`` tokens, where ``units`` is the token type."""

    units: type[Tokens]
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window must hold at least one unit")

    @property
    def census_gram(self) -> int:
        """Minimiser length for counting. Long minimisers rarely repeat by chance, so more windows skip the shuffle."""
        return max(self.length // 2, 1)

    @property
    def bucket_gram(self) -> int:
        """Minimiser length for bucketing. Short ones span more consecutive windows, so less text is shuffled twice."""
        return max(self.length // 4, 1)


def remove_repeats(
    corpus: Corpus,
    windows: WindowSpec,
    judge: DuplicateDetector,
    columns: ColumnsBuilder,
) -> DataFrame:
    """Add columns that describe each document after removing the windows that ``judge`` flags as duplicates.

    ``columns`` receives a struct with the document's ``size`` and the number ``removed``, in tokens; the maximal
    removed ``spans``; and the ``kept`` bytes and their ``text``, both null if nothing was removed.
    """
    unique_runs = materialize(
        _merge_runs_per_document(_find_unique_runs(corpus, windows))
    )
    super_kmers = materialize(
        _deduplicate_strings(_build_super_kmers(corpus, unique_runs, windows))
    )
    verified_runs = (
        _split_skewed_buckets(super_kmers, windows)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(
            partial(_emit_retained_runs, judge),
            "doc long, variant int, start int, stop int",
        )
    )
    exploded_runs = unique_runs.select(
        *DOC_KEY_COLUMNS,
        F.inline(F.arrays_zip("starts", "stops")).alias("start", "stop"),
    )
    retained_runs = _merge_runs_per_document(verified_runs.unionByName(exploded_runs))
    result_col = temp_column_name()

    def build_result_column(doc_runs: Column) -> dict[str, Column]:
        return {
            result_col: apply_blockwise(
                partial(_remove_duplicate_spans, windows),
                REMOVAL_RESULT_SCHEMA,
                corpus.body,
                doc_runs["starts"],
                doc_runs["stops"],
            )
        }

    return (
        corpus.with_findings(retained_runs, build_result_column)
        .withColumns(dict(columns(F.col(result_col))))
        .drop(result_col)
    )


def _find_unique_runs(corpus: Corpus, windows: WindowSpec) -> DataFrame:
    """Return the runs of windows whose minimiser occurs only once in the corpus."""
    schema = (
        "doc long, variant int, start int, stop int, minimiser long, recurs boolean"
    )
    runs = corpus.bodies().mapInArrow(partial(_emit_minimiser_runs, windows), schema)
    location_cols = (
        F.first(name).alias(name) for name in (*DOC_KEY_COLUMNS, "start", "stop")
    )
    is_unique = (F.count("*") == 1) & ~F.bool_or("recurs")
    return (
        runs.groupBy("minimiser")
        .agg(*location_cols, is_unique.alias("alone"))
        .filter("alone")
    )


def _emit_minimiser_runs(
    windows: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's minimiser runs. Periodic text has one per period; these are merged and flagged ``recurs``."""
    for block in blocks(batches):
        tokens = windows.units(block["body"].to_pylist())
        runs = find_minimiser_runs(
            tokens.codes(), tokens.offsets, windows.length, windows.census_gram
        )
        bounds = run_offsets(runs.text, runs.minimiser)
        first, last = bounds[:-1], bounds[1:] - 1
        doc_offsets = tokens.offsets[runs.text[first]]
        yield _rows(
            block,
            runs.text[first],
            start=(runs.start[first] - doc_offsets).astype(np.int32),
            stop=(runs.stop[last] - doc_offsets).astype(np.int32),
            minimiser=runs.minimiser[first],
            recurs=runs.position[first] != runs.position[last],
        )


def _merge_runs_per_document(runs: DataFrame) -> DataFrame:
    """Merge disjoint runs of windows into the sorted ``starts`` and ``stops`` of each document's maximal runs."""
    starts = F.collect_list("start")
    stops = F.collect_list("stop")
    return (
        runs.select(*DOC_KEY_COLUMNS, "start", "stop")
        .repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.array_except(starts, stops)).alias("starts"),
            F.sort_array(F.array_except(stops, starts)).alias("stops"),
        )
    )


def _find_gaps(
    starts: list[int] | None, stops: list[int] | None, window_count: int
) -> list[tuple[int, int]]:
    """Return the ranges of a document's windows that lie outside its retained runs."""
    gaps = zip([0, *(stops or [])], [*(starts or []), window_count])
    return [(start, stop) for start, stop in gaps if start < stop]


def _build_super_kmers(
    corpus: Corpus, unique_runs: DataFrame, windows: WindowSpec
) -> DataFrame:
    """Pack the windows outside ``unique_runs`` into super-k-mer strings."""
    schema = "doc long, variant int, start int, minimiser long, packed binary, windows int, copies long"
    return (
        corpus.bodies()
        .join(unique_runs, list(DOC_KEY_COLUMNS), "left")
        .mapInArrow(partial(_pack_super_kmers, windows), schema)
    )


def _pack_super_kmers(
    windows: WindowSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    overlap = windows.length - 1
    for block in blocks(batches):
        doc_tokens = windows.units(block["body"].to_pylist())
        unique_runs = zip(
            block["starts"].to_pylist(),
            block["stops"].to_pylist(),
            (np.diff(doc_tokens.offsets) - overlap).tolist(),
        )
        gaps = [
            (row, *gap)
            for row, runs in enumerate(unique_runs)
            for gap in _find_gaps(*runs)
        ]
        if not gaps:
            continue
        rows, starts, stops = np.array(gaps).T
        doc_offsets = doc_tokens.offsets[rows]
        gap_tokens = windows.units(
            list(
                map(
                    doc_tokens.packed,
                    doc_offsets + starts,
                    doc_offsets + stops + overlap,
                )
            )
        )
        runs = find_minimiser_runs(
            gap_tokens.codes(), gap_tokens.offsets, windows.length, windows.bucket_gram
        )
        yield _rows(
            block,
            rows[runs.text],
            start=(
                starts[runs.text] + runs.start - gap_tokens.offsets[runs.text]
            ).astype(np.int32),
            minimiser=runs.minimiser,
            packed=pa.array(
                map(
                    gap_tokens.packed,
                    runs.start.tolist(),
                    (runs.stop + overlap).tolist(),
                ),
                pa.binary(),
            ),
            windows=(runs.stop - runs.start).astype(np.int32),
            copies=np.ones(len(runs.text), np.int64),
        )


def _deduplicate_strings(super_kmers: DataFrame) -> DataFrame:
    """Return one row per distinct string, with its earliest position and total number of copies."""
    return (
        super_kmers.groupBy("minimiser", "packed", "windows")
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("place"),
            F.sum("copies").alias("copies"),
        )
        .select("place.*", "minimiser", "packed", "windows", "copies")
    )


def _split_skewed_buckets(super_kmers: DataFrame, windows: WindowSpec) -> DataFrame:
    """Split oversized buckets into single windows, each bucketed by its own hash.

    This skew arises at the edges of a passage that many documents share: the minimiser lies in the passage,
    but the surrounding text makes all the strings distinct.
    """
    bucket_sizes = super_kmers.groupBy("minimiser").agg(F.sum("windows").alias("load"))
    skewed_keys, metrics = materialize_with_metrics(
        bucket_sizes.filter(F.col("load") > MAX_BUCKET_WINDOWS).select("minimiser"),
        count=F.count("*"),
    )
    if not metrics["count"]:
        return super_kmers
    shift = F.col("shift")
    if windows.units is WordTokens:
        words = F.split(F.col("packed").cast("string"), " ")
        window = F.array_join(F.slice(words, shift + 1, windows.length), " ").cast(
            "binary"
        )
    else:
        window = F.substring("packed", shift + 1, windows.length)
    single_windows = (
        lookup(super_kmers, skewed_keys, "minimiser", how="left_semi")
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
        .withColumns(
            {"packed": window, "start": F.col("start") + shift, "windows": F.lit(1)}
        )
        .withColumn("minimiser", F.xxhash64("packed"))
    )
    return lookup(super_kmers, skewed_keys, "minimiser", how="left_anti").unionByName(
        _deduplicate_strings(single_windows)
    )


def _emit_retained_runs(
    judge: DuplicateDetector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that ``judge`` does not flag for removal."""
    for buckets in rebatch_by_group(batches, "minimiser", "windows", WINDOWS_PER_CALL):
        super_kmers = buckets.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        ).combine_chunks()
        counts = super_kmers["windows"].to_numpy()
        is_removed = judge(super_kmers)
        row_idx = lengths_to_row_indices(counts)
        window_idx = concat_ranges(super_kmers["start"].to_numpy(), counts)
        bounds = run_offsets(row_idx, is_removed)
        is_retained = ~is_removed[bounds[:-1]]
        first = bounds[:-1][is_retained]
        last = bounds[1:][is_retained] - 1
        start = window_idx[first].astype(np.int32)
        stop = window_idx[last].astype(np.int32) + 1
        yield _rows(super_kmers.to_batches()[0], row_idx[first], start=start, stop=stop)


def _remove_duplicate_spans(
    windows: WindowSpec, bodies: list[bytes], starts: pa.Array, stops: pa.Array
) -> pa.Array:
    """Remove from each text the tokens covered by any window outside its retained runs."""
    tokens = windows.units(bodies)
    overlap = windows.length - 1
    sizes = np.diff(tokens.offsets)
    all_endpoints = []
    span_counts = []
    kept_bytes = [None] * len(bodies)
    texts = [None] * len(bodies)
    for row, runs in enumerate(
        zip(starts.to_pylist(), stops.to_pylist(), (sizes - overlap).tolist())
    ):
        endpoints: list[int] = []
        for start, stop in _find_gaps(*runs):
            if endpoints and start <= endpoints[-1]:
                endpoints[-1] = stop + overlap
            else:
                endpoints += start, stop + overlap
        all_endpoints += endpoints
        span_counts.append(len(endpoints) // 2)
        if endpoints:
            bounds = tokens.byte_positions(
                row, np.array([0, *endpoints, sizes[row]])
            ).tolist()
            segments = [
                bodies[row][start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            kept_bytes[row] = b"".join(segments)
            texts[row] = "".join(
                segment.decode(errors="ignore") for segment in segments
            )
    start, stop = np.array(all_endpoints, np.int64).reshape(-1, 2).T
    offsets = lengths_to_offsets(span_counts)
    return to_struct_array(
        size=sizes,
        removed=np.diff(lengths_to_offsets(stop - start)[offsets]),
        spans=to_list_array(to_struct_array(start=start, stop=stop), offsets),
        kept=pa.array(kept_bytes, pa.binary()),
        text=pa.array(texts, pa.string()),
    )


def _rows(
    source: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch from the document keys of the selected ``rows`` of ``source``, followed by the given columns."""
    return pa.record_batch(
        {name: source[name].take(rows) for name in DOC_KEY_COLUMNS} | columns
    )
