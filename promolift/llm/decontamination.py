"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken 2003) selects the k-gram with the minimum hash in each sliding window
as a fingerprint. Two texts that share a whole window therefore share its fingerprint, so no shared span of that
length can be missed. Document and benchmark fingerprints are joined, and each hit is expanded to the full
windows that selected it. Candidates are verified by exact word comparison before they are reported.

Each fingerprint record includes the words of those windows, so expansion does not rescan the texts. A bit filter
of bounded size discards nearly all document fingerprints within the task that computes them.

Hits are never joined directly to every item with the same fingerprint, since boilerplate may appear in most items
and most documents. Items are joined last, and only those that must be listed in the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolift.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    blocks,
    apply_blockwise,
    named,
    to_utf8_bytes,
)
from promolift.llm.text import (
    LOWER_ALPHANUMERIC_TABLE,
    MinimiserRuns,
    WordTokens,
    find_minimiser_runs,
)
from promolift.operators.joins import fan_out, lookup
from promolift.sources.storage import (
    frees_scratch,
    materialize,
    materialize_with_metrics,
)

# Filter bits per benchmark fingerprint, capped at 16 MB in total. A fuller filter only yields more false positives.
FILTER_BITS_PER_FINGERPRINT = 4_096
MAX_FILTER_BITS = 1 << 27

# ``words`` covers the windows of ``length`` words that selected the fingerprint, from word index ``start`` of the text.
FINGERPRINT_SCHEMA = "length int, fingerprint long, start long, words array<binary>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark window.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words and matches
    nothing. Items with the same id are treated as one; an item with a null id still produces hits but is not
    listed. Duplicate documents each get the full result.

    Returns:
        The input rows with ``n_words``, ``n_hit``, ``hit_spans`` (maximal ranges of matched word indices, from
        ``start`` to ``stop`` exclusive), the sorted ``item_ids`` that matched, and ``contaminated``.
    """
    corpus = Corpus(docs, id_col, text_col)
    hits_df = _hits(corpus, benchmark, window_words, item_col, item_text_col)
    # Count words before the join, so the text column is shuffled only if the caller selects it.
    corpus_with_counts = Corpus(
        docs.withColumn("n_words", apply_blockwise(_count_words, "long", corpus.body)),
        id_col,
        text_col,
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(result["n_hit"], F.lit(0)),
            "hit_spans": F.coalesce(result["hit_spans"], F.array()),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": result.isNotNull(),
        }

    return corpus_with_counts.with_findings(hits_df, build_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    corpus = Corpus(docs, id_col, text_col)
    return corpus.without(
        _hits(corpus, benchmark, window_words, item_col, item_text_col)
    )


@frees_scratch
def _hits(
    corpus: Corpus,
    benchmark: DataFrame,
    window_words: int,
    item_col: str,
    item_text_col: str,
) -> DataFrame:
    """Return the key, ``n_hit``, ``hit_spans`` and ``item_ids`` of each contaminated document."""
    if window_words < 1:
        raise ValueError("a window must hold at least one word")
    items_df = benchmark.select(
        named(item_col).alias("item"), to_utf8_bytes(named(item_text_col)).alias("body")
    )
    item_schema = (
        f"item {items_df.schema['item'].dataType.simpleString()}, {FINGERPRINT_SCHEMA}"
    )
    item_fingerprints_df, metrics = materialize_with_metrics(
        items_df.mapInArrow(partial(_fingerprint_items, window_words), item_schema),
        count=F.count("*"),
        lengths=F.collect_set("length"),
    )
    broadcast_filter = corpus.rows.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_fingerprints_df, metrics["count"])
    )
    fingerprint_fn = partial(
        _fingerprint_documents, sorted(metrics["lengths"]), broadcast_filter
    )
    doc_fingerprints_df = materialize(
        corpus.bodies().mapInArrow(
            fingerprint_fn, f"doc long, variant int, {FINGERPRINT_SCHEMA}"
        )
    )

    candidates_df = lookup(
        doc_fingerprints_df,
        item_fingerprints_df.select("fingerprint").distinct(),
        "fingerprint",
        how="left_semi",
    )
    windows_df, item_sets_df = _build_benchmark_windows(item_fingerprints_df)
    verified_df = materialize(
        lookup(
            _expand_to_windows(candidates_df, *DOC_KEY_COLUMNS),
            windows_df,
            "window",
            how="inner",
        ).drop("window")
    )
    doc_items_df = fan_out(
        verified_df.select(*DOC_KEY_COLUMNS, "item_set").distinct(),
        item_sets_df,
        "item_set",
    )
    item_ids_df = doc_items_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item")).alias("item_ids")
    )
    return materialize(
        _merge_spans(verified_df).join(item_ids_df.hint("merge"), list(DOC_KEY_COLUMNS))
    )


def _expand_to_windows(fingerprints_df: DataFrame, *kept: str) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, with their text and start and stop word indices."""
    shifts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    return fingerprints_df.withColumn("shift", shifts).selectExpr(
        *kept,
        "array_join(CAST(slice(words, shift + 1, length) AS array<string>), ' ') AS window",
        "start + shift AS start",
        "start + shift + length AS stop",
    )


def _build_benchmark_windows(
    item_fingerprints_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Build two lookup tables: each distinct ``window`` to its ``item_set``, and each set to every ``item`` in it.

    A set is identified by a 128-bit hash of its items, so all windows of a shared passage map to a single set.
    """
    window_items_df = (
        _expand_to_windows(item_fingerprints_df, "item")
        .select("window", "item")
        .distinct()
    )
    item_set_id = F.concat_ws(
        " ", *(F.bit_xor(F.xxhash64(F.lit(salt), "item")) for salt in range(2))
    )
    windows_df = materialize(
        window_items_df.groupBy("window").agg(item_set_id.alias("item_set"))
    )
    return windows_df, materialize(
        lookup(window_items_df, windows_df, "window")
        .select("item_set", "item")
        .distinct()
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``hit_spans`` and count their words as ``n_hit``."""
    preceding_rows = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.expr("reached IS NULL OR start > reached")
    starts, stops = (
        F.sort_array(F.collect_list(F.when(is_new_span, F.col(name))))
        for name in ("start", "reached")
    )
    bounds = starts, F.array_append(stops, F.max("stop"))
    running_max_df = spans.withColumn("reached", F.max("stop").over(preceding_rows))
    return running_max_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.expr("sum(greatest(stop - greatest(start, reached), 0)) AS n_hit"),
        F.zip_with(
            *bounds,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        ).alias("hit_spans"),
    )


def _build_bit_filter(item_fingerprints_df: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap of 64-bit words, setting the bit indexed by the leading bits of each benchmark fingerprint."""
    address_bits = (
        min(max(count, 1) * FILTER_BITS_PER_FINGERPRINT, MAX_FILTER_BITS) - 1
    ).bit_length()
    bits_df = item_fingerprints_df.select(
        F.shiftrightunsigned("fingerprint", 64 - address_bits).alias("bit")
    )
    nonzero_words = (
        bits_df.groupBy(F.expr("bit div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bit_filter = np.zeros(1 << address_bits - 6, np.int64)
    bit_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bit_filter


def _might_contain(bit_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    address_bits = len(bit_filter).bit_length() + 5
    bit_index = (fingerprints.view(np.uint64) >> 64 - address_bits).view(np.int64)
    return bit_filter[bit_index >> 6] >> (bit_index & 63) & 1 == 1


def _winnow(codes: np.ndarray, offsets: np.ndarray, length: int) -> MinimiserRuns:
    """Select fingerprints that guarantee a hit for every shared span of ``length`` words."""
    return find_minimiser_runs(
        codes, offsets, length, gram=max(length // 2, min(length, 4))
    )


def _fingerprint_items(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = WordTokens(block["body"].to_pylist(), LOWER_ALPHANUMERIC_TABLE)
        codes = words.codes()
        lengths = np.minimum(np.diff(words.offsets), window_words)
        for length in sorted(set(lengths.tolist()) - {0}):
            runs = _winnow(codes, words.offsets, length)
            yield _build_fingerprint_batch(
                block, words, length, runs, lengths[runs.text] == length
            )


def _fingerprint_documents(
    lengths: Sequence[int], wanted: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = WordTokens(block["body"].to_pylist(), LOWER_ALPHANUMERIC_TABLE)
        codes = words.codes()
        for length in lengths:
            runs = _winnow(codes, words.offsets, length)
            yield _build_fingerprint_batch(
                block, words, length, runs, _might_contain(wanted.value, runs.minimiser)
            )


def _build_fingerprint_batch(
    block: pa.RecordBatch,
    words: WordTokens,
    length: int,
    runs: MinimiserRuns,
    mask: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of the fingerprints selected by ``mask``, preceded by the key columns of their source rows."""
    row_indices, start, stop, _, fingerprint = (values[mask] for values in runs)
    columns = {
        "length": np.full(len(row_indices), length, np.int32),
        "fingerprint": fingerprint,
        "start": (start - words.offsets[row_indices]).astype(np.int64),
        "words": pa.array(
            map(words.words, start, stop + length - 1), pa.list_(pa.binary())
        ),
    }
    return pa.record_batch(
        {
            name: block[name].take(row_indices)
            for name in block.column_names
            if name != "body"
        }
        | columns
    )


def _count_words(bodies: list[bytes]) -> pa.Array:
    return pa.array(np.diff(WordTokens(bodies, LOWER_ALPHANUMERIC_TABLE).offsets))
