"""Encode texts as multiple distinct, sampled SentencePiece segmentations, and decode them.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement (Kool, van Hoof and Welling 2019, "Stochastic beams and where to find them"). A* search finds the top k
without enumerating the rest: a hypothesis is a set of segmentations, and its priority is the maximum perturbed
score in the set, which can be sampled from the set's total probability alone (Maddison, Tarlow and Minka 2014,
"A* sampling"). The lattice's backward pass computes those totals exactly.

The highest-scoring member of a set is an ordinary sample from it, so the search draws it in one step and keeps the
remainder as a single hypothesis that is split lazily when dequeued. Runtime is linear in the text length.

The noise is seeded from the row key alone, so results are deterministic across partitionings and task retries.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolift.llm.arrays import to_list_array, mix64, lengths_to_offsets
from promolift.llm.corpus import BLOCK_BYTES, blocks, limit_arrow_batch_size, named
from promolift.llm.lattice import Lattice, Vocabulary

# A lattice uses about 100x the memory of its text, so use a smaller block size than the default.
LATTICE_BLOCK_BYTES = BLOCK_BYTES // 2
SAMPLE_SCHEMA = "sample int, piece_ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample distinct segmentations of each full text without replacement. Does not shuffle.

    If a text has fewer than ``samples`` segmentations, all are returned. An empty text has one segmentation with no
    pieces. A null text yields one row of nulls. Rows with the same id (including null) and text get the same samples.

    Args:
        alpha: Smoothing exponent. A segmentation's probability is proportional to the product of its piece
            probabilities raised to this power.
        seed: Hashed with the id. Change it to get different samples, e.g. for each epoch.

    Returns:
        One row per sample with the id; ``sample``, its 1-based index in sampling order; ``piece_ids``;
        ``log_probability``; ``log_inclusion``, the log inclusion probability (weight by the inverse probability
        for unbiased estimates); and ``round_trip``, whether decoding the sample reproduces the text.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha must not be negative")
    limit_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(
        named(id_col).alias("id"),
        F.xxhash64(named(id_col), F.lit(seed)).alias("seed"),
        named(text_col).cast("string").cast("binary").alias("body"),
    )
    sampled_df = input_df.mapInArrow(
        partial(_sample_batches, vocabulary, samples, alpha),
        f"id {input_df.dtypes[0][1]}, {SAMPLE_SCHEMA}",
    )
    return sampled_df.withColumnRenamed("id", id_col)


def decode_pieces(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each list of piece ids into a text column.

    A null list decodes to null. Null ids, out-of-range ids and control pieces are skipped. Fallback bytes that are
    not valid UTF-8 are replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        texts = (
            body.decode(errors="replace")
            for body in vocabulary.decode(ids.flatten().to_numpy(), offsets)
        )
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    valid_ids = F.filter(
        named(ids_col),
        lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1),
    )
    return df.withColumn(text_col, F.arrow_udf(decode, "string")(valid_ids))


def _sample_batches(
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trie = vocabulary.trie()
    for block in blocks(batches, LATTICE_BLOCK_BYTES):
        yield _sample_block(block, vocabulary, trie, samples, alpha)


def _sample_block(
    block: pa.RecordBatch,
    vocabulary: Vocabulary,
    trie: np.ndarray,
    samples: int,
    alpha: float,
) -> pa.RecordBatch:
    """Sample segmentations for one block. The lattice uses far more memory than the text and is freed on return."""
    bodies = block["body"].to_pylist()
    seeds = block["seed"].to_numpy().view(np.uint64)
    lattice = Lattice(bodies, vocabulary, trie, alpha)
    presampled_paths = [
        lattice.draw(mix64(seeds + np.uint64(sample_number)))
        for sample_number in range(samples)
    ]
    results = [
        (row, sample_number, *sample)
        for row, seed in enumerate(seeds.tolist())
        for sample_number, sample in enumerate(
            _PerturbedAStarSearch(lattice, presampled_paths, row, seed).top(), 1
        )
    ]
    rows, sample_numbers, paths, log_probabilities, log_inclusions = map(
        list, zip(*results)
    )
    ids = lattice.piece[np.concatenate(paths)]
    offsets = lengths_to_offsets([len(path) for path in paths])
    decoded = vocabulary.decode(ids, offsets)
    null_mask = block["body"].is_null().take(rows)
    return pa.record_batch(
        {
            "id": block["id"].take(rows),
            "sample": pa.array(sample_numbers, pa.int32(), mask=null_mask),
            "piece_ids": to_list_array(ids, offsets, null_mask),
            "log_probability": pa.array(
                log_probabilities, pa.float64(), mask=null_mask
            ),
            "log_inclusion": pa.array(log_inclusions, pa.float64(), mask=null_mask),
            "round_trip": pa.array(
                [text == bodies[row] for row, text in zip(rows, decoded)],
                mask=null_mask,
            ),
        }
    )


class _Path(NamedTuple):
    """A complete segmentation. ``costs[n]`` is the negative log probability of its first n edges."""

    edges: np.ndarray
    costs: np.ndarray


class _SubtreeHypothesis(NamedTuple):
    """All segmentations that start with ``prefix``, which ends inside or at the end of ``chunk``."""

    log_mass: float
    prefix: np.ndarray
    chunk: int


class _DeviationHypothesis(NamedTuple):
    """All segmentations that first deviate from ``path`` at a step in ``[first, stop)``."""

    path: _Path
    first: int
    stop: int

    @property
    def log_mass(self) -> float:
        start_cost = self.path.costs.item(self.first)
        stop_cost = self.path.costs.item(self.stop)
        return (
            math.log(-math.expm1(start_cost - stop_cost)) - start_cost
            if stop_cost > start_cost
            else -math.inf
        )


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text. Each sample consumes one presampled path."""

    def __init__(
        self,
        lattice: Lattice,
        presampled_paths: list[tuple[np.ndarray, np.ndarray]],
        row: int,
        seed: int,
    ) -> None:
        self.lattice = lattice
        self.dives = presampled_paths
        self.random = random.Random(seed)
        self.first_chunk, self.end_chunk = lattice.chunk_offsets[row : row + 2].tolist()
        self.agenda: list[
            tuple[float, int, _SubtreeHypothesis | _DeviationHypothesis]
        ] = []
        self.arrivals = count()

    def top(self) -> list[tuple[np.ndarray, float, float]]:
        """Return each sample's edges, log probability and log inclusion probability, by descending perturbed score."""
        self._push(
            _SubtreeHypothesis(0.0, np.empty(0, np.int32), self.first_chunk - 1),
            below=math.inf,
        )
        results = []
        while self.agenda and len(results) < len(self.dives):
            neg_score, _, hypothesis = heapq.heappop(self.agenda)
            subtree = (
                hypothesis
                if isinstance(hypothesis, _SubtreeHypothesis)
                else self._split(hypothesis, -neg_score)
            )
            path = self._dive(subtree, *self.dives[len(results)])
            results.append((path.edges, 0 - path.costs.item(-1)))
            self._push(
                _DeviationHypothesis(path, len(subtree.prefix), len(path.edges)),
                below=-neg_score,
            )
        # The highest remaining perturbed score is the inclusion threshold for every sample.
        threshold = -self.agenda[0][0] if self.agenda else -math.inf
        return [
            (edges, score, _gumbel_log_survival(score - threshold))
            for edges, score in results
        ]

    def _gumbel(self, location: float) -> float:
        return location - math.log(self.random.expovariate(1) or math.ulp(0))

    def _push(
        self, hypothesis: _SubtreeHypothesis | _DeviationHypothesis, below: float
    ) -> None:
        """Enqueue a hypothesis if non-empty, scored by a Gumbel sample at its log mass, truncated at ``below``."""
        if (log_mass := hypothesis.log_mass) > -math.inf:
            raw_score = self._gumbel(log_mass)
            score = min(raw_score, below) - math.log1p(
                math.exp(-abs(raw_score - below))
            )
            heapq.heappush(self.agenda, (-score, next(self.arrivals), hypothesis))

    def _edges(self, node: int) -> range:
        return range(*self.lattice.edge_offsets[node : node + 2].tolist())

    def _dive(
        self, subtree: _SubtreeHypothesis, paths: np.ndarray, offsets: np.ndarray
    ) -> _Path:
        """Return a subtree's best segmentation: sample to the end of its chunk, then follow the presampled path."""
        lattice = self.lattice
        chunk_edges = subtree.prefix[-1:].tolist()
        while (
            chunk_edges
            and (node := lattice.target.item(chunk_edges[-1])) >= lattice.end_count
        ):
            chunk_edges.append(
                max(
                    self._edges(node),
                    key=lambda edge: self._gumbel(lattice.log_probability.item(edge)),
                )
            )
        suffix_edges = paths[offsets[subtree.chunk + 1] : offsets[self.end_chunk]]
        edges = np.concatenate(
            [subtree.prefix[:-1], np.array(chunk_edges, np.int32), suffix_edges]
        )
        costs = np.zeros(len(edges) + 1)
        costs[1:] -= lattice.log_probability.take(edges).cumsum()
        return _Path(edges, costs)

    def _split(
        self, deviations: _DeviationHypothesis, score: float
    ) -> _SubtreeHypothesis:
        """Sample, by probability mass, the subtree with the best deviation, and enqueue the rest below ``score``."""
        lattice, (path, first, stop) = self.lattice, deviations
        start_cost = path.costs.item(first)
        stop_cost = path.costs.item(stop)
        sampled_cost = start_cost - math.log1p(
            self.random.random() * math.expm1(start_cost - stop_cost)
        )
        step = (
            int(
                path.costs.searchsorted(
                    min(sampled_cost, math.nextafter(stop_cost, 0)), "right"
                )
            )
            - 1
        )

        visited_nodes = lattice.target.take(path.edges[:step])
        chunk = self.first_chunk + np.count_nonzero(visited_nodes < lattice.end_count)
        subtrees = []
        for edge in self._edges(
            visited_nodes[-1]
            if step and visited_nodes[-1] >= lattice.end_count
            else lattice.entries[chunk]
        ):
            if edge != path.edges.item(step):
                prefix = path.edges[: step + 1].copy()
                prefix[step] = edge
                subtrees.append(
                    _SubtreeHypothesis(
                        lattice.log_probability.item(edge) - path.costs.item(step),
                        prefix,
                        chunk,
                    )
                )
        *others, best = sorted(
            subtrees, key=lambda subtree: self._gumbel(subtree.log_mass)
        )
        for hypothesis in (
            _DeviationHypothesis(path, first, step),
            *others,
            _DeviationHypothesis(path, step + 1, stop),
        ):
            self._push(hypothesis, below=score)
        return best


def _gumbel_log_survival(gap: float) -> float:
    """Return the log probability that a Gumbel sample exceeds a threshold ``gap`` below its location."""
    return gap if gap < -36 else math.log(-math.expm1(-math.exp(min(gap, 36))))
