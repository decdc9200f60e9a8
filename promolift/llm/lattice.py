"""A SentencePiece vocabulary, and the lattice of all its possible segmentations of a block of texts."""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from promolift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_ragged,
    concat_ranges,
    unpack_ragged,
)

# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"
# Fixed-point precision, in bits, of the probabilities of a node's edges.
SCALE_BITS = 40


class Vocabulary:
    """The byte strings of the pieces, with their log probabilities and a trie for matching them.

    Args:
        surfaces: The bytes of each piece, indexed by id. Empty for control pieces.
        byte_ids: The ids of the 256 byte-fallback pieces, which encode characters that have no piece of their own.
        prefix: The dummy prefix prepended to every non-empty text: a single space, or empty.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_probabilities: np.ndarray,
        byte_ids: Sequence[int],
        prefix: bytes,
    ) -> None:
        self.surfaces = pa.array(surfaces, pa.binary())
        self.log_probabilities = log_probabilities
        self.byte_ids = np.array(byte_ids, np.int32)
        self.prefix = prefix
        self.is_character = np.array(
            [len(surface.decode(errors="ignore")) == 1 for surface in surfaces]
        )
        # Whether each byte bigram occurs in any piece. If it does not, no piece can span those two bytes.
        self.joinable = np.zeros((256, 256), bool)
        transitions: dict[int, int] = {}
        terminal_pieces: dict[int, int] = {}
        for piece_id in sorted(set(range(len(surfaces))) - set(byte_ids)):
            state = 0
            for byte in surfaces[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_pieces[state] = piece_id
            self.joinable[
                list(surfaces[piece_id][:-1]), list(surfaces[piece_id][1:])
            ] = True
        self._steps = np.array(list(transitions), np.int64)
        self.piece_of_state = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_of_state[list(terminal_pieces)] = list(terminal_pieces.values())

    @classmethod
    def load(cls, model_file: str | os.PathLike) -> Vocabulary:
        """Load a lossless model: one that has byte fallback and does not normalize its input.

        The scores of a unigram model are already log probabilities. Those of a BPE model are merge ranks, so its
        pieces are assigned Zipf probabilities in id order, which is also the merge order.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=os.fspath(model_file))
        round_trip_text = " A  ｆÅ\n\U0010fffd "
        if model.decode(model.encode(round_trip_text)) != round_trip_text:
            raise ValueError(
                f"{model_file} changes its input, so its pieces cannot spell every text"
            )
        ids = np.arange(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = [
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in ids.tolist()
        ]
        for piece_id in ids.tolist():
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces[piece_id] = b""
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        scores = np.array([model.get_score(piece_id) for piece_id in ids.tolist()])
        if (scores == scores.round()).all():
            zipf_weights = 1 / (ids + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        scores[byte_ids] = scores.min()
        return cls(
            surfaces,
            scores,
            byte_ids,
            b" " if surfaces[model.encode("a")[0]].startswith(b" ") else b"",
        )

    def trie(self) -> np.ndarray:
        """Build the trie's transition table, mapping ``state << 8 | byte`` to the next state, or 0 if there is none."""
        table = np.zeros(
            len(self.piece_of_state) << 8, np.min_scalar_type(len(self.piece_of_state))
        )
        table[self._steps] = np.arange(1, len(self._steps) + 1)
        return table

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each row of a ragged array of piece ids to its text."""
        data, byte_offsets = unpack_ragged(self.surfaces.take(ids), np.uint8)
        texts = pack_ragged(data, byte_offsets[offsets]).to_pylist()
        return [text.removeprefix(self.prefix) for text in texts]


class Lattice:
    """All segmentations of a block of texts, with the probability of each edge given the path before it.

    The texts are split into *chunks* at boundaries that no piece can span, which are mostly between words. Chunks
    are segmented independently, so duplicates share their nodes. A node is a byte position in a distinct chunk.
    Nodes are numbered in layers by the bytes remaining in their chunk. Layer 0 holds the terminal nodes, whose ids
    are below ``end_count``.

    Attributes:
        entries: The start node of each chunk of each text, as a ragged array indexed by ``chunk_offsets``.
        edge_offsets: The offsets of each node's outgoing edges, which are ordered longest piece first.
        piece, target, log_probability: The piece id, target node and log probability of each edge.
    """

    def __init__(
        self,
        raw_texts: Sequence[bytes],
        vocabulary: Vocabulary,
        trie: np.ndarray,
        alpha: float,
    ) -> None:
        texts = [
            vocabulary.prefix + raw_text if raw_text else b"" for raw_text in raw_texts
        ]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack_ragged(data, boundaries).dictionary_encode()
        data, offsets = unpack_ragged(chunks.dictionary, np.uint8)

        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        layer_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        layer_offsets = lengths_to_offsets(layer_sizes)
        remaining_bytes = lengths_to_row_indices(layer_sizes)
        index_in_layer = concat_ranges(0, layer_sizes)
        start_nodes = np.empty_like(lengths)
        start_nodes[longest_first] = layer_offsets[lengths[longest_first]] + np.arange(
            len(lengths)
        )
        self.end_count = len(lengths)
        self.entries = start_nodes[chunks.indices.to_numpy()]
        self.chunk_offsets = np.searchsorted(boundaries, text_offsets)

        matches = _match_pieces(
            data,
            offsets[1:][longest_first][index_in_layer] - remaining_bytes,
            remaining_bytes,
            vocabulary,
            trie,
        )
        out_degrees = np.bincount(
            np.concatenate([nodes for nodes, _, _ in matches]),
            minlength=len(remaining_bytes),
        )
        self.edge_offsets = lengths_to_offsets(out_degrees)
        self.piece, self.target = np.empty((2, self.edge_offsets[-1]), np.int32)
        write_offsets = self.edge_offsets[1:].copy()
        for nodes, pieces, length in matches:
            write_offsets[nodes] -= 1
            self.piece[write_offsets[nodes]], self.target[write_offsets[nodes]] = (
                pieces,
                layer_offsets[remaining_bytes[nodes] - length] + index_in_layer[nodes],
            )
        self._weigh(
            alpha * vocabulary.log_probabilities[self.piece], layer_offsets, out_degrees
        )

    def _weigh(
        self, scores: np.ndarray, layer_offsets: np.ndarray, out_degrees: np.ndarray
    ) -> None:
        """Run the backward pass: weight each edge by its piece's probability times the sum over all continuations."""
        backward_scores = np.zeros(len(out_degrees))
        for start, stop in zip(layer_offsets[1:].tolist(), layer_offsets[2:].tolist()):
            edges = slice(self.edge_offsets[start], self.edge_offsets[stop])
            scores[edges] += backward_scores[self.target[edges]]
            backward_scores[start:stop] = np.logaddexp.reduceat(
                scores[edges], self.edge_offsets[start:stop] - edges.start
            )
        self.log_probability = np.minimum(
            scores - np.repeat(backward_scores, out_degrees), 0
        )
        # Integer sums are exact, so a sample does not depend on the other texts in the block.
        cumulative_weights = lengths_to_offsets(
            (np.exp(self.log_probability) * (1 << SCALE_BITS)).astype(np.int64)
        )
        self._ceiling = cumulative_weights[1:] - np.repeat(
            cumulative_weights[self.edge_offsets[:-1]], out_degrees
        )
        self._ceiling[self.edge_offsets[self.end_count + 1 :] - 1] = 1 << SCALE_BITS

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every chunk, using one seed per text. Return a ragged array of edges per chunk."""
        chunk_counts = np.diff(self.chunk_offsets)
        rng_states = (
            np.repeat(seeds, chunk_counts)
            + concat_ranges(1, chunk_counts).view(np.uint64) * GOLDEN_GAMMA
        )
        chunks = np.arange(len(self.entries))
        nodes = self.entries
        steps = []
        path_lengths = np.zeros(len(chunks), np.int64)
        while len(chunks):
            rng_states = mix64(rng_states)
            random_values = (rng_states >> 64 - SCALE_BITS).view(np.int64)
            edges = self.edge_offsets[nodes]
            to_advance = np.flatnonzero(random_values >= self._ceiling[edges])
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    random_values[to_advance] >= self._ceiling[edges[to_advance]]
                ]
            steps.append((chunks, edges))
            path_lengths[chunks] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes >= self.end_count)
            chunks = chunks[active]
            nodes = nodes[active]
            rng_states = rng_states[active]
        offsets = lengths_to_offsets(path_lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (chunks, edges) in enumerate(steps):
            paths[offsets[chunks] + step] = edges
        return paths, offsets


def _match_pieces(
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
    trie: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Traverse the trie from all nodes at once, and return (start nodes, piece ids, length) matches, shortest first."""
    needs_fallback = remaining_bytes > 0
    nodes = np.flatnonzero(needs_fallback)
    states = np.zeros(len(nodes), np.int64)
    length = 0
    matches = []
    while len(nodes):
        states = trie[states << 8 | data[positions[nodes] + length]].astype(np.int64)
        length += 1
        pieces = vocabulary.piece_of_state[states]
        matched = np.flatnonzero((states > 0) & (pieces >= 0))
        matches.append((nodes[matched], pieces[matched], length))
        needs_fallback[nodes[matched[vocabulary.is_character[pieces[matched]]]]] = False
        active = np.flatnonzero((states > 0) & (remaining_bytes[nodes] > length))
        nodes, states = nodes[active], states[active]
    nodes = np.flatnonzero(needs_fallback)
    return [(nodes, vocabulary.byte_ids[data[positions[nodes]]], 1), *matches]
