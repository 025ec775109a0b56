"""Subword segmentation lattices and the forward-backward algorithm in log space.

Uses the unigram model of Kudo, "Subword Regularization" (2018): pieces are drawn independently, and a word's
probability is the sum over its segmentations. The lattice is built on UTF-8 bytes, so every word has a segmentation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

_WORD_START = "▁"
# Prepended to each word as its lattice's start node. No piece contains it, so pieces cannot cross word boundaries.
_SEPARATOR = b"\n"
# Longer words are split into chunks of this size, which must be at least twice the length of the longest piece.
CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a trie. ``edges[n]`` encodes the edge into node n as 256 * (parent + 1) + byte."""

    edges: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from pieces and their relative weights. Word-initial pieces have a leading space."""
        valid_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        min_weight = min(valid_weights.values(), default=1.0)
        valid_weights = {
            bytes([byte]): min_weight for byte in range(256)
        } | valid_weights
        prefixes = {
            piece[:end]
            for piece in valid_weights
            if _SEPARATOR not in piece
            for end in range(1, len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        edges = np.array(
            [256 * (nodes.get(prefix[:-1], -1) + 1) + prefix[-1] for prefix in nodes]
        )
        return cls(
            edges,
            _log_probabilities(
                np.array([valid_weights.get(prefix, 0.0) for prefix in nodes])
            ),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model's vocabulary. Unigram scores are log probabilities and are used directly.

        BPE scores are negated integer ranks, which are converted to weights using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_token_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        scores_are_ranks = np.array_equal(scores, scores.round())
        weights = (
            1 / (1 + np.minimum(-scores, len(model)))
            if scores_are_ranks
            else np.exp(scores)
        )
        pieces = (
            model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
            for piece_id in ids
        )
        return cls.of(dict(zip(pieces, weights)))

    def adapted(self, counts: np.ndarray, prior_count: float) -> "Vocabulary":
        """Return a copy re-estimated from ``counts``, with the current weights as ``prior_count`` pseudo-counts."""
        return Vocabulary(
            self.edges,
            _log_probabilities(counts + prior_count * np.exp(self.log_weights)),
        )


class Lattices:
    """A batch of word lattices, with each forward or backward step vectorised across all words.

    The chunks of very long words are batched the same way. A chunk depends on the others only through a few
    boundary nodes, whose values are precomputed exactly from one transfer matrix per chunk.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        encoded = b"".join(
            _SEPARATOR + b" " + word for word in words.cast(pa.binary()).to_numpy(False)
        )
        lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        self._ends = np.cumsum(lengths + 1) - 1
        n_chunks = -(-lengths // CHUNK_BYTES)
        chunk_indices = np.arange(n_chunks.sum()) - (
            n_chunks.cumsum() - n_chunks
        ).repeat(n_chunks)
        self._starts = (self._ends - lengths).repeat(
            n_chunks
        ) + chunk_indices * CHUNK_BYTES
        sizes = np.minimum(self._ends.repeat(n_chunks) - self._starts, CHUNK_BYTES)
        self._longest_first = np.argsort(-sizes, kind="stable")
        self._n_reaching = np.bincount(sizes)[::-1].cumsum()[::-1]
        self._pieces = _find_pieces_by_end(
            vocabulary.edges, np.frombuffer(encoded, np.uint8)
        )
        self._log_weights = np.append(vocabulary.log_weights, -np.inf)

        is_split = (n_chunks > 1).repeat(n_chunks)
        self._chunks = list(
            zip(
                chunk_indices[is_split],
                *self._transfers(self._starts[is_split], sizes[is_split])
            )
        )
        self._forward = np.zeros(len(encoded))
        for _, entry_nodes, exit_nodes, transfer in self._chunks:
            self._forward[exit_nodes] = np.logaddexp.reduce(
                transfer + self._forward[entry_nodes], axis=1
            )
        for step in range(1, len(self._n_reaching)):
            nodes, sources, pieces = self._edges_into(step)
            self._forward[nodes] = np.logaddexp.reduce(
                self._forward[sources] + self._log_weights[pieces], axis=1
            )

    @property
    def log_probabilities(self) -> np.ndarray:
        """The natural logarithm of each word's probability, marginalised over its segmentations."""
        return self._forward[self._ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``word_counts``."""
        counts = np.zeros(len(self._log_weights))
        backward = np.full(len(self._forward), -np.inf)
        backward[self._ends] = np.log(word_counts) - self.log_probabilities
        for chunk_index, entry_nodes, exit_nodes, transfer in reversed(self._chunks):
            if chunk_index:
                backward[entry_nodes] = np.logaddexp.reduce(
                    transfer.T + backward[exit_nodes], axis=1
                )
        for step in range(len(self._n_reaching) - 1, 0, -1):
            nodes, sources, pieces = self._edges_into(step)
            suffix_scores = self._log_weights[pieces] + backward[nodes, None]
            is_valid = np.isfinite(suffix_scores)
            sources = sources[is_valid]
            suffix_scores = suffix_scores[is_valid]
            backward[sources] = np.logaddexp(backward[sources], suffix_scores)
            np.add.at(
                counts, pieces[is_valid], np.exp(self._forward[sources] + suffix_scores)
            )
        return counts[:-1]

    def _edges_into(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's node at byte offset ``step``, if any, with its incoming edges' sources and pieces."""
        nodes = self._starts[self._longest_first[: self._n_reaching[step]]] + step
        pieces = self._pieces[nodes, : None if self._chunks else step]
        return nodes, nodes[:, None] - np.arange(1, pieces.shape[1] + 1), pieces

    def _transfers(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's preceding nodes, its final nodes and the log-space transfer matrix between them."""
        offsets = np.arange(self._pieces.shape[1])
        transfers = np.tile(
            np.where(offsets == offsets[:, None], 0, -np.inf), (len(starts), 1, 1)
        )
        for step in range(1, sizes.max(initial=0) + 1):
            is_active = sizes >= step
            previous = transfers[is_active]
            weights = self._log_weights[self._pieces[starts[is_active] + step]]
            current = np.logaddexp.reduce(
                previous + weights[:, :, None], axis=1, keepdims=True
            )
            transfers[is_active] = np.concatenate([current, previous[:, :-1]], axis=1)
        return starts[:, None] - offsets, (starts + sizes)[:, None] - offsets, transfers


def _find_pieces_by_end(edges: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry [p, n - 1] is the trie node for the n bytes ending at position p, or -1 if none."""
    columns = []
    ends = np.arange(len(text))
    nodes = np.full(len(text), -1)
    while len(ends):
        edge_keys = 256 * (nodes + 1) + text[ends]
        nodes = np.searchsorted(edges, edge_keys).clip(max=len(edges) - 1)
        is_match = edges[nodes] == edge_keys
        columns.append(np.full(len(text), -1, np.int32))
        columns[-1][ends[is_match]] = nodes[is_match]
        can_extend = is_match & (ends + 1 < len(text))
        ends = ends[can_extend] + 1
        nodes = nodes[can_extend]
    return np.stack(columns, axis=1)


def _log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )
