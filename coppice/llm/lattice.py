"""Lattice of all possible segmentations of words into pieces from a subword vocabulary."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from coppice.llm.arrays import find_sorted
from coppice.llm.texts import as_bytes

NO_PIECE, END_PIECE = 0, 1
PRIOR_END_PROBABILITY = 0.001
ZIPF_OFFSET = 10

_WORD_START = ord(" ")
_BOUNDARY_SYMBOL = 256


class Vocabulary:
    """Subword pieces stored as bytes in a sorted-array trie. A space marks the start of a word.

    `prior` holds the natural log probability of each piece, indexed by id. The first two ids are
    reserved for no piece and end of text. Every byte is a piece, so any word can be segmented.
    """

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.pieces = sorted(weights)
        probs = np.array([weights[piece] for piece in self.pieces], float)
        probs *= (1 - PRIOR_END_PROBABILITY) / probs.sum()
        self.prior = np.concatenate(
            [[-np.inf], np.log([PRIOR_END_PROBABILITY, *probs])]
        )

        prefixes = {
            piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)
        }
        node_ids = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array(
            [_trie_edge_key(node_ids.get(p[:-1], -1), p[-1]) for p in node_ids]
        )
        self._piece_at = np.full(
            len(node_ids), NO_PIECE, np.min_scalar_type(len(self.prior))
        )
        self._piece_at[[node_ids[p] for p in self.pieces]] = np.arange(
            END_PIECE + 1, len(self.prior)
        )

    def pieces_ending(self, symbols: np.ndarray) -> np.ndarray:
        """Return piece ids: `[i, n - 1]` is the `n`-byte piece ending at `i`, or `NO_PIECE`."""
        positions = np.arange(len(symbols))
        nodes = np.full(len(symbols), -1)
        columns = []
        symbols = np.append(symbols, _BOUNDARY_SYMBOL)
        while len(positions) or not columns:
            nodes = find_sorted(self._edges, _trie_edge_key(nodes, symbols[positions]))
            positions = positions[nodes >= 0]
            nodes = nodes[nodes >= 0]
            columns.append(np.full(len(symbols) - 1, NO_PIECE, self._piece_at.dtype))
            columns[-1][positions] = self._piece_at[nodes]
            positions = positions + 1
        return np.stack(columns, axis=1)


def read_vocabulary(path: str) -> Vocabulary:
    """Load the pieces of a SentencePiece model that can occur in an ASCII-lowercased word.

    A unigram model's scores are log probabilities. A BPE model's scores are integers that only
    rank the pieces, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    scores = {}
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if not is_special and piece == piece.lower() and b" " not in piece[1:]:
            scores[piece] = model.get_score(piece_id)
    if not all(score.is_integer() for score in scores.values()):
        return Vocabulary({piece: np.exp(score) for piece, score in scores.items()})
    ranked = sorted(scores, key=scores.get, reverse=True)
    return Vocabulary(
        {piece: 1 / (rank + ZIPF_OFFSET) for rank, piece in enumerate(ranked)}
    )


class Lattice:
    """Vectorized segmentation lattice for a batch of words. The empty word marks end of text.

    Each word has a start node, a node after its leading space, and a node after each byte.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = as_bytes(words)
        prefix_symbols = np.tile([_BOUNDARY_SYMBOL, _WORD_START], len(words))
        symbols = np.insert(
            data.astype(np.int16), np.repeat(offsets[:-1], 2), prefix_symbols
        )
        self._pieces = vocabulary.pieces_ending(symbols)
        self._first_nodes = offsets[:-1] + 2 * np.arange(len(words))
        self._lengths = np.diff(offsets) + 1
        self._is_end = self._lengths == 1

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalized over all of its segmentations."""
        log_probs = self._forward(log_weights)[self._first_nodes + self._lengths]
        return np.where(self._is_end, log_weights[END_PIECE], log_probs)

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        forward = self._forward(log_weights)
        node_counts = np.zeros(len(forward))
        piece_counts = np.zeros(len(log_weights))
        node_counts[self._first_nodes + self._lengths] = np.where(
            self._is_end, 0, word_counts
        )
        piece_counts[END_PIECE] = word_counts[self._is_end].sum()
        for nodes, sources, pieces in self._steps(range(self._lengths.max(), 0, -1)):
            edge_counts = np.exp(
                forward[sources] + log_weights[pieces] - forward[nodes, None]
            )
            edge_counts *= node_counts[nodes, None]
            node_counts[sources] += edge_counts
            np.add.at(piece_counts, pieces.ravel(), edge_counts.ravel())
        return piece_counts

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._pieces))
        for nodes, sources, pieces in self._steps(range(1, self._lengths.max() + 1)):
            forward[nodes] = np.logaddexp.reduce(
                forward[sources] + log_weights[pieces], axis=1
            )
        return forward

    def _steps(
        self, depths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the nodes at each depth, with the source node and piece id of each incoming edge."""
        order = np.argsort(self._lengths, kind="stable")
        first_nodes = self._first_nodes[order]
        lengths = self._lengths[order]
        piece_lengths = np.arange(1, self._pieces.shape[1] + 1)
        for depth in depths:
            nodes = first_nodes[lengths.searchsorted(depth) :] + depth
            yield nodes, nodes[:, None] - piece_lengths[:depth], self._pieces[
                nodes, :depth
            ]


def _trie_edge_key(
    node: np.ndarray | int, symbol: np.ndarray | int
) -> np.ndarray | int:
    return node * (_BOUNDARY_SYMBOL + 1) + symbol
