"""Marginalize over all segmentations of words into subword pieces (Kudo, 2018)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tailrace.llm.batches import to_byte_buffer

_WORD_START = "▁"
# Zipf-Mandelbrot rank offset, which flattens the head of the distribution.
_ZIPF_SHIFT = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as UTF-8 bytes and their probabilities. A space marks the start of a word."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are negated ranks, which are
        converted to probabilities using Zipf's law. Every single byte is added as a fallback
        piece, so any word can be segmented.
        """
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i).replace(_WORD_START, " ").encode(): model.get_score(i)
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
            and _WORD_START not in model.id_to_piece(i)[1:]
        }
        values = np.array(list(scores.values()))
        if np.array_equal(values, values.round()):
            values = -np.log(
                _ZIPF_SHIFT + np.argsort(np.argsort(-values, kind="stable"))
            )
        log_weights = {bytes([byte]): values.min() for byte in range(256)} | dict(
            zip(scores, values)
        )
        probabilities = np.exp(list(log_weights.values()))
        return cls(list(log_weights), probabilities / probabilities.sum())

    def trie(self) -> "Trie":
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        piece_at = np.full(len(prefixes), -1)
        piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        transitions = [
            node_ids[prefix[:-1]] << 8 | prefix[-1] if prefix else -1
            for prefix in prefixes
        ]
        return Trie(pd.Index(transitions), piece_at)


@dataclass(frozen=True)
class Trie:
    """A byte trie rooted at node 0. ``steps[n]`` packs node n's parent id and incoming byte."""

    steps: pd.Index
    piece_at: np.ndarray


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per occurrence of a piece.

    Each arc connects two byte positions. Arcs are grouped by their start offset within the word,
    so each step of the forward and backward passes is vectorized across all words.
    """

    def __init__(self, words: pa.Array, trie: Trie):
        # Words never contain a newline, so it serves as the end-of-word sentinel.
        delimited = pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        data, offsets = to_byte_buffer(delimited)
        self.size = len(data)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        start = np.flatnonzero(data != ord("\n"))
        end, node, arcs = start, np.zeros_like(start), []
        while len(start):
            node = trie.steps.get_indexer(node << 8 | data[end])
            active = np.flatnonzero(node >= 0)
            start, end, node = start[active], end[active] + 1, node[active]
            piece = trie.piece_at[node]
            terminal = np.flatnonzero(piece >= 0)
            arcs.append((start[terminal], end[terminal], piece[terminal]))
        start, end, piece = map(np.concatenate, zip(*arcs))
        word = np.repeat(np.arange(len(words)), np.diff(offsets))[start]
        depth = start - self.firsts[word]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self.start, self.end, self.piece, self.word = (
            a[order] for a in (start, end, piece, word)
        )
        self._levels = np.append(0, np.cumsum(np.bincount(depth)))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return self._forward(log_probabilities[self.piece])[self.lasts]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, using the forward-backward algorithm."""
        arc_weights = log_probabilities[self.piece]
        alpha = self._forward(arc_weights)
        beta = self._backward(arc_weights)
        log_posteriors = (
            alpha[self.start]
            + arc_weights
            + beta[self.end]
            - alpha[self.lasts][self.word]
        )
        arc_counts = np.exp(log_posteriors) * word_counts[self.word]
        return np.bincount(self.piece, arc_counts, len(log_probabilities))

    def _forward(self, arc_weights: np.ndarray) -> np.ndarray:
        alpha = np.full(self.size, -np.inf)
        alpha[self.firsts] = 0
        for lo, hi in pairwise(self._levels):
            np.logaddexp.at(
                alpha, self.end[lo:hi], alpha[self.start[lo:hi]] + arc_weights[lo:hi]
            )
        return alpha

    def _backward(self, arc_weights: np.ndarray) -> np.ndarray:
        beta = np.full(self.size, -np.inf)
        beta[self.lasts] = 0
        for hi, lo in pairwise(self._levels[::-1]):
            np.logaddexp.at(
                beta, self.start[lo:hi], beta[self.end[lo:hi]] + arc_weights[lo:hi]
            )
        return beta
