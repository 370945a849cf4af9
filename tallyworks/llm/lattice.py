"""Compute word probabilities under a unigram subword model, summed over all segmentations.

A word's lattice has a node at every byte boundary and an edge for every matching piece. The
forward algorithm sums the probabilities of all paths through the lattice in log space.

All paths pass through any boundary that no piece spans, so the lattice is split there into
independent segments that are processed together. Text without spaces is one very long word, but
the number of steps depends only on its longest segment.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from tallyworks.llm.arrays import (
    to_byte_buffer,
    offsets_to_segment_ids,
    find_run_offsets,
)
from tallyworks.llm.words import END_TOKEN

WORD_START = "▁"
# This byte never occurs in UTF-8, so it is safe to use as the end-of-text sentinel.
END_PIECE = b"\xff"


class Vocabulary:
    """A trie of subword pieces with their prior log probabilities.

    ``scores`` are unnormalized log probabilities; word-initial pieces are prefixed with ``▁``.
    Missing single bytes are added as fallback pieces with the lowest score, so every word has a path.
    """

    def __init__(self, scores: Mapping[str, float]):
        piece_scores = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(scores.values())
        )
        piece_scores |= {
            piece.replace(WORD_START, " ").encode(): score
            for piece, score in scores.items()
        }
        self.pieces = list(piece_scores)
        prior = np.array(list(piece_scores.values()), float)
        self.prior = prior - np.logaddexp.reduce(prior)

        # Complete pieces get the lowest node ids, followed by prefix-only nodes. The root is -1.
        prefixes = (
            piece[:length] for piece in self.pieces for length in range(1, len(piece))
        )
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(dict.fromkeys([*self.pieces, *prefixes]))
        }
        self._branches = pd.Index(
            [256 * node_ids.get(prefix[:-1], -1) + prefix[-1] for prefix in node_ids]
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so the ranks are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if not (scores % 1).any():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls(dict(zip(model.id_to_piece(ids), scores)))

    def find(self, data: np.ndarray, max_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of each piece in ``data``, up to ``max_lengths[start]`` bytes."""
        matches, length = [], 1
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        while len(starts):
            terminal = np.flatnonzero(nodes < len(self.pieces))
            matches.append(
                (starts[terminal], np.full(len(terminal), length), nodes[terminal])
            )
            extendable = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[extendable]
            nodes = self._branches.get_indexer(
                256 * nodes[extendable] + data[starts + length]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
        return tuple(np.concatenate(arrays) for arrays in zip(*matches))


class Lattice:
    """Segmentation lattices for a batch of tokens. Each token is a word or ``END_TOKEN``."""

    def __init__(self, vocabulary: Vocabulary, tokens: pa.Array):
        space_prefixed = pc.binary_join_element_wise(
            b"", tokens.cast(pa.binary()), b" "
        )
        data, token_offsets = to_byte_buffer(
            pc.if_else(pc.equal(tokens, END_TOKEN), END_PIECE, space_prefixed)
        )
        byte_to_token = offsets_to_segment_ids(token_offsets)
        starts, lengths, piece_ids = vocabulary.find(
            data, token_offsets[1:][byte_to_token] - np.arange(len(data))
        )

        segment_offsets = _find_unspanned_boundaries(
            starts, starts + lengths, len(data)
        )
        byte_to_segment = offsets_to_segment_ids(segment_offsets)
        segment_ids = np.arange(len(segment_offsets) - 1)
        self._token_of = byte_to_token[segment_offsets[:-1]]

        # Batch edges by start offset within their segment; each batch depends only on earlier ones.
        steps = starts - segment_offsets[byte_to_segment[starts]]
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")
        self._steps = [
            slice(*step) for step in pairwise(find_run_offsets(steps[order]))
        ]
        self._pieces = piece_ids[order]
        self._stretches = byte_to_segment[starts[order]]
        self._sources = starts[order] + self._stretches
        self._targets = self._sources + lengths[order]
        self._first = segment_offsets[:-1] + segment_ids
        self._last = segment_offsets[1:] + segment_ids

    def log_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the piece log probabilities."""
        return np.bincount(
            self._token_of, self._forward(weights[self._pieces])[self._last]
        )

    def expected_uses(
        self, weights: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count in a corpus with the given ``token_counts``."""
        edge_weights = weights[self._pieces]
        log_alpha = self._forward(edge_weights)
        log_beta = self._backward(edge_weights)
        log_joint = log_alpha[self._sources] + edge_weights + log_beta[self._targets]
        posteriors = np.exp(log_joint - log_alpha[self._last][self._stretches])
        expected_counts = posteriors * token_counts[self._token_of][self._stretches]
        return np.bincount(self._pieces, expected_counts, len(weights))

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        return self._sum_paths(
            edge_weights, self._first, self._sources, self._targets, self._steps
        )

    def _backward(self, edge_weights: np.ndarray) -> np.ndarray:
        return self._sum_paths(
            edge_weights, self._last, self._targets, self._sources, self._steps[::-1]
        )

    def _sum_paths(
        self,
        edge_weights: np.ndarray,
        start_nodes: np.ndarray,
        from_nodes: np.ndarray,
        to_nodes: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        log_probs[start_nodes] = 0.0
        for step in steps:
            np.logaddexp.at(
                log_probs,
                to_nodes[step],
                log_probs[from_nodes[step]] + edge_weights[step],
            )
        return log_probs


def _find_unspanned_boundaries(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the byte boundaries from 0 to ``size`` that no edge spans."""
    coverage_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.flatnonzero(np.cumsum(coverage_deltas) == 0)
