"""Forward-backward algorithm over all segmentations of a batch of words into vocabulary pieces."""

import sys
from itertools import chain, pairwise, starmap

import numpy as np
from ahocorasick import Automaton

# An out-of-vocabulary character falls back to its block of 128 code points, which still distinguishes scripts.
BLOCK_BITS = 7
N_BLOCKS = (sys.maxunicode >> BLOCK_BITS) + 1


class Lattice:
    """Segmentation lattice with one state per character boundary in ``words`` and one edge per matching piece.

    Each word is prefixed with a space. ``matcher`` yields piece ids, and ``lengths`` holds the piece lengths. A piece
    may contain a space only as its first character. Fallback block ids follow the piece ids.

    Every path passes through each boundary that no piece crosses (a cut point), so a word's likelihood is the product
    over the spans between cut points. All spans are processed together, so a long run of letters is as fast as many
    short words.
    """

    def __init__(self, matcher: Automaton, lengths: np.ndarray, words: list[str]):
        text = "".join(f" {word}" for word in words)
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(matcher.iter(text)), np.int32)
            .reshape(-1, 2)
            .T
        )
        is_piece = np.zeros(len(text), bool)
        is_piece[ends[lengths[piece_ids] == 1]] = True
        oov_positions = np.flatnonzero(~is_piece)
        blocks = (
            np.frombuffer(text.encode("utf-32-le"), "<i4")[oov_positions] >> BLOCK_BITS
        )
        edge_lengths = np.append(lengths[piece_ids], np.ones_like(oov_positions))
        ends, self._piece = np.append(ends, oov_positions), np.append(
            piece_ids, len(lengths) + blocks
        )

        n_opened, n_closed = (
            np.bincount(pos, minlength=len(text) + 1)
            for pos in (ends + 2 - edge_lengths, ends + 1)
        )
        cut_points = np.flatnonzero(np.cumsum(n_opened - n_closed) == 0)
        span_sizes = np.diff(cut_points)
        word_sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self._first_stretches = np.searchsorted(
            cut_points, np.cumsum(word_sizes) - word_sizes
        )
        self._word = np.repeat(np.arange(len(words)), word_sizes)[ends]
        self._stretch = np.repeat(np.arange(len(span_sizes)), span_sizes)[ends]
        self._finals = np.cumsum(span_sizes + 1) - 1
        self._initials = self._finals - span_sizes
        self._to = ends + 1 + self._stretch
        self._from = self._to - edge_lengths

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return (words, models) log-likelihoods over all segmentations, given (pieces, models) ``log_probs``."""
        return np.add.reduceat(
            self._forward(log_probs)[self._finals], self._first_stretches
        )

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under one model, given the word frequencies in ``weights``."""
        forward = self._forward(log_probs)
        backward = self._sweep(
            self._to, self._from, self._finals[self._stretch] - self._from, log_probs
        )
        edge_log_probs = (
            forward[self._from] + log_probs[self._piece] + backward[self._to]
        )
        posteriors = np.exp(edge_log_probs - forward[self._finals][self._stretch])
        return np.bincount(
            self._piece, posteriors * weights[self._word], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._from, self._to, self._to - self._initials[self._stretch], log_probs
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute each state's log-sum-exp over its incoming paths, one depth at a time, vectorized across spans."""
        log_sums = np.zeros((self._finals[-1] + 1, *log_probs.shape[1:]))
        order = np.argsort(depths * len(log_sums) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        pieces = self._piece[order]
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1))
        state_bounds = np.flatnonzero(
            np.diff(depths[order[edge_offsets]], prepend=-1, append=-1)
        )
        target_states = targets[edge_offsets]
        edge_bounds = np.append(edge_offsets, len(order))[state_bounds]
        edge_offsets -= np.repeat(edge_bounds[:-1], np.diff(state_bounds))
        for states, edges in zip(
            *(
                starmap(slice, pairwise(bounds.tolist()))
                for bounds in (state_bounds, edge_bounds)
            )
        ):
            path_log_probs = log_sums.take(sources[edges], 0) + log_probs.take(
                pieces[edges], 0
            )
            log_sums[target_states[states]] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets[states]
            )
        return log_sums
