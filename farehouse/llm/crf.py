"""Batched forward-backward algorithm for linear-chain CRFs (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np

from farehouse.llm.batches import Ragged, concat_ranges


class ChainPosterior:
    """Posterior distribution over the labels of a batch of sequences.

    ``scores`` has one row per sequence, with an emission score for each position and label.
    ``transitions[i, j]`` is the score of label ``j`` following label ``i``.
    """

    def __init__(self, scores: Ragged, transitions: np.ndarray):
        # Pack positions in time-major order, longest sequence first, so each time step is a contiguous slice.
        self._widths = len(scores) - np.cumsum(np.bincount(scores.lengths))[:-1]
        sequence_ids = np.argsort(-scores.lengths, kind="stable")[
            concat_ranges(0, self._widths)
        ]
        self._places = scores.bounds[sequence_ids] + np.repeat(
            np.arange(len(self._widths)), self._widths
        )
        emissions = scores.values[self._places]
        self._emit = np.exp(emissions - np.maximum.reduce(list(emissions.T))[:, None])
        self._move = np.exp(transitions - transitions.max()).astype(self._emit.dtype)
        self._ones = np.ones_like(self._move)

        starts = (np.cumsum(self._widths) - self._widths).tolist()
        steps = [
            (slice(prev_start, prev_start + width), slice(start, start + width))
            for prev_start, start, width in zip(
                starts, starts[1:], self._widths[1:].tolist()
            )
        ]
        self._forward, self._backward = self._emit.copy(), np.ones_like(self._emit)
        for prev, curr in steps:
            self._forward[curr] = self._normalised(
                self._forward[prev].dot(self._move) * self._emit[curr]
            )
        for prev, curr in reversed(steps):
            self._backward[prev] = self._normalised(
                (self._backward[curr] * self._emit[curr]).dot(self._move.T)
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, in input order."""
        probs = np.empty_like(self._emit)
        probs[self._places] = self._normalised(self._forward * self._backward)
        return probs

    def transition_counts(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[
            concat_ranges(
                (np.cumsum(self._widths) - self._widths)[:-1], self._widths[1:]
            )
        ]
        backward = (self._backward * self._emit)[self._widths[0] :]
        return self._move * (
            forward.T
            @ (
                backward
                / ((forward @ self._move) * backward).sum(axis=1, keepdims=True)
            )
        )

    def _normalised(self, rows: np.ndarray) -> np.ndarray:
        # With few labels, multiplying by a matrix of ones is much faster than a row-wise sum.
        return rows / rows.dot(self._ones)
