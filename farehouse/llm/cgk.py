"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step
emits the current word, and a random bit derived from the step and the word decides whether to advance.
After an edit, the walks over two sequences diverge until they resynchronize, so a small edit distance
maps to a small Hamming distance. Each LSH key hashes the words a walk emits at a few sampled steps.
"""

from collections import defaultdict

import numpy as np

from farehouse.llm.words import mix64

_KEYS_PER_WALK, _STEPS_PER_KEY = 8, 3
# A walk averages two steps per word. Stop earlier, as later steps often read padding, where all walks match.
_STEPS_PER_WORD = 1.6
_TRIALS = 400
_MAX_WALKS = 4096


class WalkHasher:
    """Computes LSH keys by sampling steps from random walks over windows of ``width`` words."""

    def __init__(self, width: int, n_walks: int, rng: np.random.Generator):
        self.width = width
        self.n_keys = n_walks * _KEYS_PER_WALK
        n_steps = max(round(width * _STEPS_PER_WORD), _STEPS_PER_KEY)
        self._coins = rng.integers(2**62, size=(n_steps, n_walks, 1)) * 2 + 1
        # Sample one step from each segment of the walk, since adjacent steps often emit the same word.
        segment_bounds = np.arange(_STEPS_PER_KEY + 1) * n_steps // _STEPS_PER_KEY
        sampled_steps = rng.integers(
            segment_bounds[:-1], segment_bounds[1:], (self.n_keys, _STEPS_PER_KEY)
        )
        self._keys_at = [
            np.flatnonzero((sampled_steps == step).any(axis=1))
            for step in range(n_steps)
        ]
        self._salts = rng.integers(2**63, size=(self.n_keys, 1))

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys for each row of word hashes, with shape ``(n_keys, len(windows))``."""
        padded = np.pad(windows, [(0, 0), (0, len(self._coins) - self.width)])
        positions = np.tile(
            np.arange(len(windows)) * padded.shape[1], (self._coins.shape[1], 1)
        )
        keys = np.tile(self._salts, len(windows))
        for multipliers, key_indices in zip(self._coins, self._keys_at):
            word_hashes = padded.take(positions)
            keys[key_indices] = mix64(
                keys[key_indices] + word_hashes[key_indices // _KEYS_PER_WALK]
            )
            positions += word_hashes * multipliers < 0
        return keys


def calibrated_hasher(
    passages: list[np.ndarray],
    edit_counts: list[int],
    width: int,
    target_recall: float,
    rng: np.random.Generator,
) -> WalkHasher:
    """Double the walk count until randomly edited passages share a key with their originals at ``target_recall``."""
    sample_indices = rng.integers(len(passages), size=_TRIALS)
    originals = np.array([passages[i][:width] for i in sample_indices])
    edited = np.array(
        [
            _apply_random_edits(passages[i].tolist(), edit_counts[i], rng)[:width]
            for i in sample_indices
        ]
    )
    n_walks = 4
    while n_walks <= _MAX_WALKS:
        hasher = WalkHasher(width, n_walks, rng)
        if (hasher.keys(originals) == hasher.keys(edited)).any(
            axis=0
        ).mean() >= target_recall:
            return hasher
        n_walks *= 2
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {target_recall}; allow fewer edits"
    )


def find_best_match_end(passage: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``passage`` to any span of ``text``, and the first such span's end offset.

    Uses Myers' bit-vector algorithm (1999), which stores each DP column as bitmasks of its +1 and -1 deltas.
    """
    masks = defaultdict(int)
    for position, word in enumerate(passage):
        masks[word] |= 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(passage)
    best = (len(passage), 0)
    for end, word in enumerate(text, 1):
        match_mask = masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


def _apply_random_edits(
    words: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random deletions, insertions and substitutions in place; return the result padded with random words."""
    for edit_type in rng.integers(3, size=n_edits):
        position = rng.integers(len(words))
        words[position : position + (edit_type != 1)] = (
            [rng.integers(2**63)] if edit_type else []
        )
    return [*words, *rng.integers(2**63, size=n_edits)]
