"""Find partial matches of benchmark items in texts: any word n-gram of an item, or one of its short lines.

By the pigeonhole principle, an n-gram with ``k`` edits keeps one of ``k + 1`` disjoint segments intact.
Segments are looked up at every word of a text and each hit is verified by exact edit distance, so there are
no false negatives or false positives. This needs ``k + 1`` keys per n-gram, far fewer than random walks would.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from farehouse.llm.batches import Ragged
from farehouse.llm.words import Words

_CHECKS_PER_BATCH = 2**15


class ExcerptIndex:
    """Index that matches item n-grams of ``width`` words within ``max_edits``, and shorter lines exactly.

    Items and lines shorter than ``min_words`` are not indexed on their own.
    """

    def __init__(self, items: Words, width: int, max_edits: int, min_words: int):
        self._piece_words = max(min(width // (max_edits + 1), min_words), 1)
        starts = items.window_starts(width)
        starts = starts[items.counts[items.rows[starts]] >= min_words]
        self._runs = [_NgramIndex(items, starts, width, max_edits, self._piece_words)]
        line_bounds = np.union1d(
            np.searchsorted(
                items.starts, np.flatnonzero(items.code_points == ord("\n"))
            ),
            items.bounds,
        )
        for n in range(max(min_words, 1), width):
            self._runs.append(
                _NgramIndex(
                    items,
                    line_bounds[:-1][np.diff(line_bounds) == n],
                    n,
                    0,
                    self._piece_words,
                )
            )
        self._pieces = pd.Index(
            np.concatenate([index.pieces for index in self._runs])
        ).unique()

    def search(self, words: Words) -> list[list[int]]:
        """Return ``[start, end, item_row, min_edits]`` for each merged span, as word offsets with ``end`` exclusive."""
        positions = words.window_starts(self._piece_words)
        segments = words.hash_words(positions, positions + self._piece_words)
        is_known = self._pieces.get_indexer(segments) >= 0
        hits = {
            hit
            for index in self._runs
            for hit in index.search(words, positions[is_known], segments[is_known])
        }
        spans = []
        for item_row, start, end, edits in sorted(hits):
            if spans and (last := spans[-1])[2] == item_row and start < last[1]:
                last[1], last[3] = max(last[1], end), min(last[3], edits)
            else:
                spans.append([start, end, item_row, edits])
        return spans


class _NgramIndex:
    """Inverted index from segment hashes to the n-grams of ``width`` words that begin at ``starts``."""

    def __init__(
        self,
        items: Words,
        starts: np.ndarray,
        width: int,
        max_edits: int,
        segment_words: int,
    ):
        self._hashes = items.hashes
        self._starts = starts
        self._items = items.rows[starts]
        self._width = width
        self._edits = max_edits
        self._offsets = np.arange(max_edits + 1) * segment_words
        positions = (starts[:, None] + self._offsets).ravel()
        segment_codes, self.pieces = pd.Index(
            items.hash_words(positions, positions + segment_words)
        ).factorize()
        self._holders = Ragged.of_lengths(
            np.argsort(segment_codes), np.bincount(segment_codes)
        )

    def search(
        self, words: Words, positions: np.ndarray, segments: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(item_row, start, end, edits)`` for n-gram matches around ``positions``, with ``end`` exclusive."""
        segment_codes = self.pieces.get_indexer(segments)
        hits = np.flatnonzero(segment_codes >= 0)
        batch_ids = (
            np.cumsum(self._holders.lengths[segment_codes[hits]]) // _CHECKS_PER_BATCH
        )
        for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            postings = self._holders.take(segment_codes[batch])
            (ngram_ids, segment_ids), anchors = (
                np.divmod(postings.values, len(self._offsets)),
                positions[batch][postings.rows],
            )
            low = anchors - self._offsets[segment_ids] - self._edits
            rows = words.rows[anchors, None]
            window_positions = low[:, None] + np.arange(self._width + 2 * self._edits)
            in_bounds = (window_positions >= words.bounds[rows]) & (
                window_positions < words.bounds[rows + 1]
            )
            texts = np.where(
                in_bounds, words.hashes.take(window_positions, mode="clip"), 0
            )
            edits, starts, ends = _find_best_matches(
                self._hashes[self._starts[ngram_ids, None] + np.arange(self._width)],
                texts,
            )
            candidates = np.column_stack(
                [self._items[ngram_ids], low + starts, low + ends, edits]
            )
            yield from map(tuple, candidates[edits <= self._edits].tolist())


def _find_best_matches(
    ngrams: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per row, the minimum edit distance from the n-gram to any span of the text, and that span's bounds."""
    # Each DP cell packs ``edits * edit_cost`` with a remainder encoding the span's start; later starts are smaller.
    edit_cost = texts.shape[1] + 1
    positions = np.arange(edit_cost, dtype=np.int32)
    costs = np.tile(positions[::-1], (len(texts), 1))
    for word in ngrams.T:
        prev_costs, costs = costs, costs + edit_cost
        costs[:, 1:] = np.minimum(
            costs[:, 1:], prev_costs[:, :-1] + edit_cost * (texts != word[:, None])
        )
        costs = (
            np.minimum.accumulate(costs - positions * edit_cost, axis=1)
            + positions * edit_cost
        )
    ends = (costs // edit_cost).argmin(axis=1)
    edits, remainder = np.divmod(costs[np.arange(len(costs)), ends], edit_cost)
    return edits, edit_cost - 1 - remainder, ends
