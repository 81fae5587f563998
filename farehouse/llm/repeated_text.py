"""Line, paragraph and passage deduplication by hashing.

Each unit (a line or paragraph) is normalised and hashed. Digests are grouped across the corpus and
assigned to the earliest document that contains them. A document keeps the first occurrence of each
digest assigned to it, and all other units are removed. The min aggregation is combined map-side, so
a line that appears in every document shuffles only one row per task.

A passage pasted into the middle of a line changes that line's digest, so line hashing alone misses
it. A second pass applies the same logic to sliding windows of ``passage_words`` words. To limit the
shuffle, each window has an *anchor*, the minimum hash of its half-length subwindows. A window whose
anchor is unique to one document cannot occur in another (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import slice_by_bytes, make_text_udf
from farehouse.llm.words import Words, non_space_lower
from farehouse.operators.responses import evaluate_once
from farehouse.sources.scratch import materialize, distribute_package

_LINE_BREAKS_BEFORE = {"line": 1, "paragraph": 2}
_RESULT_SCHEMA = "text string, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatRules:
    """Settings for duplicate detection. Matching ignores case and the amount of whitespace."""

    unit: str = "line"
    """Either "line" or "paragraph", which ends at a blank line."""
    min_words: int = 1
    """Minimum words for a unit to be deduplicated. Raise it to keep short units, such as closing braces in code."""
    passage_words: int = 50
    """Duplicate sequences of this many words are removed regardless of unit boundaries."""


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove content from ``text`` that appears in an earlier document or earlier in the same document.

    Documents are ordered by ``doc_id``. Duplicate units are removed first, then duplicates among the
    passages that have at least one word remaining.

    All rows and columns are preserved. ``text`` is replaced, and ``removed``, which overwrites any column
    of that name, lists the removed spans as code point offsets ``[start, end)`` in the original.
    Null and blank texts and rows without an id are unchanged. Rows that share an id are not
    deduplicated against each other. Texts are never truncated, and empty input gives empty output.
    """
    deduped = _deduplicate_docs(docs, rules)
    return deduped.select(
        F.col("doc").withField("removed", F.col("removed")).alias("doc")
    ).select("doc.*")


def drop_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Like :func:`remove_repeats`, but omit ``removed`` and drop documents that consist only of duplicates."""
    return (
        _deduplicate_docs(docs, rules)
        .where((F.size("removed") == 0) | (F.col("doc.text") != ""))
        .select("doc.*")
    )


def _deduplicate_docs(docs: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return each row as a ``doc`` struct with deduplicated text, along with the ``removed`` spans."""
    spark = docs.sparkSession
    distribute_package(spark)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("doc"))
    texts = rows.dropna(subset="doc_id").select("doc_id", "doc.text")
    lines = _first_occurrence_digests(texts, partial(_emit_line_units, rules), "lines")
    passages = _first_occurrence_digests(
        texts.join(lines, "doc_id", "left"),
        partial(_emit_passage_units, rules),
        "passages",
    )

    strip_udf = make_text_udf(spark, partial(_strip_repeats, rules), _RESULT_SCHEMA)
    joined = rows.join(lines, "doc_id", "left").join(passages, "doc_id", "left")
    joined = evaluate_once(
        joined, "cut", strip_udf("doc.text", "doc_id", "lines", "passages")
    )
    return joined.select(
        F.col("doc").withField("text", F.coalesce("cut.text", "doc.text")).alias("doc"),
        "cut.removed",
    )


def _first_occurrence_digests(
    texts: DataFrame, emit_units: Callable[..., Iterator], output_col: str
) -> DataFrame:
    """Collect the digests that first occur in each document. Anchors are included only if unique to it."""

    def emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            for units, is_anchor in emit_units(*chunk.columns[1:]):
                units = units.only(units.are_first())
                ids = chunk["doc_id"].take(units.rows)
                flags = np.full(len(units.rows), is_anchor)
                yield pa.record_batch(
                    {"doc_id": ids, "digest": units.digests, "is_anchor": flags}
                )

    return materialize(
        texts.mapInArrow(
            emit_digests, "doc_id bigint, digest bigint, is_anchor boolean"
        )
        .groupBy("digest", "is_anchor")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
        .where(~F.col("is_anchor") | (F.col("doc_id") == F.col("last_id")))
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias(output_col))
    )


@dataclass(frozen=True)
class _Units:
    """Word spans ``[starts, ends)``, each with the row index of its text and its digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray

    @classmethod
    def between(cls, words: Words, starts: np.ndarray, ends: np.ndarray) -> "_Units":
        return cls(words.rows[starts], starts, ends, words.hash_words(starts, ends))

    def only(self, selection: np.ndarray) -> "_Units":
        return _Units(
            self.rows[selection],
            self.starts[selection],
            self.ends[selection],
            self.digests[selection],
        )

    def are_first(self) -> np.ndarray:
        """Return a mask of the first occurrence of each digest within each text."""
        return ~pd.Index(self.digests + self.rows).duplicated()

    def are_in(self, digest_lists: pa.Array) -> np.ndarray:
        """Return a mask of the units whose digest is in the list for their text."""
        keys = (
            pc.list_flatten(digest_lists).to_numpy()
            + pc.list_parent_indices(digest_lists).to_numpy()
        )
        return pd.Index(self.digests + self.rows).isin(keys)

    def repeats(self, digest_lists: pa.Array, n_words: int) -> np.ndarray:
        """Return a mask of the words in units already seen in the same text or an earlier one."""
        duplicates = self.only(~(self.are_in(digest_lists) & self.are_first()))
        deltas = np.bincount(duplicates.starts, minlength=n_words + 1) - np.bincount(
            duplicates.ends, minlength=n_words + 1
        )
        return np.cumsum(deltas[:-1]) > 0


def _line_units(words: Words, rules: RepeatRules) -> _Units:
    next_word = np.searchsorted(
        words.starts, np.flatnonzero(words.code_points == ord("\n"))
    )
    line_starts, n_breaks = np.unique(next_word, return_counts=True)
    boundaries = np.union1d(
        line_starts[n_breaks >= _LINE_BREAKS_BEFORE[rules.unit]], words.bounds
    )
    has_min_words = np.diff(boundaries) >= rules.min_words
    return _Units.between(
        words, boundaries[:-1][has_min_words], boundaries[1:][has_min_words]
    )


def _passage_anchors(words: Words, rules: RepeatRules) -> tuple[_Units, np.ndarray]:
    """Return the anchors of all passages in order, run-length encoded as anchors and run lengths."""
    half_width = (rules.passage_words + 1) // 2
    offsets = np.arange(max(len(words.hashes) - half_width + 1, 0))
    min_hashes = words.hash_words(offsets, offsets + half_width)
    width = 1
    target_width = rules.passage_words - half_width + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    starts = words.window_starts(rules.passage_words)
    # Invert the bits so that an anchor does not collide with the digest of a line with the same words.
    anchors = _Units(
        words.rows[starts], starts, starts + rules.passage_words, ~min_hashes[starts]
    )
    keys = anchors.digests + anchors.rows
    run_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1))
    return anchors.only(run_starts), np.diff(run_starts, append=len(keys))


def _candidate_passages(
    words: Words, rules: RepeatRules, lines: pa.Array
) -> tuple[_Units, np.ndarray]:
    """Return candidate duplicate passages not fully removed by the line pass, and that pass's removed-word mask."""
    is_removed = _line_units(words, rules).repeats(lines, len(words.hashes))
    anchors, run_lengths = _passage_anchors(words, rules)
    starts = words.window_starts(rules.passage_words)
    passages = _Units.between(words, starts, starts + rules.passage_words)
    n_remaining = np.concatenate([[0], np.cumsum(~is_removed)])
    is_duplicate_in_text = pd.Index(passages.digests + passages.rows).duplicated(
        keep=False
    )
    is_candidate = np.repeat(~anchors.are_in(lines), run_lengths) | is_duplicate_in_text
    return (
        passages.only(
            is_candidate & (n_remaining[passages.ends] > n_remaining[passages.starts])
        ),
        is_removed,
    )


def _emit_line_units(
    rules: RepeatRules, texts: pa.Array
) -> Iterator[tuple[_Units, bool]]:
    words = Words(texts, non_space_lower())
    yield _line_units(words, rules), False
    yield _passage_anchors(words, rules)[0], True


def _emit_passage_units(
    rules: RepeatRules, texts: pa.Array, lines: pa.Array
) -> Iterator[tuple[_Units, bool]]:
    yield _candidate_passages(Words(texts, non_space_lower()), rules, lines)[0], False


def _strip_repeats(
    rules: RepeatRules,
    texts: pa.Array,
    ids: pa.Array,
    lines: pa.Array,
    passages: pa.Array,
) -> list[list]:
    """Return each deduplicated text (null if unchanged) and its removed spans."""
    words = Words(texts, non_space_lower())
    candidates, is_removed = _candidate_passages(words, rules, lines)
    is_removed |= candidates.repeats(passages, len(is_removed))
    is_removed &= ids.is_valid().to_numpy(zero_copy_only=False)[words.rows]
    deduped_texts = [None] * len(texts)
    removed_spans = [[] for _ in texts]
    for row in pd.unique(words.rows[is_removed]):
        word_slice, text = slice(*words.bounds[row : row + 2]), words.texts[row]
        starts, ends = (
            offsets[word_slice] - words.origins[row]
            for offsets in (words.starts, words.ends)
        )
        removed_spans[row] = list(
            _removed_spans(text, starts, ends, is_removed[word_slice])
        )
        boundaries = [
            0,
            *(offset for span in removed_spans[row] for offset in span),
            len(text),
        ]
        deduped_texts[row] = "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return [deduped_texts, removed_spans]


def _removed_spans(
    text: str, starts: np.ndarray, ends: np.ndarray, is_removed: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield spans of removed words and adjacent whitespace. Interior spans leave the side with more newlines."""
    for start_word, end_word in np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2):
        left = ends[start_word - 1] if start_word else 0
        right = starts[end_word] if end_word < len(is_removed) else len(text)
        if start_word == 0 or end_word == len(is_removed):
            yield left, right
        elif text.count("\n", left, starts[start_word]) < text.count(
            "\n", ends[end_word - 1], right
        ):
            yield left, ends[end_word - 1]
        else:
            yield starts[start_word], right
