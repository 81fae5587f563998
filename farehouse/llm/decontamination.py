"""Detect benchmark contamination in documents, allowing word substitutions, insertions and deletions.

Items are bucketed by length. A sliding window of each bucket's length is embedded by random walks
and looked up by multiple sampled hash keys (:mod:`farehouse.llm.cgk`). Every candidate item is then
verified by exact edit distance, so there are no false positives.

An edit changes at most two word bigrams. A window with more bigrams missing from the bucket than its
edit budget allows cannot match, and is pruned before embedding. The corpus is never shuffled.

Partial matches, down to a few words, are detected in the same pass (:mod:`farehouse.llm.excerpts`).
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import Ragged, make_text_udf
from farehouse.llm.cgk import calibrated_hasher, find_best_match_end
from farehouse.llm.excerpts import ExcerptIndex
from farehouse.llm.words import Words, letters_or_single_signs, mix64
from farehouse.operators.skew import with_running_aggregates
from farehouse.sources.objects import TaskFolder
from farehouse.sources.scratch import materialize, new_scratch_path, distribute_package

_LEAKS_SCHEMA = "array<struct<start: bigint, end: bigint, item_id: bigint, edits: int, whole: boolean>>"
_LENGTH_BUCKET_RATIO = 1.25
_FILTER_SLOTS_PER_PAIR = 64
_KEYS_PER_BATCH = 2**18


@dataclass(frozen=True)
class LeakRules:
    """Matching thresholds and target recall for leak detection."""

    max_edit_share: float = 0.2
    """Maximum word-level edit distance, as a fraction of the item's word count."""
    recall: float = 0.99
    """Probability of detecting an item at the maximum edit distance. Exact matches are always detected."""
    min_words: int = 5
    """Minimum item length. Shorter items are skipped because they could occur in any text."""
    passage_words: int = 100
    """Maximum passage length. Longer items are split into equal passages that are matched independently."""
    block_bytes: int = 2**21
    """Bytes of benchmark text per block. Each block is indexed and searched separately."""
    seed: int = 0
    excerpt_words: int = 10
    """Length of the word n-grams used for partial matches, with the same edit ratio and guaranteed recall."""

    def edits_in(self, n_words: int) -> int:
        return int(n_words * self.max_edit_share + 1e-9)


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add or replace ``leaks``: the spans of ``text`` that match benchmark rows (``item_id``, ``text``).

    Each leak has code point offsets ``start`` and ``end``, the ``item_id`` and word-level ``edits``.
    Case, punctuation and whitespace are ignored. Each row is searched independently and without
    truncation; null or empty text has no leaks. Items with identical text are each reported, but duplicate
    benchmark rows only once. An empty benchmark yields no leaks, and empty input yields empty output.

    ``excerpts`` is added in the same way and lists partial matches not covered by the item's leaks: n-grams
    of ``excerpt_words``, and verbatim lines of at least ``min_words``. Overlapping matches of the same item
    are merged, keeping the minimum ``edits``.
    """

    def filter_hits(whole: bool) -> Column:
        return F.transform(
            F.filter("leaks", lambda hit: hit["whole"] == whole),
            lambda hit: hit.dropFields("whole"),
        )

    doc = (
        F.col("doc")
        .withField("leaks", filter_hits(True))
        .withField("excerpts", filter_hits(False))
    )
    return _find_leaks(docs, benchmark, rules).select(doc.alias("doc")).select("doc.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a leak or an excerpt, leaving the rest unchanged."""
    return (
        _find_leaks(docs, benchmark, rules).where(F.size("leaks") == 0).select("doc.*")
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each row as a ``doc`` struct with its full and partial ``leaks``, in one pass per benchmark block."""
    spark = docs.sparkSession
    folder = TaskFolder.at(spark, new_scratch_path(spark, "indexes"))
    blocks = _store_indexes(benchmark, rules, folder)
    df = docs.select(F.struct("*").alias("doc"))
    if not blocks:
        return df.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))

    def search_block(block: int) -> Column:
        stored = _StoredIndex(folder.uri, block, folder)
        search_udf = make_text_udf(
            spark,
            lambda texts: [_load_index(stored).search(texts)],
            f"leaks {_LEAKS_SCHEMA}",
        )
        return search_udf("doc.text")["leaks"]

    # Materialize and join back the few hits of all but the last block, so a task loads only one index at a time.
    leaks = search_block(blocks.pop())
    digest = F.sha2("doc.text", 256)
    for block in blocks:
        hits = docs.select(F.struct("text").alias("doc")).select(
            digest.alias("digest"), search_block(block).alias("hits")
        )
        hits = materialize(hits.where(F.size("hits") > 0).distinct()).toDF(
            "digest", f"hits_{block}"
        )
        df = (df if "digest" in df.columns else df.withColumn("digest", digest)).join(
            hits, "digest", "left"
        )
        leaks = F.concat(leaks, F.coalesce(f"hits_{block}", F.array()))
    return df.select("doc", F.sort_array(leaks).alias("leaks"))


def _store_indexes(
    benchmark: DataFrame, rules: LeakRules, folder: TaskFolder
) -> list[int]:
    """Index each benchmark block on the executors, write it to a file in ``folder``, and return the block ids."""
    spark = benchmark.sparkSession
    distribute_package(spark)
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = with_running_aggregates(
        items, [], ["item_id", "text"], sums={"end": F.octet_length("text")}
    )
    items = items.withColumn("block", F.floor(F.col("end") / rules.block_bytes))

    def write_index(block_items: pa.Table) -> pa.Table:
        index = _ItemIndex(block_items.sort_by("end"), rules)
        with folder.create(str(block_items["block"][0].as_py())) as stream:
            pickle.dump(index, stream)
        return block_items.select(["block"])[:1]

    # Blocks are small but slow to index, so set an explicit partition count to stop AQE from coalescing them.
    partitioned = items.repartition(spark.sparkContext.defaultParallelism, "block")
    return sorted(
        block
        for (block,) in partitioned.groupBy("block")
        .applyInArrow(write_index, "block bigint")
        .collect()
    )


@dataclass(frozen=True)
class _StoredIndex:
    """Location of a block's index. It is a stable cache key across tasks, so each worker reads the file once."""

    uri: str
    block: int
    folder: TaskFolder = field(compare=False)


@lru_cache(maxsize=1)
def _load_index(stored: _StoredIndex) -> "_ItemIndex":
    with stored.folder.open(str(stored.block)) as stream:
        return pickle.loads(stream.read())


class _ItemIndex:
    """Index of one benchmark block: its passages, bucketed by length, and its excerpts."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        words = Words(items["text"], letters_or_single_signs())
        by_width = {}
        self._item_ids = items["item_id"].to_pylist()
        self._excerpts = ExcerptIndex(
            words,
            rules.excerpt_words,
            rules.edits_in(rules.excerpt_words),
            rules.min_words,
        )
        for item_id, item in zip(
            self._item_ids, np.split(words.hashes, words.bounds[1:-1])
        ):
            if len(item) >= rules.min_words:
                for passage in np.array_split(
                    item, math.ceil(len(item) / rules.passage_words)
                ):
                    width = math.ceil(
                        _LENGTH_BUCKET_RATIO
                        ** math.floor(math.log(len(passage), _LENGTH_BUCKET_RATIO))
                    )
                    by_width.setdefault(width, []).append((item_id, passage))
        self._classes = [
            _LengthBucket(width, passages, rules)
            for width, passages in by_width.items()
        ]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = Words(texts, letters_or_single_signs())
        bigrams = _bigram_hashes(words.hashes)
        leaks = [set() for _ in words.texts]
        hits = [
            (*hit, True)
            for bucket in self._classes
            for hit in bucket.search(words, bigrams)
        ]
        covered = {
            (item_id, pos)
            for start, end, item_id, *_ in hits
            for pos in range(start, end)
        }
        for start, end, item_row, edits in self._excerpts.search(words):
            if any(
                (self._item_ids[item_row], pos) not in covered
                for pos in range(start, end)
            ):
                hits.append((start, end, self._item_ids[item_row], edits, False))
        for start, end, *details in hits:
            row_offset = words.origins[row := words.rows[start]]
            leaks[row].add(
                (
                    words.starts[start] - row_offset,
                    words.ends[end - 1] - row_offset,
                    *details,
                )
            )
        return [list(row_leaks) for row_leaks in leaks]


class _LengthBucket:
    """Locality-sensitive hash index of passages with ``width`` words or slightly more."""

    def __init__(
        self, width: int, passages: list[tuple[int, np.ndarray]], rules: LeakRules
    ):
        self._item_ids, self._passages = zip(*passages)
        self._edits = [rules.edits_in(len(passage)) for passage in self._passages]
        rng = np.random.default_rng([rules.seed, width])
        self._hasher = calibrated_hasher(
            self._passages, self._edits, width, rules.recall, rng
        )

        keys = self._hasher.keys(
            np.array([passage[:width] for passage in self._passages])
        )
        key_codes, self._keys = pd.Index(keys.ravel()).factorize()
        postings = (np.argsort(key_codes) % len(passages)).astype(np.int32)
        self._holders = Ragged.of_lengths(postings, np.bincount(key_codes))

        bigrams = np.concatenate(
            [_bigram_hashes(passage) for passage in self._passages]
        )
        self._known_pairs = np.zeros(
            2 ** (len(bigrams) * _FILTER_SLOTS_PER_PAIR).bit_length(), bool
        )
        self._known_pairs[bigrams & (len(self._known_pairs) - 1)] = True

    def search(
        self, words: Words, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, item_id, edits)`` for each verified match, as word offsets with ``end`` exclusive."""
        for passage_id, starts in self._collisions(
            words, self._open_windows(words, bigrams)
        ):
            passage = self._passages[passage_id].tolist()
            budget = self._edits[passage_id]
            row = words.rows[starts[0]]
            low = max(starts[0] - len(passage), words.bounds[row])
            regions = [(low, min(starts[-1] + 2 * len(passage), words.bounds[row + 1]))]
            while regions:
                low, high = regions.pop()
                edits, end = find_best_match_end(
                    passage, text := words.hashes[low:high].tolist()
                )
                if edits <= budget:
                    start = (
                        end - find_best_match_end(passage[::-1], text[:end][::-1])[1]
                    )
                    yield low + start, low + end, self._item_ids[passage_id], edits
                    regions += [(low, low + start), (low + end, high)]

    def _open_windows(self, words: Words, bigrams: np.ndarray) -> np.ndarray:
        """Return the start offsets of the candidate windows that pass the bigram filter."""
        width = self._hasher.width
        min_hits = width - 1 - 2 * max(self._edits)
        is_known = self._known_pairs[bigrams & (len(self._known_pairs) - 1)]
        cum_hits = np.cumsum(np.pad(is_known, (1, width)), dtype=np.int32)
        starts = np.flatnonzero(
            cum_hits[width - 1 :][: len(words.hashes)] - cum_hits[: len(words.hashes)]
            >= min_hits
        )
        last_positions = (
            np.minimum(starts + width, words.bounds[words.rows[starts] + 1]) - 1
        )
        return starts[cum_hits[last_positions] - cum_hits[starts] >= min_hits]

    def _collisions(
        self, words: Words, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(passage_id, starts)`` for each group of nearby windows in a text that share a key with a passage."""
        width = self._hasher.width
        batch_size = max(_KEYS_PER_BATCH // self._hasher.n_keys, 1)
        n_words = len(words.hashes)
        ends = np.minimum(starts + width, words.bounds[words.rows[starts] + 1])
        window_codes = pd.factorize(words.hash_words(starts, ends))[0]
        groups = Ragged.of_lengths(np.argsort(window_codes), np.bincount(window_codes))
        candidates = [np.empty(0, np.int64)]
        for batch_start in range(0, len(groups), batch_size):
            representatives = groups.values[
                groups.bounds[:-1][batch_start : batch_start + batch_size]
            ]
            positions = starts[representatives, None] + np.arange(width)
            windows = np.where(
                positions < ends[representatives, None],
                words.hashes.take(positions, mode="clip"),
                0,
            )
            key_codes = self._keys.get_indexer(self._hasher.keys(windows).ravel())
            hits = np.flatnonzero(key_codes >= 0)
            postings = self._holders.take(key_codes[hits])
            group_ids = batch_start + hits[postings.rows] % len(windows)
            passage_ids, group_ids = np.divmod(
                pd.unique(postings.values.astype(np.int64) * len(groups) + group_ids),
                len(groups),
            )
            occurrences = groups.take(group_ids)
            candidates.append(
                passage_ids[occurrences.rows] * n_words + starts[occurrences.values]
            )
        passage_ids, offsets = np.divmod(
            np.sort(np.concatenate(candidates)), max(n_words, 1)
        )
        is_boundary = (
            (np.diff(passage_ids) != 0)
            | (np.diff(words.rows[offsets]) != 0)
            | (np.diff(offsets) > 4 * width)
        )
        splits = np.flatnonzero(is_boundary) + 1
        return (
            (ids[0], run)
            for ids, run in zip(
                np.split(passage_ids, splits), np.split(offsets, splits)
            )
            if len(run)
        )


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return mix64(hashes[:-1]) + hashes[1:]
