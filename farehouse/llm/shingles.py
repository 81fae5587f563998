"""Per-document word shingle sets, ordered by ascending corpus frequency.

Every shingle of every document is counted. Documents are hash-partitioned into blocks of bounded size.
Each block pre-aggregates its shingle counts and shuffles them, packed, to buckets that sum them and
return the totals above one. This limits skew: a bucket gets one count per block even for a hot shingle.

Shingles are compared by 64-bit hashes. They are counted under a shorter key, where a collision can only
overestimate a count: the order stays consistent across documents, and a count of one is still exact.
"""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import Ragged, slice_by_bytes
from farehouse.llm.words import Words, non_space_ascii_lower, mix64
from farehouse.sources.scratch import distribute_package

_COUNTS_SCHEMA = "block bigint, bucket bigint, slots binary, counts binary"
_SETS_SCHEMA = """
    doc_id bigint, n_shingles bigint, n_shared bigint, set_id bigint, group_id bigint,
    prefix array<bigint>, shared binary
"""


def build_ordered_shingle_sets(
    docs: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, of which ``n_shared`` may occur in other documents.

    The result supports prefix filtering: two sets can reach the threshold only if their prefixes (their
    rarest ``1 - threshold`` fraction) overlap. Shingles that occur once sort first and cannot match, so
    ``prefix`` omits them. If ``prefix`` is non-empty, ``shared`` packs all the shared shingles, ``set_id``
    is equal for equal sets and ``group_id`` for equal prefixes and sizes. Otherwise both ids are null.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).groupBy("block")

    counts = blocks.applyInArrow(
        lambda block: _count_block(block, n, n_blocks), _COUNTS_SCHEMA
    )
    cogrouped = blocks.cogroup(
        counts.groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
        .groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, totals: _order_block(block, totals, n, n_blocks, threshold),
        _SETS_SCHEMA,
    )


def _shingle_sets(block: pa.Table, n: int) -> tuple[np.ndarray, Ragged]:
    """Return a block's distinct document ids and the distinct shingles of each document."""
    if len(pd.unique(block["doc_id"].to_numpy())) < len(block):
        block = (
            block.group_by("doc_id")
            .aggregate([("text", "max")])
            .rename_columns({"text_max": "text"})
        )
    hashes, lengths = [], []
    for chunk in slice_by_bytes(block["text"]):
        shingles = Words(block["text"][chunk], non_space_ascii_lower()).shingles(n)
        is_first = ~pd.Index(shingles.values + shingles.rows).duplicated()
        hashes.append(shingles.values[is_first])
        lengths.append(np.bincount(shingles.rows[is_first], minlength=len(shingles)))
    return block["doc_id"].to_numpy(), Ragged.of_lengths(
        np.concatenate(hashes), np.concatenate(lengths)
    )


def _counting_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket in the upper 32 bits and the slot within the bucket in the lower 32."""
    return ((shingles >> 32) % n_buckets) << 32 | shingles & 0xFFFFFFFF


def _count_block(block: pa.Table, n: int, n_buckets: int) -> pa.Table:
    keys, counts = np.unique(
        _counting_keys(_shingle_sets(block, n)[1].values, n_buckets), return_counts=True
    )
    buckets, lengths = np.unique(keys >> 32, return_counts=True)
    return _pack_counts(
        np.full(len(buckets), block["block"][0].as_py()), buckets, keys, counts, lengths
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    slots, counts = (
        Ragged.from_binary(bucket[name], np.uint32) for name in ("slots", "counts")
    )
    slot_codes = pd.factorize(slots.values)[0]
    totals = np.bincount(slot_codes, counts.values).clip(max=2**32 - 1)[slot_codes]
    is_shared = totals > 1
    lengths = np.bincount(slots.rows[is_shared], minlength=len(slots))
    global_counts = _pack_counts(
        bucket["block"],
        bucket["bucket"],
        slots.values[is_shared],
        totals[is_shared],
        lengths,
    )
    return global_counts.filter(lengths > 0)


def _pack_counts(
    blocks, buckets, slots: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    packed_columns = [
        Ragged.of_lengths(values.astype(np.uint32), lengths).to_binary()
        for values in (slots, counts)
    ]
    return pa.table(
        [blocks, buckets, *packed_columns], ["block", "bucket", "slots", "counts"]
    )


def _order_block(
    block: pa.Table,
    global_counts: pa.Table,
    n: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    ids, sets = _shingle_sets(block, n)
    slots, totals = (
        Ragged.from_binary(global_counts[name], np.uint32)
        for name in ("slots", "counts")
    )
    shared_keys = pd.Index(
        global_counts["bucket"].to_numpy()[slots.rows] << 32 | slots.values
    )
    count_indices = shared_keys.get_indexer(_counting_keys(sets.values, n_buckets))

    sizes = sets.lengths
    n_shared = np.bincount(sets.rows[count_indices >= 0], minlength=len(sets))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = (n_shared - min_overlap + 1).clip(0, n_shared)
    selected = np.flatnonzero((count_indices >= 0) & (n_prefix > 0)[sets.rows])
    selected = selected[
        np.lexsort(
            (
                sets.values[selected],
                totals.values[count_indices[selected]],
                sets.rows[selected],
            )
        )
    ]
    shared = Ragged.of_rows(sets.values[selected], sets.rows[selected], len(sets))
    prefixes = shared.take(np.arange(len(sets)), n_prefix)
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "n_shared": n_shared,
            "set_id": pa.array(sets.sums(), mask=n_prefix == 0),
            "group_id": pa.array(prefixes.sums() + mix64(sizes), mask=n_prefix == 0),
            "prefix": prefixes.to_lists(),
            "shared": shared.to_binary(),
        }
    )
