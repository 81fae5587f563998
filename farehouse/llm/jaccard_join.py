"""Near-duplicate detection using an exact grouped prefix join on word shingles (Bouros, Ge and Mamoulis, 2012).

1. Documents with the same prefix and size form a *group*; identical sets are deduplicated into one *member*.
2. Groups are prefix-filtered. Each gets a *home* partition, keyed by the smallest group id it shares
   a prefix shingle with, and is replicated to the lower-keyed homes of all other groups it shares one
   with. This co-locates near-duplicates without materializing candidate pairs.
3. Each partition is split into tiles of bounded size. A task filters a tile's group pairs, expands
   them into member pairs and counts their common shingles.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import Ragged
from farehouse.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, with_components
from farehouse.llm.shingles import build_ordered_shingle_sets
from farehouse.operators.skew import skew_join
from farehouse.sources.scratch import delete_materialized, materialize

# When sizing tiles, a member takes one extra slot per this many shared shingles.
_SHINGLES_PER_SLOT = 1024
_SHINGLES_PER_PRODUCT = 8192


def near_duplicate_texts(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.75,
    block_bytes: int = 2**23,
    tile_members: int = 1024,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns each ``doc_id`` with its ``n_shingles``, the smallest id in its connected component as
    ``component_id``, and its ``n_links`` to other documents. ``block_bytes`` and ``tile_members``
    limit per-task memory and do not affect the result.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``n`` words
    is one shingle; a null or blank text has no shingles or links. Texts are never truncated. Rows are
    deduplicated by id, keeping the maximum text. Rows with a null id and extra columns are ignored.
    Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    shingle_sets = materialize(
        build_ordered_shingle_sets(docs, n, min_jaccard, block_bytes)
    )
    candidates = shingle_sets.dropna(subset="set_id")
    members = candidates.groupBy("set_id", "group_id", "n_shared").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies")
    )

    postings = materialize(_build_posting_lists(candidates, min_jaccard))
    assignments = materialize(
        skew_join(members, _assign_groups_to_hosts(postings), "group_id")
    )
    delete_materialized(postings)
    n_prefix = F.size("prefix").alias("n_prefix")
    member_shingles = candidates.select(
        F.col("doc_id").alias("member"), "n_shingles", n_prefix, "shared"
    )
    tiles = _assign_tiles(assignments, member_shingles, tile_members).groupBy(
        "host", "a", "b"
    )
    components = with_components(
        members,
        tiles.applyInArrow(
            lambda tile: _verify_tile(tile, min_jaccard), LINK_COUNTS_SCHEMA
        ),
    )

    return skew_join(
        shingle_sets, components, ["set_id", "group_id", "n_shared"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`near_duplicate_texts` component, plus rows with a null id."""
    duplicates = near_duplicate_texts(docs, **options).where(
        F.col("doc_id") != F.col("component_id")
    )
    duplicates = duplicates.select(F.col("doc_id").alias("later_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["later_id"], "left_anti")


def _build_posting_lists(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a posting list per prefix shingle, as rows of ``list_id``, ``group_id`` and ``first`` (minimum group id).

    Near-duplicates produce many lists with exactly the same groups, so identical lists are deduplicated.
    """
    groups = candidates.groupBy("group_id", "n_shingles", "n_shared", "prefix").agg(
        (F.min("set_id") != F.max("set_id")).alias("is_varied")
    )
    postings = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    # Positional filter: if this is the first shingle two sets share, only it and later shingles can overlap.
    max_overlap = F.col("n_shared") - F.col("position")
    size = F.col("n_shingles")
    max_partner_size = F.ceil(max_overlap * float(1 + 1 / threshold)) - size
    postings = postings.select(
        "shingle", "group_id", "is_varied", size, max_partner_size.alias("reach")
    )
    list_stats = postings.groupBy("shingle").agg(
        ((F.count("*") > 1) | F.bool_or("is_varied")).alias("joins_sets"),
        F.bit_xor(F.xxhash64("group_id")).alias("list_id"),
        F.min("group_id").alias("first"),
        F.min(size).alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    return (
        skew_join(postings, list_stats.where("joins_sets"), "shingle")
        .where((size <= F.col("most_reach")) & (F.col("reach") >= F.col("least_size")))
        .select("list_id", "group_id", "first")
        .distinct()
    )


def _assign_groups_to_hosts(postings: DataFrame) -> DataFrame:
    """Map each group to every ``host`` partition it must be compared in; ``resident`` flags its home partition.

    Two groups that share a prefix shingle are compared once, in the lower-keyed of their home partitions.
    """
    with_home = postings.join(
        postings.groupBy("group_id").agg(F.min("first").alias("home")), "group_id"
    )
    hosts = with_home.select("list_id", F.col("home").alias("host")).distinct()
    return (
        skew_join(with_home, hosts, "list_id")
        .where(F.col("host") <= F.col("home"))
        .select("group_id", "host", (F.col("host") == F.col("home")).alias("resident"))
        .distinct()
    )


def _assign_tiles(
    assignments: DataFrame, member_shingles: DataFrame, tile_members: int
) -> DataFrame:
    """Hash each host's residents, then its replicas, into buckets and copy them to tiles (bucket pairs ``a <= b``)."""
    is_resident = F.col("resident")
    weight = 1 + F.floor(F.col("n_shared") / _SHINGLES_PER_SLOT)
    bucket_counts = assignments.groupBy("host").agg(
        F.ceil(F.sum(F.when(is_resident, weight).otherwise(0)) / tile_members).alias(
            "own"
        ),
        F.ceil(F.sum(F.when(is_resident, 0).otherwise(weight)) / tile_members).alias(
            "visiting"
        ),
    )
    resident_buckets = F.col("own")
    replica_buckets = F.col("visiting")
    member_hash = F.xxhash64("member")
    partners = F.sequence(
        F.lit(0),
        F.when(is_resident, resident_buckets + replica_buckets).otherwise(
            resident_buckets
        )
        - 1,
    )
    return (
        skew_join(assignments, bucket_counts, "host")
        # Force a sort-merge join: both sides grow with the corpus, so neither should be broadcast.
        .join(member_shingles.hint("merge"), "member")
        .withColumn(
            "part",
            F.when(is_resident, F.pmod(member_hash, resident_buckets)).otherwise(
                resident_buckets + F.pmod(member_hash, replica_buckets)
            ),
        )
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"a": F.least("part", "partner"), "b": F.greatest("part", "partner")}
        )
        .drop("set_id", "resident", "own", "visiting", "partner")
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    bucket, group, size, n_shared, n_prefix = (
        tile[name].to_numpy()
        for name in ("part", "group_id", "n_shingles", "n_shared", "n_prefix")
    )
    shared, (a, b) = Ragged.from_binary(tile["shared"], np.int64), (
        tile[name][0].as_py() for name in "ab"
    )
    left = np.flatnonzero(bucket == a)
    right = np.flatnonzero(bucket == b)

    def meets_threshold(
        overlap: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        union = size[left_idx, None] + size[right_idx] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def factorize_groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_idx, inverse = np.unique(
            group[rows], return_index=True, return_inverse=True
        )
        return rows[first_idx], inverse

    (left_groups, left_inverse), (right_groups, right_inverse) = factorize_groups(
        left
    ), factorize_groups(right)
    prefixes = (
        shared.take(groups, n_prefix[groups]) for groups in (left_groups, right_groups)
    )
    max_overlap = np.minimum(n_shared[left_groups, None], n_shared[right_groups])
    group_pairs = (_intersection_sizes(*prefixes) > 0) & meets_threshold(
        max_overlap, left_groups, right_groups
    )

    pairs = group_pairs[np.ix_(left_inverse, right_inverse)]
    if a == b:
        pairs = np.triu(pairs, 1)
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    left, right = left[rows], right[columns]
    overlap = _intersection_sizes(shared.take(left), shared.take(right))
    left_idx, right_idx = np.nonzero(
        pairs[np.ix_(rows, columns)] & meets_threshold(overlap, left, right)
    )
    counter = LinkCounter(tile)
    counter.add(left[left_idx], right[right_idx])
    return counter.table()


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    common = pd.Index(pd.unique(left.values)).intersection(pd.unique(right.values))
    columns = [common.get_indexer(sets.values) for sets in (left, right)]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        end = min(start + _SHINGLES_PER_PRODUCT, len(common))
        indicators = [
            np.zeros((len(sets), end - start), np.float32) for sets in (left, right)
        ]
        for sets, column, indicator in zip((left, right), columns, indicators):
            in_chunk = (column >= start) & (column < end)
            indicator[sets.rows[in_chunk], column[in_chunk] - start] = 1
        counts += (indicators[0] @ indicators[1].T).astype(np.int64)
    return counts
