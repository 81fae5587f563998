"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

A source with ``s`` blocks has the quotient ``target / (2s + 1)`` for its next block, and blocks are
allocated in descending quotient order. Shards are contiguous ranges of that sequence, so each has
integer quotas and the target proportions, as does any prefix of the shards.

Each source's documents are shuffled with a seed, concatenated and read cyclically. Its blocks are
consecutive ranges of that stream, so no word is repeated until all have been used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.words import WORD_PATTERN
from farehouse.operators.skew import with_row_number, with_sliced_running_sums
from farehouse.sources.scratch import materialize

# Candidate blocks are generated in chunks of this size to spread a large source across tasks.
_CLAIMS_PER_ROW = 4096


class MixPlan(NamedTuple):
    """The tables that describe a mix. Sizes and offsets are in words."""

    documents: DataFrame
    """``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and ``taken`` (words sampled)."""
    quotas: DataFrame
    """``n_blocks`` allocated to each ``source`` in each ``shard``."""
    pieces: DataFrame
    """Per ``epoch``: ``n_words`` of ``doc_id`` from ``first_word``, at ``offset`` in a ``block`` of a ``shard``."""


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` (word count, 0 for null or blank text)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(
    sizes: DataFrame, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources in code point order and nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")], "rank"
    )
    weight = F.lit([float(weight) for weight in pattern])[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 2**16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total words in :func:`document_sizes`, given a ``weight`` per ``source``.

    Each source's target is capped at ``max_epochs`` times its size; the excess is redistributed to the
    others by weight. Only whole blocks are allocated, so a target below half a block may get none.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and a source's
    weights are summed if it is listed twice. Each row is a separate document, including duplicates and rows
    with a null id; empty documents are never sampled. Quotient ties go to the first source. Extra columns
    are ignored, empty input produces empty output, and the result is deterministic for a given seed.
    """
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct("source").alias("key")
    sizes = sizes.select("doc_id", key, "size")
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weight_sums = (
        weights.filter(F.col("weight") > 0)
        .groupBy(key)
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    sources = materialize(totals.join(weight_sums, "key", "left").fillna({"weight": 0}))
    sources, total_words = _with_targets(
        sources.withColumn("limit", F.col("source_size") * max_epochs), share
    )

    blocks = materialize(
        _apportion_blocks(sources, round(total_words / block_words), block_words)
    )
    blocks = blocks.withColumn("shard", _int_div(F.col("block"), shard_blocks))
    quotas = blocks.groupBy("shard", "key").agg(F.count("*").alias("n_blocks"))
    allocations = quotas.groupBy("key").agg(
        (F.sum("n_blocks") * block_words).alias("granted")
    )
    used_words = F.least(F.coalesce("granted", F.lit(0)), "limit")
    sources = materialize(
        sources.join(allocations, "key", "left").withColumn("used", used_words)
    )

    shuffle_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size"]
    doc_offsets = with_sliced_running_sums(
        sizes, ["key"], shuffle_order, {"end": F.col("size"), "place": F.lit(1)}
    )
    doc_offsets = materialize(
        doc_offsets.withColumn("start", F.col("end") - F.col("size"))
    ).join(sources, "key")
    pieces = _pieces(doc_offsets, max_epochs, block_words).join(blocks, ["key", "seat"])
    sampled_counts = pieces.groupBy("key", "place").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, ["key", "place"], "left").fillna(
        {"taken": 0}
    )
    return MixPlan(
        documents.select(
            "doc_id", "key.source", "size", "source_size", "target", "taken"
        ),
        quotas.select("shard", "key.source", "n_blocks"),
        pieces.select(
            "shard",
            "block",
            "offset",
            "key.source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return each document once per ``epoch`` it is sampled in, with the ``shard`` it starts in.

    The document that exhausts a source's quota is truncated after its last sampled word. Existing
    ``epoch`` and ``shard`` columns are replaced. The join key is ``doc_id``, so rows with a null id are dropped.
    """
    samples = mix.pieces.groupBy("doc_id", "epoch").agg(
        F.min("shard").alias("shard"), F.sum("n_words").alias("n_words")
    )
    joined = docs.select("doc_id", F.struct("*").alias("doc")).join(samples, "doc_id")
    text = F.col("doc.text")
    n_words = F.col("n_words").cast("int")
    spaced_words = F.regexp_extract_all(text, F.lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    is_complete = n_words >= F.regexp_count(text, F.lit(WORD_PATTERN))
    sampled_text = F.when(is_complete, text).otherwise(
        F.array_join(F.slice(spaced_words, 1, n_words), "")
    )
    doc = (
        F.col("doc")
        .withField("text", sampled_text)
        .withField("epoch", F.col("epoch"))
        .withField("shard", F.col("shard"))
    )
    return joined.select(doc.alias("doc")).select("doc.*")


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_targets(sources: DataFrame, share: float) -> tuple[DataFrame, float]:
    """Add ``target`` by water-filling: raise words per unit weight until capped sources' excess is redistributed."""
    weight = F.col("weight")
    limit = F.col("limit")
    scale = 0.0
    while True:
        capped = limit <= weight * scale
        sums = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, limit)),
            F.sum(F.when(~capped, weight)),
        ).first()
        size, capped_words, uncapped_weight = (value or 0 for value in sums)
        if not uncapped_weight or (
            share * size - capped_words
        ) / uncapped_weight <= scale * (1 + 1e-12):
            return (
                sources.withColumn("target", F.least(limit, weight * scale)),
                capped_words + scale * uncapped_weight,
            )
        scale = (share * size - capped_words) / uncapped_weight


def _apportion_blocks(sources: DataFrame, n_blocks: int, block_words: int) -> DataFrame:
    """Allocate each ``block`` of the mix to a source; ``seat`` is the block's index within that source."""
    # Rounding error is at most half a block per source, which gives a lower bound on the cutoff quotient.
    headroom = 1 + (sources.count() + 1) / max(n_blocks, 1)
    n_candidates = F.least(
        F.ceil(F.col("target") / block_words * headroom) + 1,
        F.ceil(F.col("limit") / block_words),
    )
    first, last = F.col("first"), F.col("last")
    candidates = (
        sources.filter(F.col("target") > 0)
        .select("key", "target", (n_candidates - 1).alias("last"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), last, F.lit(_CLAIMS_PER_ROW)))
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "key", "first"
        )
        .select(
            "key",
            "target",
            F.explode(
                F.sequence(first, F.least(first + _CLAIMS_PER_ROW - 1, last))
            ).alias("seat"),
        )
    )
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    ranked = with_row_number(
        candidates, [], [quotient.desc(), F.asc_nulls_last("key.source")], "rank"
    )
    return ranked.filter(F.col("rank") <= n_blocks).select(
        (F.col("rank") - 1).alias("block"), "key", "seat"
    )


def _pieces(doc_offsets: DataFrame, max_epochs: int, block_words: int) -> DataFrame:
    """Split each sampled document, per epoch, at its source's block boundaries."""
    begin = F.col("begin")
    stop = F.col("stop")
    block_start = F.col("seat") * block_words
    low = F.greatest(begin, block_start)
    high = F.least(stop, block_start + block_words)
    return (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("begin", F.col("epoch") * F.col("source_size") + F.col("start"))
        .withColumn("stop", F.least(begin + F.col("size"), "used"))
        .filter(begin < stop)
        .withColumn(
            "seat",
            F.explode(
                F.sequence(
                    _int_div(begin, block_words), _int_div(stop - 1, block_words)
                )
            ),
        )
        .withColumns(
            {
                "offset": low - block_start,
                "first_word": low - begin,
                "n_words": high - low,
            }
        )
    )
