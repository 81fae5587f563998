"""Size-limited sampling of labelled texts for classifier training."""

from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import slice_by_bytes
from farehouse.llm.words import Words, non_space_lower
from farehouse.operators.skew import skew_join
from farehouse.sources.scratch import delete_materialized, materialize


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int, seed: int
) -> pa.Table:
    """Collect a roughly class-balanced sample of at most ``max_docs`` full texts and ``max_chars`` total characters.

    ``labels`` has ``doc_id`` and ``label``. Rows without an id, a label or a text are dropped, as are
    most exact and near duplicates, which would cause overfitting. The result has ``text``, ``label``
    and ``n_labelled``, the label's count before sampling. It is deterministic for a given seed and
    input, regardless of row order or partitioning.
    """
    labels = labels.select("doc_id", "label").dropna()
    labels_with_counts = skew_join(
        labels, labels.groupBy("label").agg(F.count("*").alias("n_labelled")), "label"
    )
    sampling_key = (F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5) * F.col(
        "n_labelled"
    )
    sampled_labels = (
        labels_with_counts.withColumn("lot", sampling_key)
        .orderBy("lot", "doc_id", "label")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text", F.length("text").alias("chars")).where(
        F.col("chars").between(1, max_chars)
    )
    # The limit above bounds the broadcast size.
    sample = materialize(texts.join(F.broadcast(sampled_labels), "doc_id"))

    sizes = sorted(sample.groupBy("lot").agg(F.sum("chars")).collect())
    running_totals = accumulate(chars for _, chars in sizes)
    cutoff_key = max(
        (key for (key, _), total in zip(sizes, running_totals) if total <= max_chars),
        default=-1.0,
    )
    sample_table = sample.where(F.col("lot") <= cutoff_key).toArrow()
    delete_materialized(sample)
    sort_keys = [(name, "ascending") for name in ("lot", "label", "text")]
    return _deduplicate_sample(
        sample_table.sort_by(sort_keys).select(["text", "label", "n_labelled"])
    )


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Keep one text per label and MinHash value, which near duplicates are likely to share."""
    min_hashes = []
    for chunk in slice_by_bytes(sample["text"]):
        shingles = Words(sample["text"][chunk], non_space_lower()).shingles(5)
        min_hashes += [
            shingles[row].min(initial=2**63 - 1) for row in range(len(shingles))
        ]
    return sample.filter(
        ~pd.MultiIndex.from_arrays(
            [sample["label"].to_numpy(), min_hashes]
        ).duplicated()
    )
