"""Toxicity scores from a bag of subwords (Joulin et al., "Bag of tricks for efficient text classification", 2017).

A word's vector is the sum of the embeddings of the word and its character n-grams, a text's vector is
the mean over its words, and a linear softmax layer maps that to class probabilities. The embeddings
and softmax layer are trained jointly. An out-of-vocabulary misspelling still shares most n-grams,
and so most of its vector, with the correctly spelled word.

A few insults barely shift the mean of a long text, so noisy weights on non-toxic subwords would
dominate the score. Only subwords significantly more frequent in one class get an embedding; the rest are zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import Ragged, slice_by_bytes, make_text_udf
from farehouse.llm.training import balanced_sample
from farehouse.llm.words import Words, feature_buckets, letters

_N_BUCKETS = 2**21
_NGRAM_SIZES = (3, 4, 5)
_COUNTING_BYTES = 2**17
# Critical value of the G-test at a p-value of about 0.0005.
_MIN_FEATURE_SCORE = 12.0
_STEPS = 200
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    subwords: np.ndarray
    """The hash bucket of each row of ``embeddings``."""
    embeddings: np.ndarray
    softmax: np.ndarray
    """Output layer weights: one column for the non-toxic class and one for the toxic class."""
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words, subwords = _tokenize(texts)
        rows = _bucket_to_row_index(self.subwords)[subwords.values]
        in_vocab = rows >= 0
        word_vectors = Ragged.of_rows(
            self.embeddings[rows[in_vocab]], subwords.rows[in_vocab], len(subwords)
        ).sums()
        # Apply the output weights before averaging, which reduces each word to two logits.
        word_logits = (word_vectors @ self.softmax).astype(float)
        logits = (
            Ragged(word_logits[words.values], words.bounds).sums()
            / np.maximum(words.lengths, 1)[:, None]
        )
        return _softmax(logits + self.bias)[:, 1]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 4000,
    max_chars: int = 12_000_000,
    max_subwords: int = 2048,
    dimensions: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    The sample is roughly class-balanced and bounded by ``max_docs`` and ``max_chars``; its rows are
    reweighted to the true class proportions. Rows with a null, an empty text or any other label are
    ignored. With no training data, the model gives every text the same low score.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    sample = balanced_sample(docs, valid_labels, max_docs, max_chars, seed)
    return _train(sample, max_subwords, dimensions, np.random.default_rng(seed))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, replacing any column of that name.

    Each row is scored independently on its full ``text``, without truncation. A text that is null or
    has no words is scored from the bias alone. Empty input gives empty output.
    """
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: [model.score(texts)], "score double"
    )
    return docs.withColumn("toxicity", score_udf("text")["score"])


def _tokenize(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the texts as lists of word ids, and the hashed subwords for each word id."""
    words = Words(texts, letters(with_digits=True))
    vocab_positions, word_ids = words.vocabulary()
    word_hashes = Ragged(
        words.hashes[vocab_positions], np.arange(len(vocab_positions) + 1)
    )
    ngrams = words.character_ngrams(vocab_positions, _NGRAM_SIZES, margin=1)
    return Ragged(word_ids, words.bounds), feature_buckets(
        [word_hashes, *ngrams], _N_BUCKETS
    )


def _bucket_to_row_index(subwords: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in ``subwords``, or -1 if absent."""
    rows = np.full(_N_BUCKETS, -1, np.int32)
    rows[subwords] = np.arange(len(subwords))
    return rows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _subword_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, subword buckets and subword counts normalised by word count, one chunk at a time."""
    for chunk in slice_by_bytes(texts, _COUNTING_BYTES):
        words, subwords = _tokenize(texts[chunk])
        occurrences = subwords.take(words.values)
        pairs, counts = np.unique(
            words.rows[occurrences.rows] * _N_BUCKETS + occurrences.values,
            return_counts=True,
        )
        rows, buckets = np.divmod(pairs, _N_BUCKETS)
        yield rows + chunk.start, buckets, counts / words.lengths[rows]


def _select_subwords(
    texts: pa.Array, labels: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most informative subwords by G-test, and the log ratio of their per-class document frequencies."""
    doc_counts = np.zeros((_N_BUCKETS, 2), np.int32)
    for rows, buckets, _ in _subword_frequencies(texts):
        np.add.at(doc_counts.reshape(-1), 2 * buckets + labels[rows], np.int32(1))
    candidates = np.flatnonzero(doc_counts[:, 0] + doc_counts[:, 1] > 1)
    class_sizes = np.bincount(labels, minlength=2)
    g_scores = np.zeros(len(candidates))
    for observed in (doc_counts[candidates], class_sizes - doc_counts[candidates]):
        expected = (
            observed.sum(axis=1, keepdims=True) * class_sizes / max(len(labels), 1)
        )
        g_scores += 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
            axis=1
        )
    top_indices = np.argsort(-g_scores, kind="stable")[:limit]
    selected = candidates[top_indices[g_scores[top_indices] >= _MIN_FEATURE_SCORE]]
    rates = (doc_counts[selected] + 1e-9) / (class_sizes + 1e-9) + 1 / max(
        len(labels), 1
    )
    return selected, np.log(rates[:, 1] / rates[:, 0])


def _train(
    sample: pa.Table, max_subwords: int, dimensions: int, rng: np.random.Generator
) -> ToxicityModel:
    """Jointly fit the embeddings, output weights and bias by minimising cross-entropy with Adam."""
    labels = sample["label"].to_numpy()
    subwords, log_ratios = _select_subwords(sample["text"], labels, max_subwords)
    features = np.zeros((len(sample), len(subwords)), np.float32)
    columns = _bucket_to_row_index(subwords)
    for rows, buckets, frequencies in _subword_frequencies(sample["text"]):
        in_vocab = columns[buckets] >= 0
        features[rows[in_vocab], columns[buckets[in_vocab]]] = frequencies[in_vocab]
    # Scale the embeddings so that class-specific subwords can get large weights, as in Wang and Manning (2012).
    scales = (log_ratios**2).astype(np.float32)[:, None]
    weights = sample["n_labelled"].to_numpy() / np.bincount(labels)[labels]
    weights = (weights / weights.sum()).astype(np.float32)[:, None]
    targets = np.eye(2, dtype=np.float32)[labels]

    vectors = np.zeros((len(subwords), dimensions), np.float32)
    softmax = rng.normal(size=(dimensions, 2)).astype(np.float32) / dimensions
    bias = np.array([1, -1], np.float32)
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (vectors, softmax, bias)
    ]
    for step in range(1, _STEPS + 1):
        hidden = features @ (scales * vectors)
        errors = (_softmax(hidden @ softmax + bias) - targets) * weights
        gradients = [
            scales * (errors.T @ features).T @ softmax.T + _WEIGHT_DECAY * vectors,
            hidden.T @ errors + _WEIGHT_DECAY * softmax,
            errors.sum(axis=0),
        ]
        for (param, exp_avg, exp_avg_sq), gradient in zip(adam_state, gradients):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                _LEARNING_RATE
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return ToxicityModel(subwords, scales * vectors, softmax, bias)
