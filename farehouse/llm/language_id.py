"""Language identification with a linear-chain conditional random field (CRF) over words.

Word features are affixes, character n-grams and membership in each language's lexicon. Learned
transition weights model language switches, and forward-backward gives each word a distribution
over languages, so mixed-language text is labelled span by span.

Training needs only document-level labels: document spans are concatenated into mixed-language sequences.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import Ragged, concat_ranges, make_text_udf
from farehouse.llm.crf import ChainPosterior
from farehouse.llm.training import balanced_sample
from farehouse.llm.words import Words, feature_buckets, letters, mix64

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"
_N_BUCKETS = 2**18
_AFFIX_SIZES = (1, 2, 3, 4)
_NGRAM_SIZES = (1, 2, 3)
_LEXICON_WORDS = 300
_STRETCHES_PER_CHAIN = 4
_CHAINS_PER_STEP = 64
_MEAN_STRETCH_WORDS = 24
_LEARNING_RATE, _TRANSITION_RATE = 0.05, 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicons: list[np.ndarray]
    """Hashes of each language's most frequent words."""
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Words, indices: np.ndarray) -> Ragged:
        """Return the hashed feature indices (rows of ``weights``) for each selected word."""
        starts = words.starts[indices]
        ends = words.ends[indices]
        hashes = pd.Index(words.hashes[indices])
        feature_groups = words.character_ngrams(indices, _NGRAM_SIZES)
        for n in _AFFIX_SIZES:
            has_affix = ends - starts >= n
            # Include the adjacent separator to distinguish an affix from the same n-gram inside a word.
            for offsets in (starts[has_affix] - 1, ends[has_affix] - n):
                feature_groups.append(
                    Ragged.of_lengths(
                        words.hash_characters(offsets, offsets + n + 1), has_affix
                    )
                )
        for feature_hash, lexicon in zip(
            mix64(np.arange(len(self.lexicons))), self.lexicons
        ):
            in_lexicon = hashes.isin(lexicon)
            feature_groups.append(
                Ragged.of_lengths(np.full(in_lexicon.sum(), feature_hash), in_lexicon)
            )
        return feature_buckets(feature_groups, len(self.weights))

    def word_scores(self, features: Ragged) -> np.ndarray:
        columns = [
            Ragged(weights.take(features.values), features.bounds).sums()
            for weights in self.weights.T
        ]
        return np.column_stack(columns)

    def label(self, texts: pa.Array) -> list:
        """Predict each text's dominant language, that language's expected word share, and the language spans."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        words = Words(texts, letters())
        vocab_indices, inverse = words.vocabulary()
        scores = self.word_scores(self.features(words, vocab_indices))[inverse]
        marginals = ChainPosterior(
            Ragged(scores, words.bounds), self.transitions
        ).marginals()
        shares = (
            Ragged(marginals.astype(float), words.bounds).sums()
            / np.maximum(words.counts, 1)[:, None]
        )
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in words.texts], bool
        )
        names = pa.array([*self.languages, UNDETERMINED])

        predicted = marginals.argmax(axis=1)
        first_words = np.flatnonzero(
            np.diff(words.rows * len(names) + predicted, prepend=-1)
        )
        last_words = np.append(first_words, len(predicted))[1:] - 1
        rows = words.rows[first_words]
        offsets = [
            words.starts[first_words] - words.origins[rows],
            words.ends[last_words] - words.origins[rows],
        ]
        spans = pa.StructArray.from_arrays(
            [*offsets, names.take(predicted[first_words])], ["start", "end", "lang"]
        )
        return [
            names.take(
                np.where(has_letter, shares.argmax(axis=1), len(self.languages))
            ),
            shares.max(axis=1).round(4).clip(max=1) * has_letter,
            Ragged.of_rows(spans, rows, len(texts)).to_lists(),
        ]


def fit_language_model(
    docs: DataFrame,
    max_docs: int = 2000,
    max_chars: int = 2_000_000,
    steps: int = 80,
    seed: int = 0,
) -> LanguageModel:
    """Train on a sample of (``doc_id``, ``text``, ``lang``) rows, limited by ``max_docs`` and ``max_chars``.

    Rows with a null in any of these columns, or with no letters, are ignored. If none remain, the model
    always predicts ``und``. The defaults suit a few languages; increase both limits and ``steps`` for more.
    """
    sample = balanced_sample(
        docs,
        docs.select("doc_id", F.col("lang").alias("label")),
        max_docs,
        max_chars,
        seed,
    )
    sample = sample.sort_by("label")
    words = Words(sample["text"], letters())
    labels, languages = pd.factorize(sample["label"].to_numpy()[words.rows])
    doc_words = pd.DataFrame(
        {"label": labels, "row": words.rows, "word": words.hashes}
    ).drop_duplicates()
    doc_freqs = [
        group["word"].value_counts() for _, group in doc_words.groupby("label")
    ]
    model = LanguageModel(
        [str(language) for language in languages],
        [freq[freq > 1].index[:_LEXICON_WORDS].to_numpy() for freq in doc_freqs],
        np.zeros((_N_BUCKETS, len(languages)), np.float32, order="F"),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(languages) > 1:
        _train(model, words, labels, steps, np.random.default_rng(seed))
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``language`` column, a struct of ``lang``, ``score`` and ``spans``.

    ``score`` is the expected fraction of words in ``text`` that are in ``lang``; ties go to the first
    language. ``spans`` holds the code point offsets of each single-language span. A text that is null
    or has no letters gets ``und`` with score 0. Rows are labelled independently and texts are never
    truncated. Empty input produces empty output.
    """
    return docs.withColumn("language", _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose dominant language scores at least ``min_score``. Undetermined texts are dropped."""
    language = _predict_language(docs, model)
    return docs.where(
        (language["lang"] != UNDETERMINED) & (language["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    # Safe to broadcast: the model's size depends only on the number of buckets and languages.
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession, lambda texts: model_bc.value.label(texts), _RESULT_SCHEMA
    )("text")


def _train(
    model: LanguageModel,
    words: Words,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximize likelihood with AdaGrad, sampling new sequences at each step. ``words`` must be sorted by label."""
    n = len(model.languages)
    bounds = np.searchsorted(labels, np.arange(n + 1))
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones_like(model.transitions)
    for _ in range(steps):
        span_labels = rng.integers(n, size=_CHAINS_PER_STEP * _STRETCHES_PER_CHAIN)
        starts = rng.integers(bounds[span_labels], bounds[span_labels + 1])
        lengths = np.minimum(
            rng.geometric(1 / _MEAN_STRETCH_WORDS, len(span_labels)),
            bounds[span_labels + 1] - starts,
        )
        chains = Ragged.of_lengths(
            concat_ranges(starts, lengths),
            lengths.reshape(_CHAINS_PER_STEP, -1).sum(axis=1),
        )
        features, targets = model.features(words, chains.values), labels[chains.values]
        posterior = ChainPosterior(
            Ragged(model.word_scores(features), chains.bounds), model.transitions
        )

        errors = np.eye(n)[targets] - posterior.marginals()
        codes, active_buckets = pd.factorize(features.values)
        gradient = np.column_stack(
            [np.bincount(codes, error[features.rows]) for error in errors.T]
        )
        weight_grad_sq[active_buckets] += gradient**2
        model.weights[active_buckets] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_buckets])
        )

        transition_ids = (targets[:-1] * n + targets[1:])[np.diff(chains.rows) == 0]
        gradient = (
            np.bincount(transition_ids, minlength=n * n).reshape(n, n)
            - posterior.transition_counts()
        )
        transition_grad_sq += gradient**2
        model.transitions[:] += (
            _TRANSITION_RATE * gradient / np.sqrt(transition_grad_sq)
        )
