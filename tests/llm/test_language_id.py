"""Tests for language identification. All languages are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from farehouse.llm.batches import Ragged
from farehouse.llm.crf import ChainPosterior
from farehouse.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SYLLABLES = {
    "ka": "ka ri to mu na so",
    "zh": "zhe brü ost ing na so",
    "el": "λα μι ρο σε",
    "vo": "vo que dle ix na ri",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def random_text(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (n, random_text(rng, language, 40), language)
        for n, language in enumerate([*SYLLABLES, "ka", "ka"] * 20)
    ]
    rows += [
        rows[0],
        (900, None, "ka"),
        (901, "kari", None),
        (None, "kari", "zh"),
        (902, "123", "digits"),
    ]
    return fit_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)), steps=40
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = Ragged.of_lengths(rng.normal(size=(12, 3)) * 2, [2, 0, 5, 1, 4])
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    counts = np.zeros((3, 3))
    for start, end in pairwise(scores.bounds):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            sum(scores.values[start + pos, label] for pos, label in enumerate(path))
            + sum(transitions[transition] for transition in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[range(start, end), list(path)] += probability
            for transition in pairwise(path):
                counts[transition] += probability
    posterior = ChainPosterior(scores, transitions)
    assert np.allclose(posterior.marginals(), marginals) and np.allclose(
        posterior.transition_counts(), counts
    )


def test_detects_language_switches_and_labels_ambiguous_words_from_context(
    spark, model
):
    segments = {
        "ka": "Kato muka naso toka kamu mutoka",
        "zh": "zheost brüing naso ingzhe ostbrü",
        "el": "λαμι ροσε",
    }
    text = ", ".join(segments.values())
    language = with_language(documents(spark, [(1, text)]), model).first().language
    assert [
        (span.lang, text[span.start : span.end]) for span in language.spans
    ] == list(segments.items())
    assert (language.lang, language.score) == ("ka", pytest.approx(6 / 13, abs=0.05))
    assert (model.transitions.argmax(axis=1) == range(4)).all()


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    rng = random.Random(9)
    long_text = f"{random_text(rng, 'ka', 20_000)} {random_text(rng, 'vo', 60_000)}"
    multilingual_text = " ".join(
        random_text(rng, language, 20) for language in SYLLABLES
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ́"),
        (4, long_text),
        (5, multilingual_text),
        (None, "λαμι" * 50_000),
    ]
    docs = documents(spark, rows + [(6, "ΛΑΜΙ")] * 2)
    result = collect_sorted_rows(
        with_language(docs, model), "doc_id", "language.lang", "language.score"
    )
    assert result[:4] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "vo", pytest.approx(0.75, abs=0.02)),
    ]
    assert [lang for _, lang, _ in result[5:]] == ["el"] * 3
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(4,), (6,), (6,), (None,)]


def test_empty_training_or_inference_input(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert with_language(empty_df, model).collect() == []
    assert (
        with_language(documents(spark, [(1, "kato")]), fit_language_model(empty_df))
        .first()
        .language.lang
        == "und"
    )
