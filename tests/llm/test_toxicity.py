"""Tests for toxicity scoring. All words, including the insults, are synthetic."""

import random

import pytest

from farehouse.llm.toxicity import fit_toxicity_model, with_toxicity
from farehouse.llm.training import balanced_sample
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, table

INSULTS = ["grumblefrotz", "snarkwobble", "plonkfizzle"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def random_comment(rng, *insults, n_words=40):
    benign_words = [
        "".join(rng.choices(["ta", "mi", "ro", "ne", "su", "la"], k=3))
        for _ in range(n_words)
    ]
    return " ".join([*benign_words, *insults])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [
        (n, random_comment(rng, *rng.sample(INSULTS, n % 5 == 0))) for n in range(400)
    ] + [(400, None), (None, "x")]
    labels = [(n, int(n % 5 == 0)) for n in range(410)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows),
        with_conflicting_columns(table(spark, labels, LABELS_SCHEMA)),
    )


def score_texts(spark, model, texts):
    result = with_toxicity(documents(spark, list(enumerate(texts))), model)
    return [
        score for _, score in sorted(collect_sorted_rows(result, "doc_id", "toxicity"))
    ]


def test_classifies_unseen_texts_and_misspellings(spark, model):
    rng = random.Random(11)
    misspellings = ["GRUMBLEFR0TZ", "snarkwobbble", "plonkfizzles!"]
    texts = [random_comment(rng, insult) for insult in INSULTS + misspellings] + [
        random_comment(rng) for _ in range(50)
    ]
    assert [score >= 0.5 for score in score_texts(spark, model, texts)] == [
        True
    ] * 6 + [False] * 50


def test_scores_edge_cases_and_long_text_with_toxic_suffix(spark, model):
    long_text = random_comment(random.Random(12), *INSULTS * 2000, n_words=150_000)
    *empty_scores, long_score, insult_score, duplicate_score = score_texts(
        spark, model, [None, "", "?!", long_text, INSULTS[0], INSULTS[0]]
    )
    assert (
        len(set(empty_scores)) == 1
        and 0
        <= empty_scores[0]
        < 0.5
        < long_score
        <= insult_score
        == duplicate_score
        <= 1
    )


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rng = random.Random(13)
    docs = documents(
        spark,
        [(n, random_comment(rng) if n % 3 else "the same text") for n in range(2000)],
    )
    labels = table(
        spark, [(n, int(n < 100)) for n in range(2000)], "doc_id bigint, label int"
    )
    sample = balanced_sample(
        docs, labels, max_docs=150, max_chars=20_000, seed=0
    ).to_pydict()
    assert (
        15_000 < sum(map(len, sample["text"])) <= 20_000
        and sample["text"].count("the same text") == 2
    )
    assert 0.3 < sum(sample["label"]) / len(sample["label"]) < 0.7
    assert dict(zip(sample["label"], sample["n_labelled"])) == {0: 1900, 1: 100}


def test_empty_training_and_scoring_input(spark, model):
    assert score_texts(spark, model, []) == []
    untrained_model = fit_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_texts(spark, untrained_model, INSULTS)
        == [pytest.approx(0.12, abs=0.01)] * 3
    )
