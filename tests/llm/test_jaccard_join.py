"""Tests for near-duplicate text detection."""

import random
import re

import pytest

from farehouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_texts
from farehouse.llm.words import WORD_PATTERN
from tests.llm.support import (
    documents,
    apply_random_edits,
    brute_force_components,
    random_words,
)
from tests.support import collect_sorted_rows


def shingles(text, n):
    tokens = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + n])
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def assert_equals_brute_force(spark, texts, n=5, percent=75, **options):
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in enumerate(texts)}
    expected = brute_force_components(
        shingle_sets, lambda a, b: bool(a) and 100 * len(a & b) >= percent * len(a | b)
    )
    result = near_duplicate_texts(
        documents(spark, list(enumerate(texts))), n, percent / 100, **options
    ).collect()
    assert {row.doc_id: (row.n_links, row.component_id) for row in result} == expected
    assert all(row.n_shingles == len(shingle_sets[row.doc_id]) for row in result)


@pytest.mark.parametrize(("n", "percent"), [(5, 75), (2, 50)])
def test_duplicate_clusters_chains_and_shared_passages_match_brute_force(
    spark, like_a_cluster, n, percent
):
    rng = random.Random(n)
    duplicated_text = random_words(rng, 120)
    shared_passage = random_words(rng, 70)
    window_source = random_words(rng, 400)
    texts = [duplicated_text] * 60 + [
        apply_random_edits(rng, duplicated_text, rng.randrange(1, 6)) for _ in range(90)
    ]
    texts += [shared_passage + random_words(rng, rng.randrange(30)) for _ in range(60)]
    texts += [window_source[start : start + 80] for start in range(0, 320, 7)]
    texts += [rng.choices("ab", k=rng.randrange(40)) for _ in range(80)]
    for size in range(6, 200, 5):
        texts += [
            original := random_words(rng, size),
            apply_random_edits(rng, original, 2),
        ]
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark,
        list(map(" ".join, texts)),
        n,
        percent,
        block_bytes=20_000,
        tile_members=16,
    )


def test_handles_threshold_boundary_and_short_and_long_texts(spark):
    rng = random.Random(1)
    base = random_words(rng, 104)
    long_text = random_words(rng, 200_000)
    texts = [
        " ".join(text)
        for text in (
            base,
            base[:79],
            base[:78],
            long_text,
            long_text[:-9],
            long_text[:100_000],
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hI\t\x0bTHERE ",
        "hi there you",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 999, "x " * 5]
    assert_equals_brute_force(spark, texts)


def test_deduplication_keeps_min_id_per_component_and_preserves_columns(spark):
    docs = documents(
        spark, [(3, "a b"), (2, "A B"), (2, "A B"), (None, "a b"), (4, None), (5, None)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (2,),
        (2,),
        (4,),
        (5,),
        (None,),
    ]


def test_empty_input(spark):
    assert near_duplicate_texts(documents(spark, [])).collect() == []
