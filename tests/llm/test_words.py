"""Tests for tokenizing and hashing text batches."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.batches import slice_by_bytes
from farehouse.llm.words import (
    WORD_PATTERN,
    Words,
    letters_or_single_signs,
    non_space_ascii_lower,
)


def extract_word_strings(words):
    joined = " ".join(["", *words.texts])
    return [joined[start:end] for start, end in zip(words.starts, words.ends)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé\x00\xa0😀 \t\n\x0b")))
def test_tokens_match_regex_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(texts, pa.string()), non_space_ascii_lower())
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert extract_word_strings(words) == sum(expected, [])
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    lowercased = [word.encode().lower() for word in extract_word_strings(words)]
    assert (
        len(set(lowercased))
        == len(set(words.hashes))
        == len(set(zip(lowercased, words.hashes)))
    )


def test_unspaced_scripts_are_tokenized_per_character():
    words = Words(pa.array(["What's 2+2? 答案是four"]), letters_or_single_signs())
    assert extract_word_strings(words) == [
        "What",
        "s",
        "2",
        "2",
        "答",
        "案",
        "是",
        "four",
    ]


def test_replaces_invalid_utf8_bytes():
    # Deliberately corrupted for the test.
    texts = pa.array([b"ok \xff\xfe ok"]).view(pa.string())
    assert Words(texts, non_space_ascii_lower()).counts.tolist() == [3]


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * n for n in (0, 50, 500, 3, 3, 99)] + [None])
    assert np.concatenate(
        [np.arange(7)[batch] for batch in slice_by_bytes(texts, 100)]
    ).tolist() == list(range(7))
