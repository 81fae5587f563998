"""Tests for line and passage deduplication."""

import random

from farehouse.llm.repeated_text import RepeatRules, drop_repeats, remove_repeats
from tests.llm.support import documents, apply_random_edits, random_words
from tests.support import collect_sorted_rows


def expected_remaining_words(texts, rules):
    """Yield each document's words after deduplication, using a brute-force reference implementation."""
    seen_lines = set()
    seen_passages = set()
    n = rules.passage_words
    for text in texts:
        tokens = text.lower().split()
        in_repeated_line = []
        for line in (tuple(line.split()) for line in text.lower().split("\n")):
            in_repeated_line += [
                len(line) >= rules.min_words and line in seen_lines
            ] * len(line)
            seen_lines.add(line)
        removal_mask = list(in_repeated_line)
        for i in range(len(tokens) - n + 1):
            if not all(in_repeated_line[i : i + n]):
                if tuple(tokens[i : i + n]) in seen_passages:
                    removal_mask[i : i + n] = [True] * n
                seen_passages.add(tuple(tokens[i : i + n]))
        yield [
            word
            for word, is_removed in zip(text.split(), removal_mask)
            if not is_removed
        ]


def test_deduplication_matches_brute_force_and_spans_index_original_text(
    spark, like_a_cluster
):
    rng = random.Random(4)
    rules = RepeatRules(min_words=4, passage_words=11)
    phrase_pool = [
        random_words(rng, rng.randrange(2, 30)) + ["Ünï😀"] for _ in range(40)
    ]

    def make_line():
        old = rng.choice(phrase_pool)
        new = random_words(rng, rng.randrange(12))
        return " ".join(
            rng.choice(
                [
                    old,
                    new,
                    new + old + new,
                    apply_random_edits(rng, old, 1),
                    [word.upper() for word in old],
                ]
            )
        )

    texts = [
        rng.choice(["\n", " \r\n\n", " "]).join(
            make_line() for _ in range(rng.randrange(6))
        )
        for _ in range(200)
    ]
    texts += [texts[7]] * 100 + ["again " * 99]
    docs = documents(spark, list(enumerate(texts))[::-1])
    result = remove_repeats(docs, rules)
    assert result.columns == [*docs.columns, "removed"]
    rows = sorted(result.collect())
    assert [row.text.split() for row in rows] == list(
        expected_remaining_words(texts, rules)
    )
    for row, text in zip(rows, texts):
        removed_offsets = {
            i for span in row.removed for i in range(span.start, span.end)
        }
        assert row.text == "".join(
            character for i, character in enumerate(text) if i not in removed_offsets
        )


def test_removes_50_word_repeat_from_long_line_and_keeps_49_word_repeat(spark):
    rng = random.Random(5)
    passage = random_words(rng, 50)
    long_line = " ".join(random_words(rng, 200_000))
    texts = [
        " ".join(passage),
        f"{long_line} {' '.join(passage)} end",
        f"a {' '.join(passage[1:])} z",
        "Yes.",
        "Yes.",
    ]
    result = remove_repeats(documents(spark, list(enumerate(texts))))
    assert [text for _, text in collect_sorted_rows(result, "doc_id", "text")] == [
        texts[0],
        f"{long_line} end",
        *texts[2:4],
        "",
    ]


def test_drops_duplicate_short_lines_and_documents(spark):
    # The page texts are synthetic.
    page = "Home\nFares fall in May\nAll rights reserved"
    texts = [
        page,
        "HOME\nFares rise in June\nall  rights reserved",
        page,
        "Top\nNew routes\nTop",
    ]
    deduplicated = drop_repeats(documents(spark, list(enumerate(texts))))
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (0, page),
        (1, "Fares rise in June"),
        (3, "Top\nNew routes"),
    ]


def test_paragraph_deduplication_handles_edge_cases(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "x\n\nA  b\n\na\nc"),
        (3, "a b"),
        (None, "a b\n\na b"),
    ]
    rows += [(4, None), (5, ""), (6, " ")]
    docs = documents(spark, rows)
    deduplicated = drop_repeats(docs, RepeatRules("paragraph", min_words=1))
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        *rows[:2],
        (2, "x\n\na\nc"),
        *rows[5:],
        rows[4],
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
