"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from farehouse.llm.cgk import find_best_match_end
from farehouse.llm.decontamination import LeakRules, drop_contaminated, with_leaks
from farehouse.llm.excerpts import ExcerptIndex
from farehouse.llm.words import Words, letters
from tests.llm.support import (
    documents,
    apply_random_edits,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows, table


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


def edit_distances_by_end(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(item, text):
    distances = edit_distances_by_end(item, text)
    assert find_best_match_end(item, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_high_recall_at_max_edit_distance_without_false_positives(spark):
    rng = random.Random(14)
    items = [random_words(rng, rng.randrange(5, 90)) for _ in range(100)]
    edit_rates = (0, 0.2, 0.2, 0.2, 0.3)
    injected_items = [
        (item_id, apply_random_edits(rng, item, int(len(item) * rate)))
        for rate in edit_rates
        for item_id, item in enumerate(items)
    ]
    texts = [
        random_words(rng, rng.randrange(20))
        + passage
        + random_words(rng, rng.randrange(20))
        for _, passage in injected_items
    ]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    result = sorted(
        with_leaks(
            docs,
            benchmark(spark, [(n, " ".join(item)) for n, item in enumerate(items)]),
        ).collect()
    )

    n_expected = n_reported = 0
    for row, (item_id, _), text in zip(result, injected_items, texts, strict=True):
        distance = min(edit_distances_by_end(items[item_id], text))
        expected = [(item_id, distance)] if distance <= len(items[item_id]) // 5 else []
        reported = [(leak.item_id, leak.edits) for leak in row.leaks]
        assert reported == expected or (not reported and distance > 0)
        n_expected = n_expected + len(expected)
        n_reported = n_reported + len(reported)
    assert n_expected > 400 and n_reported >= 0.99 * n_expected


def test_handles_edge_case_rows_long_texts_and_multi_block_benchmark(spark):
    rng = random.Random(15)
    question = "Which café is north of the old harbour?"
    essay = random_words(rng, 300)
    chinese_text = "北京是中国的首都吗"
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, " ".join(essay)),
        (None, chinese_text),
        (4, None),
        (5, "Yes"),
    ]
    question_variant = "WHICH  CAFÉ, is\nnorth of the old harbour"
    long_text = f"😀 {question_variant} {' '.join(random_words(rng, 200_000))} {question_variant}"
    rows = [
        (1, long_text),
        (2, " ".join(essay[100:200])),
        (None, f"问：{chinese_text}？"),
        (3, None),
        (4, ""),
    ] + [(5, "Yes")] * 2
    docs, items, rules = (
        documents(spark, rows),
        benchmark(spark, items),
        LeakRules(block_bytes=100),
    )
    spans = {
        row.doc_id: [
            (leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks
        ]
        for row in with_leaks(docs, items, rules).filter("size(leaks) > 0").collect()
    }
    assert spans == {
        1: [(1, question_variant), (2, question_variant)] * 2,
        2: [(3, rows[1][1])],
        None: [(None, chinese_text)],
    }
    clean_df = drop_contaminated(docs, items)
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_rows(clean_df, "doc_id", "text") == rows[3:]
    )


def test_detects_excerpts_across_passage_boundary_and_around_deleted_line(spark):
    rng = random.Random(18)
    essay, (head, middle, tail) = random_words(rng, 300), (
        " ".join(random_words(rng, n)) for n in (7, 27, 9)
    )
    boundary_excerpt = " ".join(essay[85:115])
    item = f"{head}\n{middle}\n{tail}"
    rows = list(
        enumerate(
            [
                f"a {boundary_excerpt} z",
                f"a {head}\n{tail} z",
                item,
                " ".join(essay[:7]),
                " ".join(essay[7:14]),
            ]
        )
    )
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, " ".join(essay)), (2, item)])
    result = sorted(with_leaks(docs, items).collect())
    actual = [
        [
            (excerpt.item_id, row.text[excerpt.start : excerpt.end])
            for excerpt in row.excerpts
        ]
        for row in result
    ]
    assert actual == [[(1, boundary_excerpt)], [(2, head), (2, tail)], [], [], []]
    assert (
        collect_sorted_rows(drop_contaminated(docs, items), "doc_id", "text")
        == rows[3:]
    )


def test_excerpt_search_matches_brute_force():
    rng = random.Random(19)
    items = [rng.choices("abcde", k=rng.randrange(10, 25)) for _ in range(6)]
    texts = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(6))[rng.randrange(8) :]
        for _ in range(200)
    ]
    item_words, text_words = (
        Words(pa.array(map(" ".join, corpus)), letters()) for corpus in (items, texts)
    )
    actual = {}
    for start, _, item_id, edits in ExcerptIndex(item_words, 10, 2, 5).search(
        text_words
    ):
        actual[text_words.rows[start], item_id] = min(
            edits, actual.get((text_words.rows[start], item_id), edits)
        )
    min_distances = {
        (row, item_id): min(
            min(edit_distances_by_end(item[pos : pos + 10], text))
            for pos in range(len(item) - 9)
        )
        for row, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    assert len(actual) > 50 and actual == {
        pair: edits for pair, edits in min_distances.items() if edits <= 2
    }


def test_benchmark_is_indexed_on_executors(spark, monkeypatch):
    # The patch affects only the driver, because tasks run in separate worker processes.
    monkeypatch.setattr("farehouse.llm.decontamination.calibrated_hasher", None)
    docs = documents(spark, [(1, "a b c d e"), (2, "f g h i j"), (3, "k l m n o")])
    items = benchmark(spark, [(1, "a b c d e"), (2, "f g h i j")])
    assert collect_sorted_rows(
        drop_contaminated(docs, items, LeakRules(block_bytes=10)), "doc_id"
    ) == [(3,)]


def test_empty_input_or_benchmark(spark):
    assert (
        with_leaks(documents(spark, []), benchmark(spark, [(1, "a b c d e")])).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b c d e")]), benchmark(spark, [])
        ).count()
        == 1
    )
