"""Tests for near-duplicate embedding detection."""

import math

import numpy as np

from farehouse.llm import grid_order_join
from farehouse.llm.grid_order_join import near_duplicate_vectors
from tests.llm.support import brute_force_components, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def linked(one, other):
    return one[1] == other[1] and one[0] @ other[0] >= 0.93 * math.hypot(
        *one[0]
    ) * math.hypot(*other[0])


def assert_equals_brute_force(spark, items, **options):
    rows = [
        (vec_id, vector.tolist(), label) for vec_id, (vector, label) in items.items()
    ]
    result = near_duplicate_vectors(table(spark, rows, SCHEMA), **options).collect()
    assert {
        row.vec_id: (row.n_links, row.component_id) for row in result
    } == brute_force_components(items, linked)
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_prunes_distant_block_pairs_without_missing_matches(
    spark, like_a_cluster, monkeypatch
):
    rng = np.random.default_rng(1)
    original_close_blocks = grid_order_join._close_blocks
    block_pairs = []
    monkeypatch.setattr(
        grid_order_join,
        "_close_blocks",
        lambda *args: block_pairs.append(original_close_blocks(*args))
        or block_pairs[0],
    )
    vectors = [*rng.normal(size=(400, 4)), *[np.ones(4)] * 150]
    items = {
        int(vec_id): (vector, int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(550), vectors)
    }
    assert_equals_brute_force(spark, items, block_rows=5)
    n_blocks = block_pairs[0].filter("a = b").count()
    assert n_blocks > 64 and block_pairs[0].count() < n_blocks**2 / 4


def test_recursive_join_within_block_matches_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(700, 6)) * np.linspace(2, 0.5, 6)
    assert_equals_brute_force(
        spark, {vec_id: (vector, 0) for vec_id, vector in enumerate(vectors)}, n_axes=3
    )


def test_resolves_cosine_similarity_within_float32_error_of_threshold(spark):
    rng, items = np.random.default_rng(3), {}
    for pair in range(200):
        cosine = 0.93 + (1e-12 if pair % 2 else -1e-12)
        base, orthogonal = np.pad(
            np.linalg.qr(rng.normal(size=(32, 2)))[0].T, [(0, 0), (0, 32)]
        )
        items |= {
            2 * pair: (base, 0),
            2 * pair + 1: (cosine * base + math.sqrt(1 - cosine**2) * orthogonal, 0),
        }
    assert_equals_brute_force(spark, items)


def test_higher_dimensional_vectors_use_fewer_rows_per_block(spark, monkeypatch):
    monkeypatch.setattr(grid_order_join, "_BLOCK_VALUES", 24)
    rows = [
        (n, str(n_dims), [float(n)] + [1.0] * (n_dims - 1))
        for n_dims in (2, 12)
        for n in range(10)
    ]
    distinct_vectors = table(
        spark, rows, "fingerprint bigint, space string, vector array<double>"
    )
    block_sizes = (
        grid_order_join._with_grid_order(distinct_vectors, 0.4, n_axes=2, block_rows=5)
        .groupBy("space", "block")
        .count()
    )
    assert set(collect_sorted_rows(block_sizes, "space", "count")) == {
        ("2", 5),
        ("12", 2),
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1e-300, 0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1), (5, [2.0, 0.0, 0.1], 1)]
    expected_duplicates = [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    result = near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, SCHEMA))
    )
    assert sorted(collect_sorted_rows(result), key=repr) == sorted(
        expected_singletons + expected_duplicates, key=repr
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []
