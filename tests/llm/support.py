"""Synthetic corpus generators and reference implementations for the operator tests."""

import random
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Column names that the operators use internally and that may also appear in the input.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "rank",
    "block",
    "member",
    "digest",
    "lines",
    "score",
    "size",
    "weight",
    "cut",
    "a.b",
]


def random_words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return edited


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))


def brute_force_components(
    items: dict[int, object], is_linked: Callable[[object, object], bool]
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to its degree and the minimum ID in its connected component."""
    n_links, component_ids = dict.fromkeys(items, 0), {key: key for key in items}
    for left_id, right_id in combinations(items, 2):
        if is_linked(items[left_id], items[right_id]):
            n_links[left_id] += 1
            n_links[right_id] += 1
            min_root, max_root = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            if min_root != max_root:
                component_ids = {
                    key: min_root if root == max_root else root
                    for key, root in component_ids.items()
                }
    return {key: (n_links[key], component_ids[key]) for key in items}
