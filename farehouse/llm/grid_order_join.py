"""Find near-duplicate embeddings with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each other,
even after projection onto the leading principal axes. Vectors are sorted by their cell in a grid of that
width. Two intervals of the sorted sequence are joined by recursively splitting them, pruning pairs
whose bounding boxes are more than epsilon apart. Spark runs the recursion down to blocks of
bounded size, and a task continues it within each pair of blocks.

There are no false negatives. Pruning depends on the data: vectors distributed evenly over many
dimensions leave few boxes to prune, and the cost is then quadratic in the number of rows per label.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.links import LINK_COUNTS_SCHEMA, LinkCounter, with_components
from farehouse.operators.skew import skew_join, with_sliced_running_sums
from farehouse.sources.scratch import materialize, distribute_package

# Above the block level, each interval splits into 2 ** _SPLIT_BITS subintervals.
_SPLIT_BITS = 3
# Approximate limit on vector elements per block, so higher dimensions mean fewer rows.
_BLOCK_VALUES = 2**22
# Intervals of up to this many rows are compared with a single matrix multiplication.
_LEAF_ROWS = 256
# Tolerance so that floating-point error cannot prune boxes that are within epsilon.
_ROUNDING_ROOM = 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    n_axes: int = 8,
    block_rows: int = 32768,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns each row's ``vec_id``, its ``n_links`` to other rows, the smallest id in its connected component
    as ``component_id``, and ``kept``, which marks the component's representative. A block is shuffled once
    per nearby block, so lowering ``block_rows`` trades more shuffle for less memory, with the same result.

    A row has no links if its id, label or vector is null, or the vector is empty, zero or contains
    a null or non-finite value. Vectors of different dimensions never link. Duplicate rows are preserved and
    link to each other. Other columns are ignored, and empty input yields empty output.
    """
    distribute_package(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    space_key = F.concat(F.size(vector), F.lit(":"), F.col("label").cast("string"))
    fingerprint = F.array(F.xxhash64(space_key, vector), F.xxhash64(vector, space_key))
    fingerprinted = vectors.select(
        "vec_id",
        space_key.alias("space"),
        vector.alias("vector"),
        F.when(
            is_valid & space_key.isNotNull() & F.col("vec_id").isNotNull(), fingerprint
        ).alias("fingerprint"),
    )
    distinct_vectors = materialize(
        fingerprinted.dropna(subset="fingerprint")
        .groupBy("fingerprint", "space", "vector")
        .agg(
            F.min("vec_id").cast("bigint").alias("member"), F.count("*").alias("copies")
        )
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_ROOM
    points = materialize(
        _with_grid_order(distinct_vectors, epsilon, n_axes, block_rows)
    )
    tiles = _close_blocks(points, epsilon, n_axes).withColumn(
        "block", F.explode(F.array_distinct(F.array("a", "b")))
    )
    by_tile = points.join(tiles, ["space", "block"]).groupBy("space", "a", "b")
    link_counts = by_tile.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine, epsilon), LINK_COUNTS_SCHEMA
    )

    components = with_components(
        distinct_vectors.select("fingerprint", "member", "copies"), link_counts
    )
    component_id = F.coalesce("component_id", F.col("vec_id").cast("bigint"))
    return skew_join(fingerprinted, components, "fingerprint", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows, rescaling first so their squares cannot overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return float32 sketches made of the first half of each unit vector and the norm of the rest.

    The dot product of two sketches is an upper bound on the cosine, up to rounding, at a quarter of the cost.
    """
    half = unit_vectors.shape[1] // 2
    return np.column_stack(
        [unit_vectors[:, :half], np.linalg.norm(unit_vectors[:, half:], axis=1)]
    ).astype(np.float32)


def _principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the vectors with the most common dimension."""
    dim = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if dim is None:
        return np.zeros((0, n_axes))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            # Append a column of ones so the last row accumulates the sums and the count.
            padded = np.column_stack(
                [_normalize_vectors(batch[0]), np.ones(len(batch))]
            )
            gram += padded.T @ padded
        yield pa.record_batch({"row": np.arange(dim + 1), "sums": list(gram)})

    def sum_moments(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": group["row"][:1],
                "sums": [np.sum(group["sums"].to_numpy(), axis=0)],
            }
        )

    schema = "row bigint, sums array<double>"
    partials = (
        vectors.select("vector")
        .filter(F.size("vector") == dim)
        .mapInArrow(compute_moments, schema)
    )
    moments = np.stack(
        partials.groupBy("row")
        .applyInArrow(sum_moments, schema)
        .toArrow()
        .sort_by("row")["sums"]
        .to_numpy()
    )
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.linalg.eigh(scatter)[1][:, ::-1] @ np.eye(dim, n_axes)


def _with_grid_order(
    distinct_vectors: DataFrame, epsilon: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Add each vector's projected ``point``, its ``rank`` in the grid order of its space, and its ``block``."""
    axes = _principal_axes(distinct_vectors, n_axes)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        points = np.empty((len(vectors), n_axes))
        for dim in np.unique(dims):
            # Any orthonormal axes give correct results, so vectors of other dimensions use their first coordinates.
            basis = axes if dim == len(axes) else np.eye(dim, n_axes)
            points[dims == dim] = (
                _normalize_vectors(vectors.filter(dims == dim)) @ basis
            )
        return pa.FixedSizeListArray.from_arrays(points.ravel(), n_axes).cast(
            pa.list_(pa.float64())
        )

    cell = F.transform("point", lambda x: F.floor(x / epsilon))
    points = distinct_vectors.withColumn("point", project("vector")).withColumn(
        "cell", cell
    )
    ranked = with_sliced_running_sums(
        points, ["space"], ["cell", "point", "fingerprint"], {"rank": F.lit(1)}
    )
    rows_per_block = F.least(
        F.lit(block_rows), F.ceil(_BLOCK_VALUES / F.size("vector"))
    )
    return ranked.drop("cell", "fingerprint").withColumn(
        "block", F.floor((F.col("rank") - 1) / rows_per_block)
    )


def _close_blocks(points: DataFrame, epsilon: float, n_axes: int) -> DataFrame:
    """Return the candidate block pairs ``a <= b`` of each space, found by splitting intervals top-down."""

    def bbox_aggs(low: str, high: str) -> list[Column]:
        corners = {"low": (F.min, low), "high": (F.max, high)}
        return [
            F.array(*(f(F.col(col)[i]) for i in range(n_axes))).alias(name)
            for name, (f, col) in corners.items()
        ]

    blocks = materialize(
        points.groupBy("space", "block").agg(*bbox_aggs("point", "point"))
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    gaps = [
        F.greatest(
            F.col("low_a")[i] - F.col("high_b")[i],
            F.col("low_b")[i] - F.col("high_a")[i],
            F.lit(0.0),
        )
        for i in range(n_axes)
    ]
    pairs = blocks.filter(F.col("block") == 0).select(
        "space", F.col("block").alias("a"), F.col("block").alias("b")
    )
    for shift in reversed(range(0, last_block.bit_length(), _SPLIT_BITS)):
        intervals = blocks.groupBy("space", F.shiftright("block", shift)).agg(
            *bbox_aggs("low", "high")
        )
        for side in "ab":
            first_child = F.shiftleft(side, _SPLIT_BITS)
            children = pairs.withColumn(
                side,
                F.explode(F.sequence(first_child, first_child + 2**_SPLIT_BITS - 1)),
            )
            pairs = children.join(
                intervals.toDF("space", side, f"low_{side}", f"high_{side}"),
                ["space", side],
            )
        within_epsilon = sum(gap * gap for gap in gaps) <= epsilon**2
        pairs = pairs.filter((F.col("a") <= F.col("b")) & within_epsilon).select(
            "space", "a", "b"
        )
    return pairs


def _join_tile(tile: pa.Table, min_cosine: float, epsilon: float) -> pa.Table:
    """Join a block with itself or a later block by recursively bisecting the longer interval."""
    tile = tile.sort_by("rank")
    unit_vectors = _normalize_vectors(tile["vector"])
    link_counter = LinkCounter(tile)
    points = pc.list_flatten(tile["point"]).to_numpy().reshape(len(tile), -1)
    sketches = _sketches(unit_vectors)
    min_product = min_cosine - (sketches.shape[1] + 4) * np.finfo(np.float32).eps

    @cache
    def get_bbox(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        return points[start:stop].min(axis=0), points[start:stop].max(axis=0)

    def compare(a: slice, b: slice) -> None:
        products = sketches[a] @ sketches[b].T
        if products.max() >= min_product:
            candidates = a.start + np.flatnonzero(products.max(axis=1) >= min_product)
            left, right = np.nonzero(
                unit_vectors[candidates] @ unit_vectors[b].T >= min_cosine
            )
            left, right = candidates[left], right + b.start
            link_counter.add(left[left < right], right[left < right])

    def join(a: slice, b: slice) -> None:
        (low_a, high_a), (low_b, high_b) = get_bbox(a.start, a.stop), get_bbox(
            b.start, b.stop
        )
        gaps = np.maximum(low_a - high_b, low_b - high_a).clip(min=0)
        if a.start >= b.stop or gaps @ gaps > epsilon**2:
            return
        longer = max(a, b, key=lambda interval: interval.stop - interval.start)
        if longer.stop - longer.start <= _LEAF_ROWS:
            compare(a, b)
            return
        middle = (longer.start + longer.stop) // 2
        for half in (slice(longer.start, middle), slice(middle, longer.stop)):
            join(*((half, b) if longer is a else (a, half)))

    blocks = tile["block"].to_numpy()
    a_stop = np.searchsorted(blocks, blocks[0], "right")
    b_start = np.searchsorted(blocks, blocks[-1])
    join(slice(0, a_stop), slice(b_start, len(tile)))
    return link_counter.table()
