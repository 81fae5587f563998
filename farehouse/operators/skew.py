"""Skew-tolerant joins and ordered windows, for data where one airport or route has a large share of all rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.sources.scratch import materialize, materialize_and_count

Order = Sequence[Column | str]

HOT_GROUP_ROWS_SETTING = "spark.farehouse.hotGroupRows"

_HOT_GROUP_ROWS = 100_000


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime and otherwise splits the
    skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle. A lookup
    just aggregated on the join key does not, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Keep each group's top ``k`` rows, numbered from 1 in the column ``name``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= k)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. See :func:`with_running_aggregates`."""
    return with_running_aggregates(
        df, keys, order, sums={name: F.lit(1)}, sized_by=sized_by
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: dict[str, Column] | None = None,
    minima: dict[str, Column] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and minima, including the current row, without sending a hot group to a single task.

    Group sizes are counted eagerly. Pass ``sized_by`` to count them on a cheaper DataFrame whose groups are
    at least as large. Groups over ``spark.farehouse.hotGroupRows`` are range-partitioned into slices; each
    slice is aggregated independently, then combined with the totals of preceding slices. The result is exact.
    If ``keys`` is empty, all rows form one group.
    """
    measures = [
        _RunningAggregate(name, value, F.sum, _null_safe_add)
        for name, value in (sums or {}).items()
    ]
    measures += [
        _RunningAggregate(name, value, F.min, F.least)
        for name, value in (minima or {}).items()
    ]
    group_key = _group_key(keys)
    group_sizes = (
        (df if sized_by is None else sized_by).groupBy(group_key.alias("_hot")).count()
    )
    threshold = int(
        df.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(_HOT_GROUP_ROWS))
    )
    hot_keys, n_hot_keys = materialize_and_count(
        group_sizes.filter(F.col("count") > threshold).select("_hot")
    )
    if not n_hot_keys:
        return _accumulate(df, keys, order, measures)
    if not keys:
        return _accumulate_in_slices(
            df.withColumn("_group", group_key), order, measures
        )
    cold_rows, hot_rows = (
        df.join(hot_keys, group_key == F.col("_hot"), how)
        for how in ("left_anti", "left_semi")
    )
    hot_results = _accumulate_in_slices(
        hot_rows.withColumn("_group", group_key), order, measures
    )
    return _accumulate(cold_rows, keys, order, measures).unionByName(hot_results)


def with_sliced_running_sums(
    df: DataFrame, keys: Sequence[str], order: Order, sums: dict[str, Column]
) -> DataFrame:
    """Add running sums for groups known to be large.

    Unlike :func:`with_running_aggregates`, this slices every group without counting group sizes first.
    """
    measures = [
        _RunningAggregate(name, value, F.sum, _null_safe_add)
        for name, value in sums.items()
    ]
    return _accumulate_in_slices(
        df.withColumn("_group", _group_key(keys)), order, measures
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Wrap the key columns in a struct to form a null-safe join key."""
    return F.struct(*keys) if keys else F.struct(F.lit(0))


class _RunningAggregate(NamedTuple):
    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def _accumulate(
    df: DataFrame, keys: Sequence[str], order: Order, measures: list[_RunningAggregate]
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {m.name: m.aggregate(m.value).over(cumulative_window) for m in measures}
    )


def _accumulate_in_slices(
    df: DataFrame, order: Order, measures: list[_RunningAggregate]
) -> DataFrame:
    # Range bounds come from a random sample, so materialize the slices to keep both reads consistent.
    sliced = materialize(
        df.repartitionByRange("_group", *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = ["_group", "_slice"]
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(
            m.aggregate(F.col(m.name)).over(preceding_window).alias(m.name)
            for m in measures
        )
    )
    prefix_aggregates = (
        sliced.groupBy(slice_key)
        .agg(*(m.aggregate(m.value).alias(m.name) for m in measures))
        .select(*slice_key, preceding_totals.alias("_before"))
    )
    return (
        _accumulate(sliced, slice_key, order, measures)
        .join(prefix_aggregates, slice_key)
        .withColumns(
            {
                m.name: m.combine(F.col(m.name), F.col("_before")[m.name])
                for m in measures
            }
        )
        .drop(*slice_key, "_before")
    )
