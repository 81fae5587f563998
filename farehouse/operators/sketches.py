"""Approximate aggregates using fixed-size sketches, built in one pass and mergeable across tasks and days."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.schemas import ORIGIN, PULL_DATE, ROUTE_KEYS

# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# Pre-merge sketches in this many groups so that no single task receives a sketch from every other task.
_MERGE_GROUPS = 256


def fare_percentiles(quotes: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each origin's 10th, 50th and 90th price percentiles to within ``rank_error`` in relative rank."""
    quantiles = F.percentile_approx(
        "quote_price", [0.1, 0.5, 0.9], math.ceil(1 / rank_error)
    )
    return quotes.groupBy(ORIGIN).agg(
        F.count("*").alias("n_quotes"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
    )


def coverage_sketches(quotes: DataFrame) -> DataFrame:
    """Compute each pull date's quote count and HyperLogLog sketches of routes and (route, departure date) pairs."""
    return quotes.groupBy(F.col(PULL_DATE).alias("pull_date")).agg(
        F.count("*").alias("n_quotes"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _HLL_BITS).alias("routes"),
        F.hll_sketch_agg(
            F.xxhash64(*ROUTE_KEYS, "date_departure_key"), _HLL_BITS
        ).alias("flight_days"),
    )


def weekly_coverage(sketches: DataFrame) -> DataFrame:
    """Merge daily :func:`coverage_sketches` per week, labeled by its Monday, and overall as the period ``all``."""
    week_start = F.date_sub(F.next_day("pull_date", "Mon"), 7)
    return (
        sketches.withColumn(
            "period", F.explode(F.array(week_start.cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
            F.hll_sketch_estimate(F.hll_union_agg("flight_days")).alias(
                "approx_flight_days"
            ),
        )
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find a column's heavy hitters, with their ``approx_count`` and the exact ``n_total``.

    Every value in at least ``min_share`` of the non-null rows is returned, and none below half that
    share. The count error is less than ``min_share / 5`` of the total.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(value, {max_tracked})")
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        df.dropna(subset=column)
        .select(
            F.col(column).alias("value"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        # Grouping by a constant, unlike a global aggregate, yields no row for an empty input.
        .groupBy(F.lit(True))
        .agg(top_values.alias("top"), F.sum("n").alias("n_total"))
        .select(F.inline("top").alias(column, "approx_count"), "n_total")
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("n_total"))
    )
