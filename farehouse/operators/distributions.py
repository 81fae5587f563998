"""Exact price distributions per route.

Percentiles are computed from a histogram with one row per distinct price. Its size depends on price
cardinality, not on the number of quotes, and no aggregate has to hold a route's prices in memory.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import prices
from farehouse.operators.skew import skew_join
from farehouse.schemas import PULL_DATE, ROUTE_KEYS


def price_histogram(quotes: DataFrame) -> DataFrame:
    """Count quotes per route and price, with the latest pull date, cheaper-quote count and route total."""
    route_window = Window.partitionBy(*ROUTE_KEYS)
    cumulative_window = route_window.orderBy("quote_price").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        quotes.groupBy(*ROUTE_KEYS, "quote_price")
        .agg(F.count("*").alias("n"), F.max(PULL_DATE).alias("last_pull_date"))
        .withColumn("cheaper", F.sum("n").over(cumulative_window) - F.col("n"))
        .withColumn("n_quotes", F.sum("n").over(route_window))
    )


def route_percentiles(quotes: DataFrame) -> DataFrame:
    """Compute each route's quartiles, latest fare, and share of quotes priced above that fare."""
    price = F.col("quote_price")
    latest_key = F.max(prices.recency_key(F.col("last_pull_date"), price)).over(
        Window.partitionBy(*ROUTE_KEYS)
    )
    return (
        price_histogram(quotes)
        .withColumn("latest_price", prices.price_from_recency_key(latest_key))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("n").alias("n_quotes"),
            *(
                (F.sum(_percentile_contribution(p)) / 10_000).alias(f"p{p}")
                for p in (25, 50, 75)
            ),
            F.max("latest_price").alias("latest_price"),
            (
                F.sum(F.when(price > F.col("latest_price"), F.col("n")).otherwise(0))
                / F.sum("n")
            ).alias("share_dearer"),
        )
    )


def route_medians(quotes: DataFrame) -> DataFrame:
    """Compute each route's ``median_price``."""
    return (
        price_histogram(quotes)
        .groupBy(*ROUTE_KEYS)
        .agg(_as_median(F.sum(_percentile_contribution(50))))
    )


def fare_outliers(quotes: DataFrame, factor: int = 4) -> DataFrame:
    """Return quotes priced more than ``factor`` times below or above their route's median, if it is positive."""
    price = F.col("quote_price")
    median = F.col("median_price")
    side = F.when(price * factor < median, "low").when(price > median * factor, "high")
    # Only the few outlier price levels are joined back to the quotes.
    outlier_prices = (
        price_histogram(quotes)
        .select(
            *ROUTE_KEYS,
            price,
            _as_median(
                F.sum(_percentile_contribution(50)).over(
                    Window.partitionBy(*ROUTE_KEYS)
                )
            ),
        )
        .withColumn("side", side)
        .filter((median > 0) & side.isNotNull())
    )
    return skew_join(quotes, outlier_prices, [*ROUTE_KEYS, "quote_price"]).select(
        "quote_id", *outlier_prices.columns
    )


def _as_median(contribution_sum: Column) -> Column:
    return (
        (contribution_sum * F.lit(Decimal("0.0001")))
        .cast("decimal(13,3)")
        .alias("median_price")
    )


def _percentile_contribution(percentile: int) -> Column:
    """Return a histogram row's contribution to its route's interpolated percentile, in hundredths of a cent."""
    position = (F.col("n_quotes") - 1) * percentile
    bin_start = F.col("cheaper") * 100
    bin_end = (F.col("cheaper") + F.col("n") - 1) * 100
    distance = F.greatest(bin_start - position, position - bin_end, F.lit(0))
    return F.greatest(100 - distance, F.lit(0)) * prices.to_cents(F.col("quote_price"))
