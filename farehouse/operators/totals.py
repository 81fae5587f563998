"""Mergeable price aggregates.

Scoring a deal needs only one row of aggregates per route: count, sum, min, max, and the lowest
price of the latest pull. Partial aggregates can be merged, which allows map-side aggregation
before the shuffle and incremental updates after each load.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import dates, prices
from farehouse.schemas import PRICE_TOTAL_TYPE, PULL_DATE, ROUTE_KEYS


def price_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_quotes``, ``total_price``, ``min_price`` and ``max_price``."""
    return [
        F.count("*").alias("n_quotes"),
        prices.sum_prices(F.col("quote_price")).alias("total_price"),
        F.min("quote_price").alias("min_price"),
        F.max("quote_price").alias("max_price"),
    ]


def merged_price_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`price_aggregates`."""
    return [
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("total_price").cast(PRICE_TOTAL_TYPE).alias("total_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def route_totals(
    quotes: DataFrame, group_by: Sequence[Column | str] = ROUTE_KEYS
) -> DataFrame:
    """Aggregate quotes into price totals per ``group_by`` key (per route by default)."""
    return quotes.groupBy(*group_by).agg(
        *price_aggregates(), *_latest_min_price_columns(PULL_DATE)
    )


def as_totals(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a totals row, so that :func:`merge_totals` can merge it with stored totals."""
    price_columns = dict.fromkeys(
        ["total_price", "min_price", "max_price"], F.col("quote_price")
    )
    return quotes.withColumns(
        {"n_quotes": F.lit(1), **price_columns, "last_pull_date": F.col(PULL_DATE)}
    )


def merge_totals(
    totals: DataFrame, group_by: Sequence[Column | str] = ROUTE_KEYS
) -> DataFrame:
    """Merge partial totals into one row per ``group_by`` key (per route by default)."""
    return totals.groupBy(*group_by).agg(
        *merged_price_aggregates(), *_latest_min_price_columns("last_pull_date")
    )


def with_score(totals: DataFrame, price_col: str = "quote_price") -> DataFrame:
    """Add ``average_price`` from ``total_price`` and ``n_quotes``, and the ``deal_value`` of ``price_col`` against it."""
    with_average = totals.withColumn(
        "average_price", prices.mean_price("total_price", "n_quotes")
    )
    return with_average.withColumn(
        "deal_value", prices.deal_value(F.col("average_price"), F.col(price_col))
    )


def aggregate_daily_totals(quotes: DataFrame) -> DataFrame:
    """Aggregate prices per route and ``pull_date``, which reduces even a hot route to one row per day."""
    return quotes.groupBy(*ROUTE_KEYS, F.col(PULL_DATE).alias("pull_date")).agg(
        *price_aggregates()
    )


def aggregate_weekend_min_prices(quotes: DataFrame) -> DataFrame:
    """Return the minimum ``quote_price`` per route, ``weekend_start`` and ``pull_date``."""
    return (
        with_weekend_start(quotes)
        .groupBy(*ROUTE_KEYS, "weekend_start", F.col(PULL_DATE).alias("pull_date"))
        .agg(F.min("quote_price").alias("quote_price"))
    )


def with_weekend_start(quotes: DataFrame) -> DataFrame:
    """Add ``weekend_start``, the Friday of each quote's departure weekend."""
    return quotes.withColumn(
        "weekend_start", dates.weekend_start(dates.departure_date())
    )


def filter_positive_prices(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive price; other prices are not valid fares."""
    return quotes.filter(F.col("quote_price") > 0)


def _latest_min_price_columns(date_col: str) -> list[Column]:
    latest = F.max(prices.recency_key(F.col(date_col), F.col("quote_price")))
    return [
        prices.day_from_recency_key(latest).alias("last_pull_date"),
        prices.price_from_recency_key(latest).alias("quote_price"),
    ]
