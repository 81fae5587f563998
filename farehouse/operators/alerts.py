"""Alerts for fares below their route's previous minimum price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.skew import skew_join
from farehouse.operators.totals import filter_positive_prices
from farehouse.schemas import DESTINATION, ORIGIN, PRICE_TYPE, ROUTE_KEYS

RECORD_LOWS_SCHEMA = f"""
    quote_id bigint, {ORIGIN} string, {DESTINATION} string, quote_datetime timestamp, quote_price {PRICE_TYPE},
    previous_low {PRICE_TYPE}, n_subscribers bigint
"""


def find_record_lows(quotes: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return quotes that set a new route low, with subscriber counts. ``previous_low`` is null for a route's first.

    Only the first quote at a price can set a new low, so the window runs over one row per distinct price.
    """
    preceding_window = (
        Window.partitionBy(*ROUTE_KEYS)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_lows = (
        filter_positive_prices(quotes)
        .groupBy(*ROUTE_KEYS, "quote_price")
        .agg(F.min(F.struct("quote_datetime", "quote_id")).alias("first"))
        .withColumn("previous_low", F.min("quote_price").over(preceding_window))
        .filter(
            F.col("previous_low").isNull()
            | (F.col("quote_price") < F.col("previous_low"))
        )
    )
    subscriber_counts = subscribers.groupBy(F.col("home_airport_id").alias(ORIGIN)).agg(
        F.count("*").alias("n_subscribers")
    )
    return (
        skew_join(record_lows, subscriber_counts, ORIGIN, "left")
        .fillna({"n_subscribers": 0})
        .select(
            "first.quote_id",
            *ROUTE_KEYS,
            "first.quote_datetime",
            "quote_price",
            "previous_low",
            "n_subscribers",
        )
    )
