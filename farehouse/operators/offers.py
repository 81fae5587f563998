"""Build fare search responses from a feed of priced itineraries.

An offer's weekend is derived from its date, so offers are matched to requests with an equi-join
instead of a range join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import dates
from farehouse.functions.documents import encode
from farehouse.operators.skew import skew_join, with_row_number
from farehouse.schemas import REQUEST_KEYS, SEARCH_ROUTE_KEYS

BOOKING_URL = "https://book.fares.example/offer/%s"


def weekend_offers(offers: DataFrame, run_date: date) -> DataFrame:
    """Keep priced offers departing Friday to Sunday (local time) on a searched weekend, and add ``weekend_no``."""
    return (
        offers.filter(
            F.col("price").isNotNull() & (dates.days_since_friday("local_date") <= 2)
        )
        .filter(F.col("local_date") >= dates.nth_friday(F.lit(run_date), F.lit(1)))
        .filter(
            F.col("local_date")
            < dates.nth_friday(F.lit(run_date), F.lit(dates.WEEKENDS_AHEAD + 1))
        )
        .withColumn("weekend_no", dates.weekend_number(F.lit(run_date), "local_date"))
    )


def fare() -> Column:
    """Return a struct sort key so that ``min`` picks the cheapest offer and breaks ties by offer ID."""
    return F.struct("price", "offer_id")


def is_direct(n_legs: Column) -> Column:
    """Return whether an itinerary has at most one leg."""
    return n_legs <= 1


def rank_offers(routes: DataFrame, offers: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate the offers that match a search on ``routes`` and rank them by price within each search."""
    candidates = weekend_offers(offers, run_date).select(
        *REQUEST_KEYS, "offer_id", "local_date", "price"
    )
    matches = skew_join(candidates, routes, SEARCH_ROUTE_KEYS, "left_semi").distinct()
    ranked = with_row_number(
        matches, REQUEST_KEYS, ["price", "offer_id"], "price_rank", sized_by=candidates
    )
    return ranked.withColumn("price_rank", F.col("price_rank").cast("int"))


def cheapest_offers(offers: DataFrame, run_date: date) -> DataFrame:
    """Return the cheapest offer, as an ``offer`` struct, for each request key that has offers."""
    details = F.struct(
        "offer_id", "price", "local_date", "departs_at", "arrives_at", "legs"
    )
    return (
        weekend_offers(offers, run_date)
        .groupBy(*REQUEST_KEYS)
        .agg(F.min_by(details, fare()).alias("offer"))
    )


def with_response_bodies(
    requests: DataFrame, offers: DataFrame, run_date: date
) -> DataFrame:
    """Add a ``body`` in the fare service's format to each request, containing its cheapest offer, if any."""
    offer = F.col("offer")
    itinerary = F.struct(
        offer.offer_id.alias("offer_id"),
        F.coalesce(F.get(offer.legs, 0).fly_from, "home_airport").alias("flyFrom"),
        F.coalesce(
            F.try_element_at(offer.legs, F.lit(-1)).fly_to, "destination_airport"
        ).alias("flyTo"),
        F.col("home_airport").alias("cityCodeFrom"),
        F.col("destination_airport").alias("cityCodeTo"),
        offer.local_date.alias("local_date"),
        F.unix_seconds(offer.departs_at).alias("dTimeUTC"),
        F.unix_seconds(offer.arrives_at).alias("aTimeUTC"),
        offer.price.alias("price"),
        F.format_string(BOOKING_URL, offer.offer_id).alias("deep_link"),
        offer.legs.cast(
            "array<struct<flyFrom string, flyTo string, airline string>>"
        ).alias("route"),
    )
    response = F.struct(
        F.md5("object_key").alias("search_id"),
        F.struct(*REQUEST_KEYS).alias("search_params"),
        F.lit("EUR").alias("currency"),
        F.when(offer.isNotNull(), F.array(itinerary))
        .otherwise(F.array())
        .alias("data"),
    )
    requests_with_offers = requests.join(
        cheapest_offers(offers, run_date), REQUEST_KEYS, "left"
    )
    return requests_with_offers.select(
        *requests.columns, encode(response).alias("body")
    )


def airline_fare_share(offers: DataFrame) -> DataFrame:
    """Compute each carrier's offer count, offer share and count of daily cheapest offers per home airport."""
    airlines = F.array_distinct(F.array_compact(F.col("legs").airline))
    carrier = F.when(F.array_size(airlines) > 1, "mixed").otherwise(
        F.coalesce(F.get(airlines, 0), F.lit("unknown"))
    )
    market_keys = [*SEARCH_ROUTE_KEYS, "local_date"]
    # Pre-aggregate so each market's window processes only one row per carrier and price level.
    price_levels = (
        offers.dropna(subset=["price", "local_date"])
        .groupBy(*market_keys, carrier.alias("carrier"), "price")
        .agg(F.count_distinct("offer_id").alias("n"))
        .withColumn(
            "is_lowest",
            F.col("price") == F.min("price").over(Window.partitionBy(*market_keys)),
        )
    )
    carrier_stats = price_levels.groupBy("home_airport", "carrier").agg(
        F.sum("n").alias("n_offers"),
        F.min("price").alias("min_price"),
        F.sum(F.when(F.col("is_lowest"), F.col("n")).otherwise(0)).alias("n_cheapest"),
    )
    share = F.col("n_offers") / F.sum("n_offers").over(
        Window.partitionBy("home_airport")
    )
    return carrier_stats.select(
        "home_airport",
        "carrier",
        "n_offers",
        share.alias("offer_share"),
        "min_price",
        "n_cheapest",
    )
