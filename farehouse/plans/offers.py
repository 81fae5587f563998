"""Queries over the offer feed for single-ticket and two-ticket trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import offers, trips
from farehouse.operators.searches import planned_routes
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table


def match_offers(
    spark: SparkSession, data_dir: str, run_date: date = defaults.NEXT_PULL
) -> DataFrame:
    """Rank the offers matching each planned search by price."""
    return offers.rank_offers(*_read_routes_and_offers(spark, data_dir), run_date)


def weekend_round_trips(
    spark: SparkSession, data_dir: str, run_date: date = defaults.NEXT_PULL
) -> DataFrame:
    """Find the cheapest round trip (Friday outbound, Sunday return) for each planned search."""
    return trips.find_cheapest_round_trips(
        *_read_routes_and_offers(spark, data_dir), run_date
    )


def self_transfer_trips(
    spark: SparkSession, data_dir: str, run_date: date = defaults.NEXT_PULL
) -> DataFrame:
    """Find the cheapest two-ticket trip with a layover of one to six hours for each planned search."""
    return trips.self_transfer_trips(
        *_read_routes_and_offers(spark, data_dir), run_date
    )


def airline_fare_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's share of offers per home airport and how often it is the cheapest."""
    return offers.airline_fare_share(read_table(spark, data_dir, "fare_offers"))


def _read_routes_and_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return planned_routes(read_table(spark, data_dir, "route_lists")), read_table(
        spark, data_dir, "fare_offers"
    )
