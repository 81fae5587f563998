"""Graph queries over the route network."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import centrality, components, paths
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table


def cheapest_fare_paths(
    spark: SparkSession, data_dir: str, start: str = defaults.HOME_AIRPORT
) -> DataFrame:
    """Find the cheapest path over quoted routes from ``start`` to each reachable airport."""
    return paths.cheapest_paths(read_table(spark, data_dir, "quote_fact"), start)


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.HOME_AIRPORT,
    leave_at: datetime = defaults.LEAVE_AT,
) -> DataFrame:
    """Find the earliest arrival at each destination reachable from ``start`` using one or more offers."""
    return paths.earliest_arrivals(
        read_table(spark, data_dir, "fare_offers"), start, leave_at
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the quoted airports into connected components of the route graph."""
    return components.connected_networks(read_table(spark, data_dir, "quote_fact"))


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality over the quoted routes."""
    return centrality.airport_rank(read_table(spark, data_dir, "quote_fact"))
