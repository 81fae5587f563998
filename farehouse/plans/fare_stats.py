"""Reports on fare statistics and trends."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import distributions, fare_stats
from farehouse.sources.dataset import read_table


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pulls where a route's fare for a weekend dropped by at least 20% from the previous pull."""
    return fare_stats.price_drops(read_table(spark, data_dir, "quote_fact"))


def rolling_route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily minimum fare with its rolling seven-day average, minimum and maximum."""
    return fare_stats.rolling_fares(read_table(spark, data_dir, "quote_fact"))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average fares by origin and days until departure."""
    return fare_stats.booking_curve(read_table(spark, data_dir, "quote_fact"))


def route_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's exact price quartiles and the fraction of its quotes priced above its latest fare."""
    return distributions.route_percentiles(read_table(spark, data_dir, "quote_fact"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quotes priced below 0.25x or above 4x their route's median."""
    return distributions.fare_outliers(read_table(spark, data_dir, "quote_fact"))


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fare statistics at the departure month, route, origin and grand total levels."""
    return fare_stats.fare_rollup(read_table(spark, data_dir, "quote_fact"))


def weekend_fare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the lowest fares for the next four weekends into one row per route and pull date."""
    return fare_stats.weekend_fare_matrix(read_table(spark, data_dir, "quote_fact"))


def direct_flight_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's average price difference between direct and connecting flights on the same weekend."""
    return fare_stats.direct_flight_premium(read_table(spark, data_dir, "quote_fact"))


def route_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's price trend by linear regression on its daily minimum fares."""
    return fare_stats.price_trends(read_table(spark, data_dir, "quote_fact"))
