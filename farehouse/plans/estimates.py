"""Approximate queries based on samples and sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.jobs.upkeep import summarise_coverage
from farehouse.operators import sampling, sketches
from farehouse.schemas import PULL_DATE, ROUTE_KEYS
from farehouse.sources.dataset import read_table
from farehouse.sources.warehouse import Warehouse

_SAMPLED_COLUMNS = ["quote_id", *ROUTE_KEYS, PULL_DATE, "quote_price"]


def keyed_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Sample 10% of quotes by hashing ``quote_id``, so the result is deterministic across clusters."""
    quotes = read_table(spark, data_dir, "quote_fact").select(_SAMPLED_COLUMNS)
    return sampling.keyed_sample(quotes, "quote_id", seed=seed)


def stratified_quote_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Take a weighted 10% sample of quotes, stratified by route so that every route is represented."""
    quotes = read_table(spark, data_dir, "quote_fact").select(_SAMPLED_COLUMNS)
    return sampling.stratified_sample(quotes, ROUTE_KEYS, "quote_id", seed=seed)


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, middle and high fare percentiles for each origin."""
    return sketches.fare_percentiles(read_table(spark, data_dir, "quote_fact"))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route and flight day counts per week and overall, from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    summarise_coverage(read_table(spark, data_dir, "quote_fact"), warehouse)
    return sketches.weekly_coverage(warehouse.coverage_sketches.read())


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find movies that account for at least ``min_share`` of all ratings, with approximate counts."""
    ratings = read_table(spark, data_dir, "ratings").filter(F.col("movie_id") != "")
    return sketches.frequent_values(ratings, "movie_id", min_share).withColumnRenamed(
        "approx_count", "approx_ratings"
    )
