"""Queries that parse and audit raw API responses."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs import collection, loading
from farehouse.operators import collection_audit, itineraries
from farehouse.sources.dataset import read_table
from farehouse.sources.warehouse import Warehouse


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each response a status and a health flag, and quarantine those that yield no quote."""
    warehouse = Warehouse.scratch(spark)
    loading.classify_files(read_table(spark, data_dir, "raw_responses"), warehouse)
    return warehouse.statuses.read()


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the response files into a date-partitioned table with their request keys as columns."""
    warehouse = Warehouse.scratch(spark)
    collection.land_responses(read_table(spark, data_dir, "raw_responses"), warehouse)
    return warehouse.raw_responses.read().drop("landed_at")


def flatten_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all itineraries, not just the first of each response, into typed rows."""
    return itineraries.flatten_itineraries(read_table(spark, data_dir, "raw_responses"))


def flatten_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight leg with the duration of the preceding layover."""
    return itineraries.flatten_legs(read_table(spark, data_dir, "raw_responses"))


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of each airport's most frequent city and coordinates across flight legs."""
    return itineraries.airport_directory(read_table(spark, data_dir, "raw_responses"))


def fares_with_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's daily minimum fare with and without a checked bag."""
    return itineraries.fares_with_bag(read_table(spark, data_dir, "raw_responses"))


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fare API errors by pull date, parameter and error message."""
    return collection_audit.api_error_summary(
        read_table(spark, data_dir, "raw_responses")
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response fields and their JSON types per pull date to detect schema drift."""
    return collection_audit.field_drift(read_table(spark, data_dir, "raw_responses"))
