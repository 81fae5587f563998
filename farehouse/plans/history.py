"""Queries that load, deduplicate, audit and aggregate the price history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.jobs import loading, upkeep
from farehouse.operators import history, responses
from farehouse.operators.totals import with_score
from farehouse.plans import defaults
from farehouse.schemas import DESTINATION, ORIGIN, PULL_DATE, ROUTE_KEYS
from farehouse.sources.dataset import read_table
from farehouse.sources.warehouse import Warehouse


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed quotes to a copy of the history, then aggregate by route and pull date."""
    warehouse = Warehouse.scratch(spark)
    loading.import_history(read_table(spark, data_dir, "quote_fact"), warehouse)
    loading.append_files(
        read_table(spark, data_dir, "raw_responses"), warehouse, load_id="extension"
    )
    return (
        warehouse.quotes.read()
        .groupBy(*ROUTE_KEYS, PULL_DATE)
        .agg(
            F.count("*").alias("n_quotes"),
            F.count("load_id").alias("n_new"),
            F.sum("quote_price").alias("total_price"),
        )
    )


def reload_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landed pull dates in a copy of the history, then aggregate by pull date and origin."""
    warehouse = Warehouse.scratch(spark)
    loading.import_history(read_table(spark, data_dir, "quote_fact"), warehouse)
    loading.reload_days(read_table(spark, data_dir, "raw_responses"), warehouse)
    return (
        warehouse.quotes.read()
        .groupBy(PULL_DATE, ORIGIN)
        .agg(
            F.count("*").alias("n_quotes"),
            F.count_distinct(DESTINATION).alias("n_destinations"),
            F.sum("quote_price").alias("total_price"),
            (F.count("load_id") > 0).alias("reloaded"),
        )
    )


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate quotes caused by repeated loads and write the deduplicated history."""
    warehouse = Warehouse.scratch(spark)
    upkeep.write_clean_history(read_table(spark, data_dir, "quote_fact"), warehouse)
    return warehouse.clean_quotes.read()


def audit_quote_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each calendar day of the history for missing, duplicate, late and implausible quotes."""
    return history.audit_loads(read_table(spark, data_dir, "quote_fact"))


def pull_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a route has no quotes."""
    return history.pull_gaps(read_table(spark, data_dir, "quote_fact"))


def fare_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into periods of unchanged price per route and weekend."""
    return history.price_periods(read_table(spark, data_dir, "quote_fact"))


def upsert_current_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current fares per route and weekend, then upsert the landed quotes into it."""
    warehouse = Warehouse.scratch(spark)
    upkeep.build_current_fares(read_table(spark, data_dir, "quote_fact"), warehouse)
    landed_quotes = responses.to_quotes(
        responses.validate_responses(read_table(spark, data_dir, "raw_responses"))
    )
    upkeep.merge_current_fares(landed_quotes, warehouse)
    return warehouse.current_fares.read()


def merge_route_totals(
    spark: SparkSession, data_dir: str, built_at: datetime = defaults.TOTALS_BUILT_AT
) -> DataFrame:
    """Build route totals from quotes before ``built_at``, then merge in later loads, using timestamps as load IDs."""
    warehouse = Warehouse.scratch(spark)
    quotes = read_table(spark, data_dir, "quote_fact")
    is_before_cutoff = F.col("quote_datetime") < built_at
    upkeep.build_route_totals(quotes.filter(is_before_cutoff), warehouse)
    upkeep.merge_route_totals(
        quotes.filter(~is_before_cutoff), F.unix_micros("quote_datetime"), warehouse
    )
    return with_score(warehouse.route_totals.read())
