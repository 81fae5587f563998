"""Streaming jobs that process all available input in a data directory and return their output tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs.loading import import_history
from farehouse.operators.ratings import TITLE_TOTALS, with_mean_rating
from farehouse.operators.searches import planned_routes
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table, stream_table
from farehouse.sources.day_table import DayTable
from farehouse.sources.scratch import new_scratch_path
from farehouse.sources.summary_table import SummaryTable
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import alerts, ingest, monitoring, offers, ratings


def stream_refresh_deals(
    spark: SparkSession, data_dir: str, run_date: date = defaults.REFRESH_DATE
) -> DataFrame:
    """Ingest responses into a copy of the quote history and refresh the deals after each micro-batch."""
    warehouse = Warehouse.scratch(spark)
    import_history(read_table(spark, data_dir, "quote_fact"), warehouse)
    responses = stream_table(spark, data_dir, "raw_responses")
    ingest.refresh_deals(
        responses, warehouse, new_scratch_path(spark, "stream"), lambda: run_date
    ).awaitTermination()
    return warehouse.read_deals()


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count healthy and unhealthy responses over a one-hour sliding window."""
    table = SummaryTable(
        spark, new_scratch_path(spark, "health"), monitoring.HEALTH_SCHEMA
    )
    responses = stream_table(spark, data_dir, "raw_responses")
    monitoring.track_health(
        responses, table, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return table.read()


def stream_collection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize responses into collection runs per home airport to reveal stalls and retries."""
    responses = stream_table(spark, data_dir, "raw_responses")
    output_path = new_scratch_path(spark, "runs")
    monitoring.track_runs(
        responses, output_path, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return monitoring.read_runs(spark, output_path)


def stream_dedupe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the offer stream, regardless of how late duplicates arrive."""
    table = DayTable(
        spark,
        new_scratch_path(spark, "offers"),
        offers.STORED_OFFERS_SCHEMA,
        "seen_date",
    )
    offer_stream = stream_table(spark, data_dir, "fare_offers")
    offers.store_offers(
        offer_stream, table, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return table.read().drop("seen_date", "load_id")


def stream_cheapest_offers(
    spark: SparkSession, data_dir: str, run_date: date = defaults.NEXT_PULL
) -> DataFrame:
    """Track the cheapest destination per home airport and weekend as offers arrive."""
    table = SummaryTable(
        spark, new_scratch_path(spark, "cheapest"), offers.CHEAPEST_OFFERS_SCHEMA
    )
    offer_stream = stream_table(spark, data_dir, "fare_offers")
    routes = planned_routes(read_table(spark, data_dir, "route_lists"))
    offers.track_cheapest_offers(
        offer_stream, routes, run_date, table, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return table.read()


def stream_record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each loaded quote that sets a new minimum price for its route."""
    users = read_table(spark, data_dir, "subscribed_users")
    output_path = new_scratch_path(spark, "alerts")
    quotes = stream_table(spark, data_dir, "quote_fact")
    alerts.alert_on_record_lows(
        quotes, users, output_path, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return alerts.read_alerts(spark, output_path)


def stream_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each title's rating count and mean as ratings arrive."""
    totals = SummaryTable(spark, new_scratch_path(spark, "title-totals"), TITLE_TOTALS)
    rating_stream = stream_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    ratings.track_title_ratings(
        rating_stream, movies, totals, new_scratch_path(spark, "stream")
    ).awaitTermination()
    return with_mean_rating(totals.read())
