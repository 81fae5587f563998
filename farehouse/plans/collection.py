"""Queries that plan searches and reconcile them with landed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs import collection
from farehouse.jobs.staging import StagingArea
from farehouse.operators import collection_audit, searches
from farehouse.operators.responses import filter_day_folder
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table
from farehouse.sources.scratch import new_scratch_path


def collect_quotes(
    spark: SparkSession, data_dir: str, run_date: date = defaults.NEXT_PULL
) -> DataFrame:
    """Match each search for ``run_date`` to its cheapest offer, then land and stage the responses."""
    route_lists = read_table(spark, data_dir, "route_lists")
    offers = read_table(spark, data_dir, "fare_offers")
    staging = StagingArea(spark, new_scratch_path(spark, "staging"))
    collection.collect_quotes(
        route_lists, offers, run_date, new_scratch_path(spark, "landing"), staging
    )
    return collection.read_staged_offers(staging, run_date)


def pending_requests(
    spark: SparkSession, data_dir: str, run_date: date = defaults.LAST_LANDED_PULL
) -> DataFrame:
    """List the search requests for ``run_date`` that have no landed response."""
    route_lists, raw_responses = _read_route_lists_and_responses(spark, data_dir)
    planned_requests = searches.plan_requests(
        searches.planned_routes(route_lists), run_date
    )
    return searches.pending_requests(
        planned_requests, filter_day_folder(raw_responses, run_date)
    ).drop("url")


def weekend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the four weekends searched on each pull date, with their quote counts."""
    return searches.weekend_calendar(read_table(spark, data_dir, "quote_fact"))


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planned searches by response status per pull date and home airport, to detect incomplete pulls."""
    return collection_audit.collection_coverage(
        *_read_route_lists_and_responses(spark, data_dir)
    )


def audit_route_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag route list entries that generate searches but return no fares."""
    return collection_audit.audit_route_lists(
        *_read_route_lists_and_responses(spark, data_dir)
    )


def searched_code_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actual origin airports for each searched home airport code, with counts of flights crossing local midnight."""
    return collection_audit.searched_code_airports(
        read_table(spark, data_dir, "raw_responses")
    )


def _read_route_lists_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "route_lists"), read_table(
        spark, data_dir, "raw_responses"
    )
