"""Subscriber digests, payloads and mailing list queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs import staging, upkeep
from farehouse.operators import digest, payloads, subscribers
from farehouse.operators.deals import compute_deals, pulled_on
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table
from farehouse.sources.scratch import new_scratch_path
from farehouse.sources.warehouse import Warehouse


def subscriber_digest(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each subscriber's top three deals with the run date's booking links."""
    users, quotes = _read_users_and_quotes(spark, data_dir)
    return digest.subscriber_digest(
        users, compute_deals(quotes, run_date), pulled_on(quotes, run_date)
    )


def column_layout_payloads(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Serialize each subscriber's digest as one column-oriented JSON document."""
    users, quotes = _read_users_and_quotes(spark, data_dir)
    return payloads.column_layout_payloads(
        users, _compute_deals_by_home(quotes, run_date)
    ).drop("parses")


def stage_payloads(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Validate each subscriber's payload and stage it under its object key."""
    users, quotes = _read_users_and_quotes(spark, data_dir)
    staging_area = staging.StagingArea(spark, new_scratch_path(spark, "staging"))
    staging.stage_payloads(
        users, _compute_deals_by_home(quotes, run_date), staging_area, run_date
    )
    return staging_area.read(run_date)


def city_digest(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return each subscriber's top deals, matching on their normalized home airport or city code."""
    users, quotes = _read_users_and_quotes(spark, data_dir)
    city_airports = digest.city_airports(read_table(spark, data_dir, "raw_responses"))
    return digest.city_digest(users, compute_deals(quotes, run_date), city_airports)


def weekly_newsletter(
    spark: SparkSession, data_dir: str, week_start: date = defaults.NEWSLETTER_WEEK
) -> DataFrame:
    """Return each subscriber's top three fares of the week for trips departing after that week."""
    return digest.weekly_newsletter(
        *_read_users_and_quotes(spark, data_dir), week_start
    )


def clean_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate subscribers by email, keeping the latest sign-up, and quarantine invalid addresses."""
    return upkeep.clean_mailing_list(
        read_table(spark, data_dir, "subscribed_users"), Warehouse.scratch(spark)
    )


def subscriber_coverage(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Count subscribers and deals per home airport, reporting the reason when there are no deals."""
    users, quotes = _read_users_and_quotes(spark, data_dir)
    route_lists = read_table(spark, data_dir, "route_lists")
    return subscribers.subscriber_coverage(
        users, route_lists, compute_deals(quotes, run_date)
    )


def _read_users_and_quotes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subscribed_users"), read_table(
        spark, data_dir, "quote_fact"
    )


def _compute_deals_by_home(quotes: DataFrame, run_date: date) -> DataFrame:
    return payloads.deals_by_home(
        digest.best_deals(compute_deals(quotes, run_date)), pulled_on(quotes, run_date)
    )
