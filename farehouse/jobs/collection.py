"""Daily fare collection: plan search requests, generate responses and store them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.jobs.staging import StagingArea
from farehouse.operators import offers, responses, searches
from farehouse.sources.day_table import DayTable
from farehouse.sources.landing import JSON_WRITE_OPTIONS
from farehouse.sources.text_files import read_route_lists
from farehouse.sources.warehouse import Warehouse

_REQUEST_KEY_SCHEMA = "home_airport string, destination_airport string, weekend_no int"
_RESPONSES_SCHEMA = f"{schemas.LANDED_FILES}, {_REQUEST_KEY_SCHEMA}, pull_date date"
_OFFER_SCHEMA = f"offer_id bigint, price {schemas.PRICE_TYPE}, local_date date"
_RESPONSE_BODY_SCHEMA = (
    f"search_params struct<{_REQUEST_KEY_SCHEMA}>, data array<struct<{_OFFER_SCHEMA}>>"
)


def plan_daily_requests(
    spark: SparkSession, route_list_path: str, run_date: date
) -> DataFrame:
    """Plan the search requests for ``run_date`` from every entry in a route list file, including duplicates."""
    return searches.plan_requests(
        searches.listed_routes(read_route_lists(spark, route_list_path)), run_date
    )


def collect_quotes(
    route_lists: DataFrame,
    fare_offers: DataFrame,
    run_date: date,
    landing_root: str,
    staging: StagingArea,
) -> None:
    """Generate responses for pending requests, write them to the landing zone as bundles, and stage the day's data.

    The job resumes at the request level, so a partially collected day is never treated as complete.
    """
    landing = DayTable(
        staging.spark,
        landing_root,
        _RESPONSES_SCHEMA,
        "pull_date",
        "json",
        JSON_WRITE_OPTIONS,
    )
    requests_df = searches.plan_requests(searches.planned_routes(route_lists), run_date)
    pending_df = requests_df.join(
        landing.read_days([run_date]), schemas.REQUEST_KEYS, "left_anti"
    )
    responses_df = offers.with_response_bodies(pending_df, fare_offers, run_date)
    landing.append(
        responses_df.withColumns(
            {"file_path": F.col("object_key"), "landed_at": F.current_timestamp()}
        )
    )
    staging.stage(
        landing.read_days([run_date]).withColumnRenamed("file_path", "object_key"),
        run_date,
    )


def read_staged_offers(staging: StagingArea, run_date: date) -> DataFrame:
    """Read the offer staged by :func:`collect_quotes` for each request, with status ``empty`` if there is none."""
    responses_df = responses.evaluate_once(
        staging.read(run_date), "answer", F.from_json("body", _RESPONSE_BODY_SCHEMA)
    )
    status = F.when(F.col("offer").isNotNull(), "ok").otherwise("empty")
    return responses_df.withColumn("offer", F.get("answer.data", 0)).select(
        "answer.search_params.*", "object_key", status.alias("status"), "offer.*"
    )


def land_responses(files: DataFrame, warehouse: Warehouse) -> None:
    """Compact response files, including invalid ones, into the raw table. Already ingested files are skipped."""
    warehouse.raw_responses.append_missing(
        responses.with_request_keys(responses.response_files(files)), "file_path"
    )
