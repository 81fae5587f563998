"""Validate fare service responses and convert the valid ones to quotes."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import dates, documents, names
from farehouse.operators.offers import is_direct
from farehouse.schemas import DELIVERY_KEYS, DESTINATION, ORIGIN, PRICE_TYPE, PULL_DATE

STATUSES = ("ok", "empty", "api_error", "incomplete", "malformed")

# Default load time, as an offset from midnight UTC on the pull date.
SCHEDULED_LOAD_OFFSET = timedelta(hours=6)

# Fields read from the first itinerary to build a quote. Only the leg count is needed from ``route``.
_QUOTED_ITINERARY_SCHEMA = f"""
    flyFrom string, flyTo string, cityCodeFrom string, dTimeUTC bigint, aTimeUTC bigint, price {PRICE_TYPE},
    dTime bigint, deep_link string, route array<struct<>>
"""


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column via a generator, which, unlike a projection, is never inlined into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expression)))


def filter_day_folder(files: DataFrame, day: date) -> DataFrame:
    """Keep the files under one day's folder, using a predicate that is pushed down to the scan."""
    return files.filter(F.col("file_path").startswith(f"{names.day_folder(day)}/"))


def response_files(files: DataFrame) -> DataFrame:
    """Keep non-empty ``.json`` files located directly in a day's folder, and add that day as ``pull_date``."""
    dated_files = files.withColumn(
        "pull_date", names.parse_pull_date(F.col("file_path"))
    )
    return dated_files.filter(F.col("pull_date").isNotNull() & (F.col("body") != ""))


def with_request_keys(responses: DataFrame) -> DataFrame:
    """Add each response's request keys and flag responses that landed after their pull date as ``late``."""
    is_late = dates.utc_date("landed_at") > F.col("pull_date")
    return responses.withColumns(
        {**names.parse_request_key(F.col("file_path")), "late": is_late}
    )


def with_document(files: DataFrame) -> DataFrame:
    """Add the parsed body as ``document``, null unless it is exactly one JSON document."""
    return evaluate_once(files, "document", documents.parse_document(F.col("body")))


def is_healthy() -> Column:
    """Return whether the body contains ``search_id``, which shows the service was up even if the body is invalid."""
    return F.col("body").contains("search_id")


def validate_responses(files: DataFrame) -> DataFrame:
    """Keep the response files and add ``pull_date``, ``status``, ``healthy`` and the first ``itinerary``.

    The status is ``malformed`` if the body isn't a single JSON object, ``api_error`` if the service returned
    an error, ``empty`` if it found no flights, ``ok`` if the first itinerary has all required fields, and
    ``incomplete`` otherwise.
    """
    document = F.col("document")
    itinerary = F.col("itinerary")
    is_complete = dates.from_epoch(itinerary.dTimeUTC).isNotNull()
    for field in ("flyFrom", "flyTo", "aTimeUTC", "price", "deep_link", "route"):
        is_complete &= itinerary[field].isNotNull()
    status = (
        F.when(is_complete, "ok")
        .when(~documents.is_object(document), "malformed")
        .when(
            documents.is_non_null(document, "$.message")
            & ~documents.is_non_null(document, "$.data"),
            "api_error",
        )
        .when(documents.array_length(document, "$.data") == 0, "empty")
        .otherwise("incomplete")
    )
    parsed = with_document(response_files(files))
    parsed = evaluate_once(
        parsed,
        "itinerary",
        documents.value_at(document, "$.data[0]", _QUOTED_ITINERARY_SCHEMA),
    )
    landed_micros = F.coalesce(F.unix_micros("landed_at"), F.lit(0))
    return parsed.withColumns(
        {"status": status, "healthy": is_healthy(), "landed_micros": landed_micros}
    ).drop("document")


def usable_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return responses.filter(F.col("status") == "ok")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation, as quarantine rows."""
    return responses.filter(F.col("status") != "ok").select(
        *DELIVERY_KEYS, "pull_date", "status", "healthy", "body"
    )


def to_quotes(responses: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Convert each response that passed validation to a quote, without assigning an ID.

    Fares are one-way, so the history's ``date_return_key`` repeats the departure date; the arrival
    date is provided separately as ``date_arrival_key``.
    """
    itinerary = F.col("itinerary")
    departure_key, arrival_key = (
        dates.to_date_key(dates.utc_date(dates.from_epoch(itinerary[field])))
        for field in ("dTimeUTC", "aTimeUTC")
    )
    scheduled_at = F.timestamp_millis(
        dates.midnight_millis("pull_date")
        + SCHEDULED_LOAD_OFFSET // timedelta(milliseconds=1)
    )
    return usable_responses(responses).select(
        *DELIVERY_KEYS,
        itinerary.flyFrom.alias(ORIGIN),
        itinerary.flyTo.alias(DESTINATION),
        departure_key.alias("date_departure_key"),
        departure_key.alias("date_return_key"),
        arrival_key.alias("date_arrival_key"),
        itinerary.price.alias("quote_price"),
        is_direct(F.array_size(itinerary.route)).alias("direct_flight"),
        (F.lit(loaded_at) if loaded_at else scheduled_at).alias("quote_datetime"),
        F.col("pull_date").alias(PULL_DATE),
        itinerary.deep_link.alias("deep_link"),
    )
