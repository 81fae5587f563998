"""Data collection audits: API errors, schema drift, missing responses and wasted searches."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import documents, names
from farehouse.functions.dates import WEEKENDS_AHEAD
from farehouse.operators.responses import (
    STATUSES,
    validate_responses,
    response_files,
    usable_responses,
    with_document,
)
from farehouse.operators.searches import listed_routes, planned_routes
from farehouse.schemas import ORIGIN, SEARCH_ROUTE_KEYS
from farehouse.sources.scratch import materialize

_API_ERRORS_SCHEMA = "array<struct<param string, errors array<string>>>"
_JSON_OBJECT_SCHEMA = "map<string, variant>"


def api_error_summary(files: DataFrame) -> DataFrame:
    """Count API errors by pull date, parameter and message. Plain-text errors have an empty parameter."""
    document = F.col("document")
    message = documents.value_at(document, "$.message", "string")
    plain_error = F.struct(F.lit("").alias("param"), F.array(message).alias("errors"))
    api_errors = F.coalesce(
        documents.value_at(document, "$.message", _API_ERRORS_SCHEMA),
        F.array(plain_error),
    )
    # Pre-filter to avoid parsing most bodies: a "message" key either appears literally or has a Unicode escape.
    candidates = response_files(files).filter(
        F.col("body").contains("message")
        | F.col("body").contains(r"\u006")
        | F.col("body").contains(r"\u007")
    )
    return (
        with_document(candidates)
        .filter(
            documents.is_non_null(document, "$.message")
            & ~documents.is_non_null(document, "$.data")
        )
        .select("pull_date", "file_path", F.inline(api_errors))
        .select(
            "pull_date", "file_path", "param", F.explode("errors").alias("error_text")
        )
        .dropna(subset="error_text")
        .fillna({"param": ""})
        .groupBy("pull_date", "param", "error_text")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct("file_path").alias("n_files"),
            F.min("file_path").alias("first_file"),
        )
    )


def field_drift(files: DataFrame) -> DataFrame:
    """Count response and itinerary fields by pull date and JSON type to detect schema drift."""
    document = F.col("document")
    itineraries = F.coalesce(
        documents.value_at(document, "$.data", f"array<{_JSON_OBJECT_SCHEMA}>"),
        F.array(),
    )
    objects = F.concat(
        F.array(documents.value_at(document, "$", _JSON_OBJECT_SCHEMA)), itineraries
    )
    scope = F.when(F.col("position") == 0, "response").otherwise("itinerary")
    window = Window.partitionBy("scope", "field_name", "json_type")
    return (
        with_document(response_files(files))
        .select("pull_date", F.posexplode(objects).alias("position", "members"))
        .select(
            "pull_date",
            scope.alias("scope"),
            F.explode("members").alias("field_name", "value"),
        )
        .groupBy(
            "pull_date",
            "scope",
            "field_name",
            documents.json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("n_values"))
        .withColumns(
            {
                "first_seen": F.min("pull_date").over(window),
                "last_seen": F.max("pull_date").over(window),
            }
        )
    )


def collection_coverage(route_lists: DataFrame, files: DataFrame) -> DataFrame:
    """Count planned searches by response status, including missing responses, per pull date and home airport."""
    routes = planned_routes(route_lists)
    responses = materialize(_response_statuses(files))
    matched = responses.join(
        routes.withColumn("route_label", names.route_label(*SEARCH_ROUTE_KEYS)),
        "route_label",
    )
    # The search plan is the same every day, so aggregate per home airport before exploding by date.
    pull_dates = responses.agg(F.collect_set("pull_date")).scalar()
    planned = (
        routes.groupBy("home_airport")
        .agg((F.count("*") * WEEKENDS_AHEAD).alias("n_planned"))
        .withColumn("days", pull_dates)
        .select(F.explode("days").alias("pull_date"), "home_airport", "n_planned")
    )
    return (
        planned.unionByName(matched, allowMissingColumns=True)
        .groupBy("pull_date", "home_airport")
        .agg(
            F.max("n_planned").alias("n_planned"),
            *(
                F.count_if(F.col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ),
            (F.max("n_planned") - F.count("status")).alias("n_missing"),
        )
    )


def audit_route_lists(route_lists: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each listed route with a ``verdict`` stating whether its searches are wasted, and why."""
    status_counts = (
        _response_statuses(files)
        .groupBy("route_label")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.col("status") == "ok").alias("n_ok"),
            F.count_if(F.col("status") == "api_error").alias("n_refused"),
        )
    )
    verdict = (
        F.when(F.col("destination_airport") == "", "blank")
        .when(F.col("destination_airport") == F.upper("home_airport"), "same_place")
        .when(F.col("times_listed") > 1, "repeated")
        .when(F.col("n_files") == 0, "unsearched")
        .when(F.col("n_refused") == F.col("n_files"), "refused")
        .when(F.col("n_ok") == 0, "no_fares")
        .otherwise("fine")
    )
    return (
        listed_routes(route_lists)
        .groupBy(*SEARCH_ROUTE_KEYS)
        .agg(F.count("*").alias("times_listed"))
        .withColumn("route_label", names.route_label(*SEARCH_ROUTE_KEYS))
        .join(status_counts, "route_label", "left")
        .fillna(0, ["n_files", "n_ok"])
        .select(
            *SEARCH_ROUTE_KEYS,
            "times_listed",
            "n_files",
            "n_ok",
            verdict.alias("verdict"),
        )
    )


def searched_code_airports(files: DataFrame) -> DataFrame:
    """Count quotes by searched home code and actual origin airport, which differ for city codes.

    ``n_overnight`` counts flights that cross midnight in the origin's time zone, excluding those without
    a local departure time.
    """
    departure_local, departure_utc, arrival_utc = (
        F.col("itinerary")[field].cast("double")
        for field in ("dTime", "dTimeUTC", "aTimeUTC")
    )
    day_seconds = timedelta(days=1).total_seconds()
    return (
        usable_responses(validate_responses(files))
        .withColumns(names.parse_request_key(F.col("file_path")))
        .dropna(subset="home_airport")
        .groupBy("home_airport", F.col("itinerary.flyFrom").alias(ORIGIN))
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("itinerary.price").alias("min_price"),
            F.count_if(
                F.pmod(departure_local, day_seconds) + (arrival_utc - departure_utc)
                >= day_seconds
            ).alias("n_overnight"),
        )
    )


def _response_statuses(files: DataFrame) -> DataFrame:
    """Return each response's pull date, route label and status. Paths are unique, so a label has few rows per day."""
    label = names.parse_route_label(F.col("file_path"))
    return validate_responses(files).select(
        "pull_date", label.alias("route_label"), "status"
    )
