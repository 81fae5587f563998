"""Tests for validating responses and loading them into the price history."""

import json
from datetime import date
from decimal import Decimal

import pytest

from farehouse import schemas
from farehouse.operators import responses
from tests.support import (
    answer,
    parse_utc,
    itinerary,
    make_landed_file,
    collect_sorted_rows,
    table,
)

DAY = date(2024, 2, 29)
VALID_RESPONSE = answer(itinerary())

# The invalid response bodies are synthetic.
CLASSIFICATION_CASES = [
    (VALID_RESPONSE, "ok", True),
    (answer(itinerary() | {"route": []}, "junk"), "ok", True),
    (json.dumps({"data": [itinerary()], "message": "note"}), "ok", False),
    (answer(), "empty", True),
    ('{"data": [], "message": "note"}', "empty", False),
    ('{"message": [{"param": "to", "errors": ["Unknown place"]}]}', "api_error", False),
    ('{"message": false, "data": null}', "api_error", False),
    ('{"message": "no search_id given"}', "api_error", True),
    ('{"message": "note", "data": {}}', "incomplete", False),
    ('{"message": null}', "incomplete", False),
    (answer(itinerary(price=None)), "incomplete", True),
    (answer(itinerary(price="50")), "incomplete", True),
    (answer(itinerary(price=1e30)), "incomplete", True),
    (answer(itinerary(flyTo=7)), "incomplete", True),
    (answer(itinerary(aTimeUTC=1.5)), "incomplete", True),
    (answer(itinerary(dTimeUTC=2**62)), "incomplete", True),
    (answer(None, itinerary()), "incomplete", True),
    (VALID_RESPONSE + VALID_RESPONSE, "malformed", True),
    (VALID_RESPONSE[:-1], "malformed", True),
    (f"[{VALID_RESPONSE}]", "malformed", True),
    ("<html>Bad gateway</html>", "malformed", False),
]


def files(spark, **bodies_by_day):
    """Build a DataFrame of landed files from keyword arguments such as ``feb29=[body, body]``."""
    rows = [
        make_landed_file(f"{day[3:]}-02-2024/BOS_D{n}_1.json", body)
        for day, bodies in bodies_by_day.items()
        for n, body in enumerate(bodies)
    ]
    return table(spark, rows, schemas.LANDED_FILES)


def read_daily_prices(warehouse):
    stored_rows = collect_sorted_rows(
        warehouse.quotes.read(), schemas.PULL_DATE, "quote_price"
    )
    return sorted((pull_date.day, int(price)) for pull_date, price in stored_rows)


def test_classifies_response_status(spark):
    validated = responses.validate_responses(
        files(spark, feb29=["", *(body for body, _, _ in CLASSIFICATION_CASES)])
    )
    assert sorted(
        collect_sorted_rows(validated, "body", "status", "healthy")
    ) == sorted(CLASSIFICATION_CASES)


def test_string_over_parser_limit_does_not_affect_other_fields(spark):
    oversized = '"quoted" ' * 1000 + "x" * 20_000_000
    bodies = [
        answer(itinerary(note=oversized)),
        answer(itinerary(deep_link=oversized)),
        answer(itinerary(note=oversized))[:-9],
    ]
    validated = responses.validate_responses(files(spark, feb29=bodies))
    assert [
        status for _, status in collect_sorted_rows(validated, "file_path", "status")
    ] == ["ok", "incomplete", "malformed"]


def test_quote_uses_actual_route_and_dates_of_first_itinerary(spark):
    overnight = itinerary("EWR-IAD", 99.995, aTimeUTC=1709600400) | {"route": [{}, {}]}
    validated = responses.validate_responses(
        files(spark, feb29=[answer(overnight, itinerary(price=1))])
    )
    link = "https://book.example/EWR-IAD"
    default_quote_time = parse_utc("2024-02-29 06:00")
    assert collect_sorted_rows(
        responses.to_quotes(validated).drop(*schemas.DELIVERY_KEYS)
    ) == [
        (
            "EWR",
            "IAD",
            20240304,
            20240304,
            20240305,
            Decimal(100),
            False,
            default_quote_time,
            DAY,
            link,
        )
    ]
    assert collect_sorted_rows(
        responses.to_quotes(validated, parse_utc("2024-03-02 09:30")), "quote_datetime"
    ) == [(parse_utc("2024-03-02 09:30"),)]
