"""Search URLs and object keys for responses and payloads.

Response keys have the form ``dd-MM-yyyy/HOME_DEST_N.json``: pull date, airport codes and weekend number.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.dates import WEEKENDS_AHEAD
from farehouse.functions.text import null_if_empty

# Requests only the cheapest itinerary from the fare API. Placeholders: home, destination, start date, end date.
SEARCH_URL = (
    "https://api.fares.example/flights?flyFrom=%s&to=%s&dateFrom=%s&dateTo=%s"
    "&partner=demo&v=3&sort=price&limit=1&asc=1"
)

_RESPONSE_PATH = r"\A\d\d-\d\d-(?!0000)\d{4}/[^/]*\.json\z"
_REQUEST_NAME = rf"\A[^_]*_[^_]*_[1-{WEEKENDS_AHEAD}]\.json\z"
_ROUTE_LABEL = rf"(?s)\A(.*)_[1-{WEEKENDS_AHEAD}]\.json\z"


def search_url(
    home: str, destination: str, start: str, end: str, template: str = SEARCH_URL
) -> Column:
    """Build the URL for a fare search. Airport codes are not URL-encoded."""
    return F.format_string(
        template,
        home,
        destination,
        *(F.date_format(d, "dd/MM/yyyy") for d in (start, end)),
    )


def day_folder(day: date) -> str:
    """Return the directory name for a pull date."""
    return day.strftime("%d-%m-%Y")


def payload_folder(day: date) -> str:
    """Return the directory for a day's published payloads."""
    return f"deals/{day_folder(day)}"


def folder_label(day: Column | str) -> Column:
    """Format a date column as a directory name, matching :func:`day_folder`."""
    return F.date_format(day, "dd-MM-yyyy")


def route_label(home: Column | str, destination: Column | str) -> Column:
    """Build the ``HOME_DEST`` part of a response file name."""
    return F.concat(home, F.lit("_"), destination)


def response_key(
    day: Column | str, home: str, destination: str, weekend_no: str
) -> Column:
    """Build the object key for a search response."""
    route = route_label(home, destination)
    return F.concat(
        folder_label(day), F.lit("/"), route, F.lit("_"), weekend_no, F.lit(".json")
    )


def payload_key(day: Column | str, user_id: Column | str) -> Column:
    """Build the object key for a subscriber's daily deals payload."""
    return F.concat(
        F.lit("deals/"), folder_label(day), F.lit("/deal_"), user_id, F.lit(".json")
    )


def parse_pull_date(path: Column) -> Column:
    """Parse the pull date from a response's directory name; return null if ``path`` is not a response path."""
    iso_date = F.concat_ws("-", path.substr(7, 4), path.substr(4, 2), path.substr(1, 2))
    return F.when(path.rlike(_RESPONSE_PATH), iso_date.try_cast("date"))


def parse_route_label(path: Column) -> Column:
    """Parse the :func:`route_label` from a response path; return null if there is no weekend number suffix."""
    return null_if_empty(
        F.regexp_extract(F.substring_index(path, "/", -1), _ROUTE_LABEL, 1)
    )


def parse_request_key(path: Column) -> dict[str, Column]:
    """Parse a response path into named request key columns. All are null if the file name is malformed."""
    file_name = F.substring_index(path, "/", -1)
    parts = F.when(file_name.rlike(_REQUEST_NAME), F.split(file_name, "_"))
    return {
        "home_airport": parts[0],
        "destination_airport": parts[1],
        "weekend_no": parts[2].substr(1, 1).cast("int"),
    }
