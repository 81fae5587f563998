"""Plan a day's fare searches from the route list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions import dates, names
from farehouse.schemas import PULL_DATE, REQUEST_KEYS, SEARCH_ROUTE_KEYS


def listed_routes(route_lists: DataFrame) -> DataFrame:
    """Return one row per home airport and upper-cased destination, preserving duplicates and blank entries."""
    destinations = F.split(F.upper("destination_airport"), " ")
    return route_lists.filter(
        (F.col("home_airport") != "") & (F.col("destination_airport") != "")
    ).select("home_airport", F.explode(destinations).alias("destination_airport"))


def planned_routes(route_lists: DataFrame) -> DataFrame:
    """Return the distinct routes to search."""
    return listed_routes(route_lists).distinct()


def with_weekends(df: DataFrame, n_weekends: int = dates.WEEKENDS_AHEAD) -> DataFrame:
    """Explode each row over the weekends after its ``pull_date``, adding the weekend number, Friday and Sunday."""
    friday = dates.nth_friday("pull_date", F.col("weekend_no"))
    return df.withColumn(
        "weekend_no", F.explode(F.sequence(F.lit(1), F.lit(n_weekends), F.lit(1)))
    ).withColumns({"date_from": friday, "date_to": F.date_add(friday, 2)})


def plan_requests(
    routes: DataFrame,
    run_date: date,
    n_weekends: int = dates.WEEKENDS_AHEAD,
    url_template: str = names.SEARCH_URL,
) -> DataFrame:
    """Build one request per row of ``routes`` and upcoming weekend, with its URL and response object key."""
    return with_weekends(
        routes.select(F.lit(run_date).alias("pull_date"), *SEARCH_ROUTE_KEYS),
        n_weekends,
    ).withColumns(
        {
            "url": names.search_url(
                *SEARCH_ROUTE_KEYS, "date_from", "date_to", url_template
            ),
            "object_key": names.response_key("pull_date", *REQUEST_KEYS),
        }
    )


def pending_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the requests for which no non-empty response file has landed."""
    landed_keys = files.filter(F.col("body") != "").select(
        F.col("file_path").alias("object_key")
    )
    return requests.join(landed_keys, "object_key", "left_anti").select(
        requests.columns
    )


def weekend_calendar(quotes: DataFrame) -> DataFrame:
    """Return the weekends searched on each pull date, with the quote count for each.

    Departure dates are in UTC, so each weekend includes Monday to cover late Sunday flights.
    """
    departure = dates.departure_date()
    weekend_no = F.when(
        dates.days_since_friday(departure) <= 3,
        dates.weekend_number("pull_date", departure),
    )
    counts = [
        F.sum(F.when(weekend_no == n, F.col("count")).otherwise(0))
        for n in range(1, dates.WEEKENDS_AHEAD + 1)
    ]
    counts_by_pull_date = (
        quotes.groupBy(F.col(PULL_DATE).alias("pull_date"), "date_departure_key")
        .count()
        .groupBy("pull_date")
        .agg(F.array(*counts).alias("counts"))
    )
    return (
        with_weekends(counts_by_pull_date)
        .withColumn("folder_label", names.folder_label("pull_date"))
        .withColumn("n_quotes", F.element_at("counts", F.col("weekend_no")))
        .drop("counts")
    )
