"""Extract response data that the daily load omits: additional itineraries, legs, airports and bag fees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import dates, documents
from farehouse.operators.responses import response_files
from farehouse.schemas import PRICE_TYPE

_ITINERARY_SCHEMA = f"""
    flyFrom string, flyTo string, dTimeUTC bigint, aTimeUTC bigint, dTime bigint, price {PRICE_TYPE},
    duration struct<total bigint>, availability struct<seats int>, route array<struct<>>
"""
_FLIGHTS_SCHEMA = """
    route array<struct<flyFrom string, flyTo string, airline string, flight_no int, dTimeUTC bigint, aTimeUTC bigint>>
"""
_PLACES_SCHEMA = """
    route array<struct<
        flyFrom string, cityCodeFrom string, cityFrom string, latFrom double, lngFrom double,
        flyTo string, cityCodeTo string, cityTo string, latTo double, lngTo double>>
"""
# Keep extra precision so the fare and bag fee are summed before rounding to cents.
_BAG_FARE_SCHEMA = "flyFrom string, flyTo string, price decimal(18,8), bags_price struct<`1` decimal(18,8)>"


def explode_itineraries(files: DataFrame, schema: str) -> DataFrame:
    """Explode responses into one row per itinerary, with its 1-based position and the fields in ``schema``."""
    itineraries = documents.value_at(
        documents.parse_document(F.col("body")), "$.data", f"array<struct<{schema}>>"
    )
    return (
        response_files(files)
        .select(
            "file_path",
            "pull_date",
            F.posexplode(itineraries).alias("position", "itinerary"),
        )
        .select(
            "file_path",
            "pull_date",
            (F.col("position") + 1).alias("itinerary_no"),
            "itinerary.*",
        )
    )


def flatten_itineraries(files: DataFrame) -> DataFrame:
    """Flatten each itinerary into a typed row. A missing or mistyped value nulls only its own column."""
    return explode_itineraries(files, _ITINERARY_SCHEMA).select(
        "file_path",
        "itinerary_no",
        F.col("flyFrom").alias("fly_from"),
        F.col("flyTo").alias("fly_to"),
        dates.from_epoch(F.col("dTimeUTC")).alias("departs_at"),
        dates.from_epoch(F.col("aTimeUTC")).alias("arrives_at"),
        dates.utc_date(dates.from_epoch(F.col("dTime"))).alias("local_date"),
        "price",
        F.col("duration.total").alias("duration_seconds"),
        "availability.seats",
        F.array_size("route").alias("n_legs"),
    )


def flatten_legs(files: DataFrame) -> DataFrame:
    """Return one row per itinerary leg, with the layover since the previous leg."""
    legs = F.col("route")

    def parse_leg(leg: Column, position: Column) -> Column:
        departs_at = dates.from_epoch(leg.dTimeUTC)
        previous_arrival = dates.from_epoch(F.get(legs, position - 1).aTimeUTC)
        return F.struct(
            (position + 1).alias("leg_no"),
            leg.flyFrom.alias("fly_from"),
            leg.flyTo.alias("fly_to"),
            leg.airline.alias("airline"),
            leg.flight_no.alias("flight_no"),
            departs_at.alias("departs_at"),
            dates.from_epoch(leg.aTimeUTC).alias("arrives_at"),
            (F.unix_seconds(departs_at) - F.unix_seconds(previous_arrival)).alias(
                "layover_seconds"
            ),
        )

    return explode_itineraries(files, _FLIGHTS_SCHEMA).select(
        "file_path", "itinerary_no", F.inline(F.transform(legs, parse_leg))
    )


def airport_directory(files: DataFrame) -> DataFrame:
    """Return each airport referenced by a leg, with its most frequent city code, city and coordinates."""
    endpoints = [
        F.struct(
            F.col(f"fly{suffix}").alias("airport_cd"),
            F.col(f"cityCode{suffix}").alias("city_code"),
            F.col(f"city{suffix}").alias("city"),
            F.col(f"lat{suffix}").alias("latitude"),
            F.col(f"lng{suffix}").alias("longitude"),
        )
        for suffix in ("From", "To")
    ]
    mentions = (
        explode_itineraries(files, _PLACES_SCHEMA)
        .select(F.inline("route"))
        .select(F.inline(F.array(*endpoints)))
    )
    column_groups = [["city_code"], ["city"], ["latitude", "longitude"]]
    value_counts = (
        mentions.dropna(subset="airport_cd")
        .groupingSets(
            [["airport_cd", *columns] for columns in column_groups], *mentions.columns
        )
        .count()
    )

    def get_mode(columns: list[str]) -> Column:
        is_candidate = F.col(columns[0]).isNotNull() & F.col(columns[-1]).isNotNull()
        return F.min(F.when(is_candidate, F.struct(-F.col("count"), *columns)))

    return value_counts.groupBy("airport_cd").agg(
        *(
            get_mode(columns)[name].alias(name)
            for columns in column_groups
            for name in columns
        ),
        (F.sum("count") / len(column_groups)).cast("bigint").alias("n_mentions"),
    )


def fares_with_bag(files: DataFrame) -> DataFrame:
    """Compute the minimum fare per pull date and route, with and without one checked bag."""
    return (
        explode_itineraries(files, _BAG_FARE_SCHEMA)
        .dropna(subset=["flyFrom", "flyTo", "price"])
        .groupBy(
            "pull_date",
            F.col("flyFrom").alias("fly_from"),
            F.col("flyTo").alias("fly_to"),
        )
        .agg(
            F.count("*").alias("n_itineraries"),
            F.min("price").try_cast(PRICE_TYPE).alias("bare_price"),
            F.min(F.col("price") + F.col("bags_price")["1"])
            .try_cast(PRICE_TYPE)
            .alias("price_with_bag"),
        )
    )
