"""Round trips and self-transfer trips built from pairs of offers.

A self-join of offers is quadratic on a busy route or hub. Instead, both legs are sorted into one
event sequence by time, and a running minimum finds the cheapest match for each offer.
"""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import dates
from farehouse.operators.offers import fare, weekend_offers
from farehouse.operators.skew import skew_join, with_running_aggregates
from farehouse.schemas import REQUEST_KEYS, SEARCH_ROUTE_KEYS
from farehouse.sources.scratch import materialize

_FIRST_LEG_KEYS = ["home_airport", "via_airport"]
_SECOND_LEG_KEYS = ["via_airport", "destination_airport"]


def find_cheapest_round_trips(
    routes: DataFrame, offers: DataFrame, run_date: date
) -> DataFrame:
    """Return the cheapest pair of a Friday outbound and a later Sunday return flight for each search on ``routes``."""
    day_offset = dates.days_since_friday("local_date")
    is_outbound = day_offset == 0
    origin = F.col("home_airport")
    destination = F.col("destination_airport")
    events = (
        weekend_offers(offers, run_date)
        .filter(day_offset != 1)
        .select(
            F.when(is_outbound, origin).otherwise(destination).alias("home_airport"),
            F.when(is_outbound, destination)
            .otherwise(origin)
            .alias("destination_airport"),
            "weekend_no",
            is_outbound.alias("outbound"),
            F.when(is_outbound, F.col("arrives_at"))
            .otherwise(F.col("departs_at"))
            .alias("at"),
            fare().alias("fare"),
        )
        .dropna(subset="at")
    )
    # Return flights sort first on timestamp ties, so they only match outbound flights that arrive strictly earlier.
    with_running_min = with_running_aggregates(
        skew_join(events, routes, SEARCH_ROUTE_KEYS, "left_semi"),
        REQUEST_KEYS,
        ["at", "outbound"],
        minima={
            "out": F.when(
                F.col("outbound"), F.struct("fare.price", "fare.offer_id", "at")
            )
        },
        sized_by=events,
    )
    trip = F.struct(
        (F.col("out.price") + F.col("fare.price")).alias("total_price"),
        F.col("out.offer_id").alias("outbound_offer_id"),
        F.col("fare.offer_id").alias("return_offer_id"),
        F.floor((F.unix_micros("at") - F.unix_micros("out.at")) / 1_000_000).alias(
            "stay_seconds"
        ),
    )
    return (
        with_running_min.filter(~F.col("outbound") & F.col("out").isNotNull())
        .groupBy(*REQUEST_KEYS)
        .agg(F.min(trip).alias("trip"))
        .select(
            *REQUEST_KEYS,
            "trip.outbound_offer_id",
            "trip.return_offer_id",
            "trip.total_price",
            "trip.stay_seconds",
        )
    )


def self_transfer_trips(
    routes: DataFrame,
    offers: DataFrame,
    run_date: date,
    min_layover: timedelta = timedelta(hours=1),
    max_layover: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the cheapest two-ticket trip and lowest single-ticket price per search. ``routes`` must be distinct."""
    if max_layover <= min_layover:
        raise ValueError("max_layover must be longer than min_layover")
    airports_differ = F.col("home_airport") != F.col("destination_airport")
    required_columns = [
        "offer_id",
        *SEARCH_ROUTE_KEYS,
        "local_date",
        "departs_at",
        "arrives_at",
        "price",
    ]
    flights = materialize(
        offers.filter(airports_differ & F.col("price").isNotNull()).select(
            required_columns
        )
    )
    connecting_routes = _find_connecting_airports(
        routes.filter(airports_differ), flights.select(*SEARCH_ROUTE_KEYS).distinct()
    )

    earliest_departure = dates.micros_after("arrives_at", min_layover)
    first_legs = (
        weekend_offers(flights.dropna(subset="arrives_at"), run_date)
        .withColumnRenamed("destination_airport", "via_airport")
        .groupBy(*_FIRST_LEG_KEYS, "weekend_no", earliest_departure.alias("at"))
        .agg(F.min(fare()).alias("first"))
    )
    window_micros = (max_layover - min_layover) // timedelta(microseconds=1)
    second_legs = (
        flights.filter(
            _is_within_departure_range(
                F.unix_micros("departs_at"), first_legs, window_micros
            )
        )
        .withColumnRenamed("home_airport", "via_airport")
        .groupBy(*_SECOND_LEG_KEYS, F.unix_micros("departs_at").alias("at"))
        .agg(F.min(fare()).alias("second"))
    )
    arrivals = materialize(
        _expand_by_destination(
            first_legs, connecting_routes, second_legs, window_micros
        )
    )
    # Deduplicate timestamps per second-leg route, so the window input doesn't grow with the origins feeding a hub.
    connections = _with_cheapest_connection(
        arrivals.select(*_SECOND_LEG_KEYS, "at").distinct(), second_legs, window_micros
    )
    leg_pairs = arrivals.join(connections, [*_SECOND_LEG_KEYS, "at"])

    trip = F.struct(
        (F.col("first.price") + F.col("second.price")).alias("total_price"),
        F.col("first.offer_id").alias("first_offer_id"),
        F.col("second.offer_id").alias("second_offer_id"),
        "via_airport",
    )
    single_ticket_prices = (
        weekend_offers(flights, run_date)
        .groupBy(*REQUEST_KEYS)
        .agg(F.min("price").alias("single_price"))
    )
    return (
        leg_pairs.groupBy(*REQUEST_KEYS)
        .agg(F.min(trip).alias("trip"))
        .select(
            *REQUEST_KEYS,
            "trip.via_airport",
            "trip.first_offer_id",
            "trip.second_offer_id",
            "trip.total_price",
        )
        .join(single_ticket_prices, REQUEST_KEYS, "left")
    )


def _find_connecting_airports(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per route and ``via_airport`` that connects its origin to its destination.

    Candidates are the neighbours of the lower-degree endpoint, which avoids enumerating all of a
    hub's neighbours for each of its routes.
    """
    origin = F.col("home_airport")
    destination = F.col("destination_airport")
    origin_endpoint = F.struct(origin.alias("airport"), F.lit(True).alias("leaving"))
    destination_endpoint = F.struct(
        destination.alias("airport"), F.lit(False).alias("leaving")
    )
    neighbours = edges.select(
        F.inline(
            F.array(
                F.struct(
                    origin_endpoint.alias("end"), destination.alias("via_airport")
                ),
                F.struct(
                    destination_endpoint.alias("end"), origin.alias("via_airport")
                ),
            )
        )
    )
    endpoints = routes.withColumn(
        "end", F.explode(F.array(origin_endpoint, destination_endpoint))
    )
    min_degree_endpoints = (
        skew_join(endpoints, neighbours.groupBy("end").count(), "end")
        .groupBy(*SEARCH_ROUTE_KEYS)
        .agg(F.min_by("end", F.struct("count", "end")).alias("end"))
    )
    via = F.col("via_airport")
    candidates = skew_join(min_degree_endpoints, neighbours, "end").select(
        *SEARCH_ROUTE_KEYS,
        via,
        F.when(F.col("end.leaving"), via).otherwise(origin).alias("needs_from"),
        F.when(F.col("end.leaving"), destination).otherwise(via).alias("needs_to"),
    )
    join_keys = ["needs_from", "needs_to"]
    return skew_join(candidates, edges.toDF(*join_keys), join_keys, "left_semi").drop(
        *join_keys
    )


def _is_within_departure_range(
    departure: Column, first_legs: DataFrame, window_micros: int
) -> Column:
    """Return whether ``departure`` is in ``[min(at), max(at) + window_micros]`` for any searched weekend."""
    weekend_bounds = (
        first_legs.groupBy("weekend_no").agg(F.min("at"), F.max("at")).collect()
    )
    return reduce(
        or_,
        (
            departure.between(start, end + window_micros)
            for _, start, end in weekend_bounds
        ),
        F.lit(False),
    )


def _expand_by_destination(
    first_legs: DataFrame,
    connecting_routes: DataFrame,
    second_legs: DataFrame,
    window_micros: int,
) -> DataFrame:
    """Return one row per first leg and requested destination with a departure in the same or next time bucket.

    Buckets are collected into one set per leg route before the joins. The date range bounds its size, even on busy routes.
    """
    bucket = _time_bucket(window_micros)
    first_leg_buckets = first_legs.groupBy(*_FIRST_LEG_KEYS).agg(
        F.collect_set(bucket).alias("ready")
    )
    second_leg_buckets = second_legs.groupBy(*_SECOND_LEG_KEYS).agg(
        F.collect_set(bucket).alias("leaving")
    )
    routes_with_buckets = skew_join(
        skew_join(connecting_routes, first_leg_buckets, _FIRST_LEG_KEYS),
        second_leg_buckets,
        _SECOND_LEG_KEYS,
    )
    eligible_buckets = F.concat(
        "leaving", F.transform("leaving", lambda bucket_index: bucket_index - 1)
    )
    candidates = routes_with_buckets.select(
        *connecting_routes.columns,
        F.explode(F.array_intersect("ready", eligible_buckets)).alias("block"),
    )
    return (
        first_legs.withColumn("block", bucket)
        .join(candidates, [*_FIRST_LEG_KEYS, "block"])
        .drop("block")
    )


def _with_cheapest_connection(
    window_starts: DataFrame, departures: DataFrame, window_micros: int
) -> DataFrame:
    """Add ``second``, the cheapest fare on each second-leg route departing in ``[at, at + window_micros]``.

    Time buckets are ``window_micros`` wide, so the range covers a suffix of one bucket and a prefix of the
    next. Each input row is also copied one bucket forward, making both parts running minima within a bucket.
    The output has up to two rows per input row: one for each part that contains a departure.
    """
    event_time = F.col("at")
    bucket_offset = F.col("moved")
    offset_micros = bucket_offset * F.lit(window_micros)
    window_bounds = window_starts.withColumn(
        "moved", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn("at", event_time + offset_micros)
    events = window_bounds.unionByName(departures, allowMissingColumns=True)
    # The bucket is derived from ``at``, so add it after repartitioning to reduce shuffle size.
    events = events.repartition(
        *_SECOND_LEG_KEYS, _time_bucket(window_micros)
    ).withColumn("block", _time_bucket(window_micros))
    bucket_window = Window.partitionBy(*_SECOND_LEG_KEYS, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Departures have a null ``moved`` and sort first on timestamp ties, so both range bounds are inclusive.
    suffix_min = F.min("second").over(
        bucket_window.orderBy(event_time.desc(), bucket_offset)
    )
    prefix_min = F.min("second").over(bucket_window.orderBy(event_time, bucket_offset))
    cheapest = F.when(bucket_offset == 0, suffix_min).when(
        bucket_offset == 1, prefix_min
    )
    return events.select(
        *_SECOND_LEG_KEYS,
        (event_time - offset_micros).alias("at"),
        cheapest.alias("second"),
    ).dropna(subset="second")


def _time_bucket(width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``at``."""
    return F.call_function(
        "div", F.col("at") - F.pmod("at", F.lit(width_micros)), F.lit(width_micros)
    )
