"""Find cheaper fares from airports near a route's origin."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.skew import skew_join
from farehouse.operators.totals import filter_positive_prices
from farehouse.schemas import DESTINATION, ORIGIN, PRICE_TYPE, ROUTE_KEYS
from farehouse.sources.scratch import materialize

EARTH_RADIUS_KM = 6371


def nearby_savings(fares: DataFrame, airports: DataFrame, max_km: float) -> DataFrame:
    """Return routes with a cheaper origin within ``max_km``, with the cheapest such airport and the saving.

    ``fares`` must have one ``quote_price`` per route. Price ties are broken by airport code.
    """
    fares = materialize(
        filter_positive_prices(fares)
        .filter(F.col(ORIGIN) != F.col(DESTINATION))
        .select(*ROUTE_KEYS, "quote_price")
    )
    origins = airports.withColumnRenamed("airport_cd", ORIGIN).join(
        fares.select(ORIGIN).distinct(), ORIGIN
    )
    nearby_fares = fares.toDF("nearby_airport_cd", DESTINATION, "nearby_price")
    return (
        skew_join(fares, _nearby_airport_pairs(origins, max_km), ORIGIN)
        .join(nearby_fares, ["nearby_airport_cd", DESTINATION])
        .filter(F.col("nearby_price") < F.col("quote_price"))
        .groupBy(*ROUTE_KEYS, "quote_price")
        .agg(
            F.min(F.struct("nearby_price", "nearby_airport_cd", "distance_km")).alias(
                "best"
            )
        )
        .select(
            *ROUTE_KEYS,
            "quote_price",
            "best.nearby_airport_cd",
            "best.nearby_price",
            "best.distance_km"
        )
        .withColumn(
            "saving", (F.col("quote_price") - F.col("nearby_price")).cast(PRICE_TYPE)
        )
    )


def _nearby_airport_pairs(origins: DataFrame, max_km: float) -> DataFrame:
    """Return pairs of origins within a great-circle distance of ``max_km``.

    Points are bucketed into a 3D grid with cells ``max_km`` wide and compared only within the same or adjacent
    cells. Unlike a latitude/longitude grid, this needs no special handling at the poles or the antimeridian.
    """
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    point = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    points = materialize(
        origins.dropna(subset=["latitude", "longitude"]).select(
            ORIGIN, point.alias("point")
        )
    )
    cell = [
        F.floor(F.col("point")[axis] * EARTH_RADIUS_KM / max_km) for axis in range(3)
    ]
    neighbor_cells = [
        F.array(*(i + offset for i, offset in zip(cell, offsets)))
        for offsets in product((-1, 0, 1), repeat=3)
    ]
    candidates = points.select(ORIGIN, "point", F.array(*cell)).toDF(
        "nearby_airport_cd", "other", "cube"
    )
    chord = F.sqrt(
        sum((F.col("point")[axis] - F.col("other")[axis]) ** 2 for axis in range(3))
    )
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    return (
        points.withColumn("cube", F.explode(F.array(*neighbor_cells)))
        .join(candidates, "cube")
        .select(ORIGIN, "nearby_airport_cd", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
    )
