"""Single-source shortest paths between airports, by price or by arrival time.

Both searches run one join and one partial aggregation per hop and iterate until convergence, with
no hop limit. State is materialized to shared storage to truncate lineage.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.dates import micros_after
from farehouse.operators.totals import filter_positive_prices
from farehouse.schemas import DESTINATION, ORIGIN, PRICE_TOTAL_TYPE
from farehouse.sources.scratch import delete_materialized, materialize


def cheapest_paths(quotes: DataFrame, start: str) -> DataFrame:
    """Find the cheapest path from ``start`` to each reachable airport, using each route's all-time minimum fare.

    Ties are broken by fewest hops, then by ascending ``previous_airport_cd``.
    """
    edges = (
        filter_positive_prices(quotes)
        .groupBy(F.col(ORIGIN).alias("source"), F.col(DESTINATION).alias("target"))
        .agg(F.min("quote_price").alias("price"))
    )

    def add_hop(total_price: Column, hops: Column) -> Column:
        return F.struct(
            (total_price + F.col("price")).cast(PRICE_TOTAL_TYPE).alias("total_price"),
            (hops + 1).alias("hops"),
            F.col("source").alias("previous_airport_cd"),
        )

    return _propagate_min_labels(
        edges,
        start,
        add_hop(F.lit(0), F.lit(0)),
        lambda label: add_hop(label.total_price, label.hops),
    )


def earliest_arrivals(
    offers: DataFrame,
    start: str,
    earliest_departure: datetime,
    min_connection: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find the earliest arrival at each airport reachable from ``start``, and whether it requires a transfer."""
    departs_at = F.col("departs_at")
    arrives_at = F.col("arrives_at")
    edges = (
        offers.filter((departs_at >= earliest_departure) & (arrives_at > departs_at))
        .groupBy(
            F.col("home_airport").alias("source"),
            F.col("destination_airport").alias("target"),
            departs_at,
        )
        .agg(F.min(arrives_at).alias("arrives_at"))
    )

    def build_label(needs_transfer: bool) -> Column:
        return F.struct(arrives_at, F.lit(needs_transfer).alias("needs_transfer"))

    def extend_label(label: Column) -> Column:
        return F.when(
            F.unix_micros(departs_at) >= micros_after(label.arrives_at, min_connection),
            build_label(True),
        )

    return _propagate_min_labels(edges, start, build_label(False), extend_label)


def _propagate_min_labels(
    edges: DataFrame,
    start: str,
    initial_label: Column,
    extend: Callable[[Column], Column],
) -> DataFrame:
    """Propagate minimum labels Bellman-Ford style, relaxing edges only from airports whose label improved.

    ``initial_label`` labels the target of an edge leaving ``start``. For any other edge, ``extend`` derives
    the target's label from the source's label, returning null if the edge cannot be traversed.
    """
    edges = materialize(edges.filter(F.col("target") != start))
    best = _min_label_per_airport(
        _candidate_labels(edges.filter(F.col("source") == start), initial_label)
    )
    while not (frontier := best.filter("improved")).isEmpty():
        candidates = _candidate_labels(
            edges.join(frontier, F.col("source") == F.col("airport_cd")),
            extend(F.col("label")),
        )
        previous_best = best
        best = _min_label_per_airport(
            best.withColumn("improved", F.lit(False)).unionByName(candidates)
        )
        delete_materialized(previous_best)
    delete_materialized(edges)
    return best.select("airport_cd", "label.*")


def _candidate_labels(edges: DataFrame, label: Column) -> DataFrame:
    return (
        edges.select("target", label, F.lit(True))
        .toDF("airport_cd", "label", "improved")
        .dropna(subset="label")
    )


def _min_label_per_airport(labels: DataFrame) -> DataFrame:
    # Ties keep the existing label, because improved=False sorts first.
    min_label = F.min(F.struct("label", "improved")).alias("winner")
    return materialize(
        labels.groupBy("airport_cd").agg(min_label).select("airport_cd", "winner.*")
    )
