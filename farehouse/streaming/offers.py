"""Streaming ingestion of an offer feed with duplicate and late-arriving rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.dates import utc_date
from farehouse.operators.offers import is_direct, weekend_offers
from farehouse.operators.skew import skew_join
from farehouse.schemas import PRICE_TYPE, SEARCH_ROUTE_KEYS
from farehouse.sources.dataset import conform_to_schema
from farehouse.sources.day_table import DayTable, collect_distinct_dates
from farehouse.sources.scratch import cached
from farehouse.sources.summary_table import SummaryTable
from farehouse.streaming.batches import for_each_batch

STORED_OFFERS_SCHEMA = f"""
    offer_id bigint, home_airport string, destination_airport string, local_date date, price {PRICE_TYPE},
    direct_flight boolean, seen_at timestamp, seen_date date, load_id string
"""
CHEAPEST_OFFERS_SCHEMA = f"""
    home_airport string, weekend_no int, offer_id bigint, destination_airport string, price {PRICE_TYPE}, n_offers bigint
"""


def store_offers(
    offers: DataFrame, table: DayTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated offers to a :data:`STORED_OFFERS_SCHEMA` table partitioned by ``seen_date``.

    Offers are deduplicated against the target table, so no streaming state accumulates. Duplicates have
    the same ``seen_at``, so each micro-batch is compared only with its own date partitions and ID range.
    """
    table.create()
    return for_each_batch(
        offers,
        lambda batch_df, load_id: _append_new_offers(batch_df, load_id, table),
        checkpoint,
        every,
    )


def track_cheapest_offers(
    offers: DataFrame,
    routes: DataFrame,
    run_date: date,
    table: SummaryTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the cheapest offer and offer count on ``routes`` per home airport and weekend.

    Offers are first deduplicated as in :func:`store_offers`, into a staging table under the checkpoint
    directory. Only offers first seen in the current micro-batch are then merged into ``table``, which
    uses :data:`CHEAPEST_OFFERS_SCHEMA`.
    """
    staging_table = DayTable(
        table.spark, f"{checkpoint}/counted_offers", STORED_OFFERS_SCHEMA, "seen_date"
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        _append_new_offers(
            skew_join(batch_df, routes, SEARCH_ROUTE_KEYS, "left_semi"),
            load_id,
            staging_table,
        )
        batch_dates = collect_distinct_dates(
            batch_df.withColumn("seen_date", utc_date("seen_at")), "seen_date"
        )
        new_offers = weekend_offers(
            staging_table.read_days(batch_dates).filter(F.col("load_id") == load_id),
            run_date,
        )
        new_offers = new_offers.withColumn("n_offers", F.lit(1))
        table.apply_once(
            load_id,
            lambda existing_df: _aggregate_cheapest_offers(
                existing_df.unionByName(new_offers.select(existing_df.columns))
            ),
        )

    return for_each_batch(
        weekend_offers(offers, run_date), process_batch, checkpoint, every
    )


def _append_new_offers(batch_df: DataFrame, load_id: str, table: DayTable) -> None:
    derived_columns = {
        "direct_flight": is_direct(F.array_size("legs")),
        "seen_date": utc_date("seen_at"),
        "load_id": F.lit(load_id),
    }
    with cached(
        conform_to_schema(
            batch_df.withColumns(derived_columns), STORED_OFFERS_SCHEMA
        ).distinct()
    ) as deduplicated_df:
        table.append_missing(deduplicated_df, "offer_id")


def _aggregate_cheapest_offers(candidates: DataFrame) -> DataFrame:
    cheapest_offer = F.min(F.struct("price", "offer_id", "destination_airport"))
    return (
        candidates.groupBy("home_airport", "weekend_no")
        .agg(cheapest_offer.alias("best"), F.sum("n_offers").alias("n_offers"))
        .select(
            "home_airport",
            "weekend_no",
            "best.offer_id",
            "best.destination_airport",
            "best.price",
            "n_offers",
        )
    )
