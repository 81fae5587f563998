"""Streaming alerts for record-low quote prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators import alerts
from farehouse.schemas import ROUTE_KEYS
from farehouse.sources.summary_table import SummaryTable
from farehouse.streaming.batches import for_each_batch


def alert_on_record_lows(
    quotes_df: DataFrame,
    subscribers_df: DataFrame,
    alerts_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table with one alert per quote that sets a new low for its route, regardless of batch order.

    A quote that is not a record low can never become one, so the stored lows and the current batch are
    enough to recompute all record lows. An out-of-order batch corrects or retracts the alerts it
    supersedes, and replaying a batch is idempotent.
    """
    lows_table = SummaryTable(
        quotes_df.sparkSession, alerts_path, alerts.RECORD_LOWS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        lows_table.commit(
            alerts.find_record_lows(
                batch_df.union(lows_table.read().select(batch_df.columns)),
                subscribers_df,
            )
        )

    return for_each_batch(
        quotes_df.select("quote_id", *ROUTE_KEYS, "quote_datetime", "quote_price"),
        process_batch,
        checkpoint,
        every,
    )


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read all current alerts."""
    return (
        SummaryTable(spark, alerts_path, alerts.RECORD_LOWS_SCHEMA)
        .read()
        .dropna(subset="previous_low")
    )
