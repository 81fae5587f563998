"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farehouse.session import configure


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, load_id)`` for each micro-batch. A replayed batch keeps its ``load_id``.

    With a trigger interval such as ``every="1 minute"``, the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """
    sc = configure(stream_df.sparkSession).sparkContext

    def process_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}#{batch_id}"
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.foreachBatch(process_with_load_id).start()


def interval_seconds(spark: SparkSession, every: str) -> float:
    """Convert a trigger interval, such as ``"5 minutes"``, to seconds."""
    return (
        spark.sql(
            "SELECT unix_millis(timestamp_millis(0) + CAST(? AS INTERVAL))", [every]
        ).first()[0]
        / 1000
    )
