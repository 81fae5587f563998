"""Incremental aggregation of rating totals from a ratings stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.ratings import merge_title_totals, title_totals, type_ratings
from farehouse.sources.summary_table import SummaryTable
from farehouse.streaming.batches import for_each_batch


def track_title_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    totals_table: SummaryTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Parse each micro-batch of raw ratings and merge it into the stored per-title totals exactly once."""

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_totals = title_totals(type_ratings(batch_df), movies)
        totals_table.apply_once(
            load_id,
            lambda existing_df: merge_title_totals(
                existing_df.unionByName(batch_totals)
            ),
        )

    return for_each_batch(ratings, process_batch, checkpoint, every)
