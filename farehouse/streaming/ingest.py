"""Streaming ingestion of responses. There is no watermark, so late files are always loaded into their date partition."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.jobs.loading import append_files
from farehouse.jobs.upkeep import totals_before
from farehouse.operators.deals import deals_from_totals, pulled_before
from farehouse.operators.totals import merge_totals, route_totals
from farehouse.schemas import ROUTE_TOTALS
from farehouse.sources.landing import ingest_json_files, stream_json_files
from farehouse.sources.summary_table import SummaryTable
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.batches import for_each_batch, interval_seconds


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def ingest_responses(
    files_df: DataFrame, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Load each landed file into the price history or the rejects table, exactly once."""
    warehouse.quotes.create()
    warehouse.rejects.create()
    return for_each_batch(
        files_df,
        lambda batch_df, load_id: append_files(
            batch_df, warehouse, load_id, datetime.now(UTC)
        ),
        checkpoint,
        every,
    )


def refresh_deals(
    files_df: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    get_run_date: Callable[[], date] = utc_today,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest landed files and overwrite the deals table after each micro-batch.

    Historical route totals are loaded once per run date and stored under the checkpoint. Later batches
    merge in only their own quotes, so quotes added by other jobs are not included until the next run date.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        run_date = get_run_date()
        report = append_files(batch_df, warehouse, load_id, datetime.now(UTC))
        totals_table = SummaryTable(
            warehouse.spark, f"{checkpoint}/route_totals", ROUTE_TOTALS
        )
        history_load_id = f"history-before-{run_date}"
        if history_load_id in totals_table.loads():
            new_quotes_df = warehouse.quotes.read_days(report.days_with_quotes).filter(
                F.col("load_id") == load_id
            )
            new_totals_df = route_totals(pulled_before(new_quotes_df, run_date))
            totals_table.apply_once(
                load_id,
                lambda existing_df: merge_totals(
                    existing_df.unionByName(new_totals_df)
                ),
            )
        else:
            totals_table.restart(
                totals_before(warehouse, run_date), [history_load_id, load_id]
            )
        warehouse.replace_deals(
            deals_from_totals(totals_table.read(), run_date), run_date
        )

    return for_each_batch(files_df, process_batch, checkpoint, every)


def follow_loose_files(
    root: str, warehouse: Warehouse, checkpoint: str, every: str | None = None
) -> None:
    """Run :func:`refresh_deals` on the individual JSON files under ``root`` until the query ends or is stopped.

    New files are ingested into an inbox under the checkpoint, at startup and then once per trigger interval.
    """
    spark = warehouse.spark
    inbox_path = f"{checkpoint}/inbox"
    poll_seconds = max(interval_seconds(spark, every), 1) if every else None
    query = refresh_deals(
        stream_json_files(spark, root, inbox_path), warehouse, checkpoint, every=every
    )
    try:
        while poll_seconds and not query.awaitTermination(poll_seconds):
            ingest_json_files(spark, root, inbox_path)
        query.awaitTermination()
    finally:
        query.stop()
