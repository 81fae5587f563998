"""Streaming metrics for service health and collection runs.

No watermark is set, so late files are never dropped. State still stays small: it grows with the
number of 15-minute intervals and runs, not with the number of files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.dates import micros_after, utc_date
from farehouse.operators import responses
from farehouse.sources.day_table import DayTable
from farehouse.sources.scratch import cached
from farehouse.sources.summary_table import SummaryTable
from farehouse.streaming.batches import for_each_batch

HEALTH_SCHEMA = "period_start timestamp, n_files bigint, n_healthy bigint, n_ok bigint, n_api_error bigint"

# A longer gap between consecutive files for a home airport starts a new run.
MAX_SESSION_GAP = timedelta(minutes=5)

_DAILY_RUNS_SCHEMA = """
    home_airport string, landing_date date, started_at timestamp, ended_at timestamp, n_files bigint,
    n_unhealthy bigint
"""


def compute_service_health(
    files: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count responses by outcome over sliding windows of landing time. Supports batch and streaming input."""
    return (
        responses.validate_responses(files)
        .groupBy(
            F.window("landed_at", window_duration, slide_duration).start.alias(
                "period_start"
            )
        )
        .agg(
            F.count("*").alias("n_files"),
            F.count_if("healthy").alias("n_healthy"),
            F.count_if(F.col("status") == "ok").alias("n_ok"),
            F.count_if(F.col("status") == "api_error").alias("n_api_error"),
        )
    )


def track_health(
    files: DataFrame, table: SummaryTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch into a table with :data:`HEALTH_SCHEMA`."""
    return for_each_batch(
        compute_service_health(files),
        lambda updates_df, _: table.upsert(updates_df, ["period_start"]),
        checkpoint,
        every,
        "update",
    )


def track_runs(
    files: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    max_pause: timedelta = MAX_SESSION_GAP,
) -> StreamingQuery:
    """Sessionize responses into runs per home airport and store them at ``path`` for :func:`read_runs`.

    Runs are partitioned by landing date and split at midnight, so a batch reads and rewrites only the
    partitions for its own files. A late file may merge two existing runs into one.
    """
    table = _daily_runs_table(files.sparkSession, path)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(_preaggregate_runs(batch_df, max_pause)) as new_runs_df:
            table.merge(
                new_runs_df,
                lambda df: _merge_runs(df, ["home_airport", "landing_date"], max_pause),
                load_id,
            )

    table.create()
    return for_each_batch(files, process_batch, checkpoint, every)


def read_runs(
    spark: SparkSession, path: str, max_pause: timedelta = MAX_SESSION_GAP
) -> DataFrame:
    """Read runs, merged across midnight. ``max_pause`` must be at least the value passed to :func:`track_runs`."""
    return _merge_runs(
        _daily_runs_table(spark, path).read(), ["home_airport"], max_pause
    )


def _daily_runs_table(spark: SparkSession, path: str) -> DayTable:
    return DayTable(spark, path, _DAILY_RUNS_SCHEMA, "landing_date")


def _preaggregate_runs(files: DataFrame, max_pause: timedelta) -> DataFrame:
    """Aggregate by home airport and tumbling window too short to span a session gap, so busy airports yield few rows."""
    tumbling_window = F.window(
        "landed_at", f"{max_pause // timedelta(microseconds=1)} microseconds"
    )
    return (
        responses.with_request_keys(responses.response_files(files))
        .dropna(subset="home_airport")
        .groupBy(
            "home_airport", utc_date("landed_at").alias("landing_date"), tumbling_window
        )
        .agg(
            F.min("landed_at").alias("started_at"),
            F.max("landed_at").alias("ended_at"),
            F.count("*").alias("n_files"),
            F.count_if(~responses.is_healthy()).alias("n_unhealthy"),
        )
        .drop("window")
    )


def _merge_runs(
    runs_df: DataFrame, group_keys: list[str], max_pause: timedelta
) -> DataFrame:
    """Merge runs within each group that overlap or are at most ``max_pause`` apart."""
    window_spec = Window.partitionBy(*group_keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn(
            "after_pause",
            F.unix_micros("started_at") > micros_after(previous_max_end, max_pause),
        )
        .withColumn("run_no", F.count_if("after_pause").over(window_spec))
        .groupBy(*group_keys, "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_unhealthy").alias("n_unhealthy"),
        )
        .drop("run_no")
    )
