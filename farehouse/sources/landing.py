"""Readers and writers for the landing zone, where fare service responses arrive.

Every reader returns one row per response: ``file_path`` (relative to the landing root), ``landed_at``
and ``body``. Responses arrive either as individual JSON files, one per search, or in *bundles*: JSON
Lines files with one such row per line. Prefer bundles above a few hundred thousand responses a day,
when listing and opening small files starts to cost more than parsing them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from farehouse import schemas
from farehouse.functions.names import day_folder, parse_pull_date
from farehouse.sources.dataset import NO_FILE_AGE_LIMIT_OPTIONS
from farehouse.sources.filesystem import (
    is_folder,
    isolated_commit_options,
    make_folder,
    list_subfolders,
)
from farehouse.sources.objects import list_objects, read_objects, with_bodies
from farehouse.sources.scratch import cached

_INBOX_READ_OPTIONS = {"format": "parquet", "schema": schemas.LANDED_FILES}
_BUNDLE_READ_OPTIONS = {
    "format": "json",
    "schema": schemas.LANDED_FILES,
    "recursiveFileLookup": True,
    "mode": "FAILFAST",
}

# Spark's default JSON timestamp format only has millisecond precision.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def read_json_files(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read each ``.json`` file as one row, for one day or all days. Raises if the directory is missing."""
    if day and not is_folder(spark, f"{root}/{day_folder(day)}"):
        raise FileNotFoundError(f"{root} has no folder {day_folder(day)}")
    folders = [day_folder(day)] if day else list_subfolders(spark, root)
    return read_objects(spark, root, folders).toDF("file_path", "landed_at", "body")


def ingest_json_files(spark: SparkSession, root: str, inbox_path: str) -> None:
    """Append the ``.json`` files that landed since the last call to the Parquet table at ``inbox_path``.

    Files are identified by path and modification time, so a redelivered file is ingested again.
    Executors list the daily directories and open only the new files.
    """
    make_folder(spark, inbox_path)
    listing_df = list_objects(spark, root, list_subfolders(spark, root))
    ingested_df = (
        spark.read.load(inbox_path, **_INBOX_READ_OPTIONS)
        .select("file_path", "landed_at")
        .toDF(*listing_df.columns)
    )
    with cached(
        listing_df.join(ingested_df, listing_df.columns, "left_anti")
    ) as new_files_df:
        if not new_files_df.isEmpty():
            files_df = with_bodies(new_files_df, root).toDF(
                "file_path", "landed_at", "body"
            )
            files_df.write.options(**isolated_commit_options()).parquet(
                inbox_path, mode="append", compression="zstd"
            )


def stream_json_files(
    spark: SparkSession, root: str, inbox_path: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Ingest the JSON files landed so far, then stream everything :func:`ingest_json_files` writes to ``inbox_path``.

    Streaming the files directly would miss redelivered files and names that start with ``_`` or ``.``.
    """
    ingest_json_files(spark, root, inbox_path)
    return _create_stream_reader(spark, max_files_per_trigger).load(
        inbox_path, **_INBOX_READ_OPTIONS
    )


def read_bundles(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Read bundles for one day or all days. A corrupt bundle fails the job, as it may contain many responses."""
    return spark.read.load(
        f"{root}/pull_date={day}" if day else root, **_BUNDLE_READ_OPTIONS
    )


def stream_bundles(
    spark: SparkSession, root: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream new bundles from ``root``, regardless of their modification time."""
    return _create_stream_reader(spark, max_files_per_trigger).load(
        root, **_BUNDLE_READ_OPTIONS
    )


def write_bundles(files_df: DataFrame, root: str) -> None:
    """Append responses to the landing zone as bundles, partitioned by pull date."""
    dated_df = files_df.withColumn("pull_date", parse_pull_date(F.col("file_path")))
    dated_df.write.mode("append").options(
        **JSON_WRITE_OPTIONS, **isolated_commit_options()
    ).partitionBy("pull_date").json(root)


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, **NO_FILE_AGE_LIMIT_OPTIONS
    )
