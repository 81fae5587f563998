"""Executor-side I/O for individual files, such as one object per key."""

import os
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources import filesystem
from farehouse.sources.scratch import distribute_package

# An empty, "." or ".." segment in a key could allow path traversal outside the target directory.
_UNSAFE_KEY_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"

_OBJECTS_PER_BATCH = 256
_NAMES_PER_PAGE = 1000

# Maps Hadoop S3A config keys to PyArrow S3FileSystem arguments.
_S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.assumed.role.arn": "role_arn",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A serializable directory handle for tasks, carrying the session's S3 credentials and endpoint."""

    uri: str
    s3_options: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "TaskFolder":
        """Return a handle for any path or URI the session can access, creating the directory if needed."""
        filesystem.make_folder(spark, root)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            name: hadoop_conf.get(conf_key) for conf_key, name in _S3_SETTINGS.items()
        }
        return cls(
            filesystem.qualify_path(spark, root),
            {name: value for name, value in options.items() if value},
        )

    def files_in(self, folder: str) -> Iterator[fs.FileInfo]:
        """Yield the files directly in a subdirectory, including hidden ones. Yields nothing if it is missing.

        Arrow cannot paginate a directory listing, so local and mounted disks are paged with ``os.scandir`` instead.
        """
        arrow_fs, base_path = self._location
        path = f"{base_path}/{folder}"
        if arrow_fs.type_name == "local" and os.path.isdir(path):
            with os.scandir(path) as entries:
                for paths in _paginate(entry.path for entry in entries):
                    yield from (
                        file for file in arrow_fs.get_file_info(paths) if file.is_file
                    )
        else:
            file_infos = arrow_fs.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            )
            yield from (file for file in file_infos if file.is_file)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        arrow_fs, base_path = self._location
        return arrow_fs.open_input_file(f"{base_path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, publishing it only when the block exits successfully."""
        arrow_fs, base_path = self._location
        path = f"{base_path}/{name}"
        if arrow_fs.type_name in ("local", "hdfs"):
            arrow_fs.create_dir(posixpath.dirname(path))
            temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                yield stream
            arrow_fs.move(temp_path, path)
        else:
            # Closing an upload publishes it even after an error, so buffer the full content before uploading.
            buffer = pa.BufferOutputStream()
            yield buffer
            with arrow_fs.open_output_stream(path, compression=None) as stream:
                stream.write(buffer.getvalue())

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.s3_options), path.strip("/")
        if scheme != "file":
            return fs.FileSystem.from_uri(self.uri)
        local_fs = fs.LocalFileSystem()
        if local_fs.get_file_info(path).type != fs.FileType.Directory:
            raise OSError(f"{self.uri} is not shared with the executors")
        return local_fs, path


def write_objects(
    df: DataFrame, root: str, key_column: str = "object_key", body_column: str = "body"
) -> int:
    """Write each row's body to ``root/<key>`` from the executors and return the number of objects written.

    Each write is atomic, and task retries are idempotent.
    """
    distribute_package(df.sparkSession)
    root_folder = TaskFolder.at(df.sparkSession, root)

    def write_partition(batches):
        for batch in batches:
            for key, content in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                with root_folder.create(key) as stream:
                    stream.write(content)
            yield pa.record_batch({"n": [len(batch)]})

    key_expr = F.col(key_column)
    unsafe_key_error = F.raise_error(
        F.concat_ws(" ", F.lit("unsafe object key:"), key_expr)
    )
    objects_df = df.select(
        F.when(~key_expr.rlike(_UNSAFE_KEY_PATTERN), key_expr).otherwise(
            unsafe_key_error
        ),
        F.col(body_column).cast("binary"),
    )
    return (
        objects_df.toDF("key", "body")
        .mapInArrow(write_partition, "n bigint")
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )


def list_objects(
    spark: SparkSession, root: str, folders: Sequence[str], suffix: str = ".json"
) -> DataFrame:
    """List the ``object_key`` and ``modified_at`` (millisecond precision) of the files in ``folders`` under ``root``.

    Each directory is listed by its own task, which emits keys one page at a time. Unlike Spark's file
    sources, this does not skip hidden files.
    """
    distribute_package(spark)
    root_folder = TaskFolder.at(spark, root)

    def list_files(batches):
        for folder in (
            folders[index] for batch in batches for index in batch[0].to_pylist()
        ):
            for files in _paginate(
                file
                for file in root_folder.files_in(folder)
                if file.path.endswith(suffix)
            ):
                keys = [f"{folder}/{file.base_name}" for file in files]
                yield pa.record_batch(
                    {
                        "object_key": keys,
                        "millis": [file.mtime_ns // 10**6 for file in files],
                    }
                )

    folder_indices_df = spark.range(len(folders), numPartitions=max(len(folders), 1))
    listing_df = folder_indices_df.mapInArrow(
        list_files, "object_key string, millis bigint"
    )
    return listing_df.select(
        "object_key", F.timestamp_millis("millis").alias("modified_at")
    )


def read_objects(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Return the output of :func:`list_objects` with each file's text in a ``body`` column."""
    return with_bodies(list_objects(spark, root, folders), root)


def with_bodies(listing_df: DataFrame, root: str) -> DataFrame:
    """Add each file's text as ``body`` to the output of :func:`list_objects`, repartitioning to parallelize reads."""
    spark = listing_df.sparkSession
    root_folder = TaskFolder.at(spark, root)

    def read_bytes(key: str) -> bytes:
        with root_folder.open(key) as file:
            return file.read()

    def read_partition(batches):
        for batch in batches:
            for offset in range(0, len(batch), _OBJECTS_PER_BATCH):
                chunk = batch.slice(offset, _OBJECTS_PER_BATCH)
                yield chunk.append_column(
                    "body", pa.array(map(read_bytes, chunk[0].to_pylist()), pa.binary())
                )

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    keys_df = listing_df.select("object_key", "modified_at").repartition(
        num_partitions, "object_key"
    )
    objects_df = keys_df.mapInArrow(
        read_partition, "object_key string, modified_at timestamp, body binary"
    )
    return objects_df.withColumn("body", F.col("body").cast("string"))


def _paginate(items: Iterator) -> Iterator[list]:
    while page := list(islice(items, _NAMES_PER_PAGE)):
        yield page
