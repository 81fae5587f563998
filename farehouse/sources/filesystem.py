"""Marker file and path helpers built on the Hadoop FileSystem API, so they support any URI Spark can read."""

import secrets
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, such as date partitions."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_note(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Atomically create a small new file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".part")
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def delete(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def isolated_commit_options() -> dict[str, int]:
    """Return writer options that give an append its own staging directory.

    By default all jobs share one, so a commit would also publish files left behind by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would resolve it to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()
