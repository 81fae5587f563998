"""Writing pages to WARC files (ISO 28500) and parsing WARC files into records."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.operators.skew import skew_join
from farehouse.sources.objects import TaskFolder
from farehouse.sources.scratch import distribute_package, shuffles_released

RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**27,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    The payload is the UTF-8 encoded page, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is a response record, and the
    others are revisit records that refer to it. Rows that tie for the largest id, or have a null id,
    are also responses. A missing URL is written as ``about:blank``, other columns are ignored, and
    empty input writes no files.

    Each record is a separate gzip member. Task retries are idempotent: they rewrite the same files.
    """
    spark = pages.sparkSession
    distribute_package(spark)
    target = TaskFolder.at(spark, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    if not list_warc_files(spark, folder).isEmpty():
        raise FileExistsError(f"{folder} already holds WARC files")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    candidates = rows.filter(F.length("payload") >= min_revisit_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    originals = candidates.groupBy("digest").agg(original, F.count("*").alias("n"))
    revisits = (
        skew_join(candidates, originals.filter(F.col("n") > 1), "digest")
        .filter(F.col("page_id") < F.col("original.page_id"))
        .select("page_id", "digest", "original")
        .distinct()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            zlib.compress(_serialize_record(date, **row), _GZIP_LEVEL, _GZIP_FORMAT)
            for row in partition_rows
        )
        for file_index, first_member in enumerate(members):
            with target.create(
                f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            ) as file:
                for n_records, member in enumerate(chain([first_member], members), 1):
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"n": [n_records]})

    sorted_rows = rows.join(
        revisits, ["page_id", "digest"], "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    with shuffles_released(spark):
        return (
            sorted_rows.mapInArrow(write_partition, "n bigint")
            .agg(F.sum("n"))
            .collect()[0][0]
            or 0
        )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name`` of each WARC file in a folder, distributed across partitions by file size."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return files.select(F.substring_index("path", "/", -1).alias("name"))


def read_records(folder: TaskFolder, name: str) -> Iterator[tuple[bytes, bytes]]:
    """Stream records from a plain or gzipped file, each as its raw WARC and HTTP headers and its payload.

    Raises ``ValueError`` if the file is truncated or is not valid WARC.
    """
    with folder.open(name) as file:
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if name.endswith(".gz") else file,
            2**16,
        )
        try:
            while version := stream.readline():
                yield _split_record(version, stream)
        except (OSError, ValueError) as error:
            raise ValueError(f"{name} cannot be read as WARC: {error}") from error


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _split_record(version: bytes, stream: io.BufferedReader) -> tuple[bytes, bytes]:
    lines = [version]
    while version.startswith(b"WARC/") and lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(warc_header)):
        raise ValueError("a record has no version or no length")
    block = stream.read(int(length_match[1]))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("a record does not end where its length says")
    separator = (
        _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(warc_header) else None
    )
    payload_start = separator.end() if separator else 0
    return warc_header + block[:payload_start], block[payload_start:]


def _serialize_record(
    date: str,
    page_id: int | None,
    digest: bytes,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + RECORD_END


def _record_id(date: str, digest: bytes, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {page_id} {digest.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other URL characters that are not allowed in a header."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"
