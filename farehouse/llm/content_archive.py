"""A content-addressed store for WARC records.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``headers`` stores every record's raw
WARC and HTTP headers and the address of its payload. Joining them reconstructs the original bytes.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.warc import RECORD_END, read_records, sha1_base32, list_warc_files
from farehouse.operators.skew import skew_join
from farehouse.sources import filesystem
from farehouse.sources.objects import TaskFolder
from farehouse.sources.scratch import (
    delete_materialized,
    materialize,
    distribute_package,
    shuffles_released,
)

_HEADERS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "header": pa.binary(),
        "address": pa.binary(),
        "intact": pa.bool_(),
    }
)
_PAYLOADS_SCHEMA = pa.schema({"address": pa.binary(), "payload": pa.binary()})
_DECLARED_SHA1 = re.compile(
    rb"\nwarc-payload-digest:[ \t]*sha1:([A-Z2-7]{32})\s", re.IGNORECASE
)
_BATCH_BYTES = 2**23
# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header_field(header_col: str, field_name: str) -> Column:
    """Extract a WARC field from a column of record headers, or null if absent. HTTP headers are not searched."""
    warc_header = F.substring_index(
        F.make_valid_utf8(F.col(header_col).cast("string")), "\r\n\r\n", 1
    )
    return F.nullif(
        F.trim(
            F.regexp_extract(
                warc_header, rf"(?i)\n{re.escape(field_name)}:([^\r\n]*)", 1
            )
        ),
        F.lit(""),
    )


@dataclass(frozen=True)
class ContentArchive:
    """The ``headers`` and ``payloads`` Parquet tables under ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def add(self, folder: str) -> None:
        """Ingest the WARC files in a folder. Idempotent, so it is safe to rerun or retry after a failure.

        Files are read once for headers and digests, and again for new payloads, which avoids
        shuffling payloads. A corrupt file fails the job before anything is written to the archive.
        """
        distribute_package(self.spark)
        files = list_warc_files(self.spark, folder)
        source = TaskFolder.at(self.spark, folder)

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                yield from _to_record_batches(
                    _header_rows(source, name), _HEADERS_SCHEMA
                )

        def read_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for uri, addresses in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                yield from _to_record_batches(
                    _payload_rows(source, uri.as_py(), dict(addresses.as_py())),
                    _PAYLOADS_SCHEMA,
                )

        headers = materialize(
            files.mapInArrow(read_headers, from_arrow_schema(_HEADERS_SCHEMA))
        )
        first_occurrences = headers.groupBy("address").agg(
            F.min(F.struct("file", "position")).alias("first")
        )
        new_addresses = first_occurrences.join(
            self._read("payloads", _PAYLOADS_SCHEMA), "address", "left_anti"
        )
        by_file = new_addresses.repartition(
            max(files.rdd.getNumPartitions(), 1), "first.file"
        ).groupBy("first.file")
        to_read = by_file.agg(
            F.map_from_entries(
                F.collect_list(F.struct("first.position", "address"))
            ).alias("wanted")
        )
        # Write payloads first so that a stored header never references a missing payload.
        self._append(
            "payloads",
            to_read.mapInArrow(read_payloads, from_arrow_schema(_PAYLOADS_SCHEMA)),
        )
        self._append(
            "headers",
            headers.join(self.headers(), ["file", "position", "address"], "left_anti"),
        )
        delete_materialized(headers)

    def headers(self) -> DataFrame:
        """Return each record's ``file``, ``position``, ``header`` and payload ``address``.

        ``intact`` indicates whether the payload matches the header's declared SHA-1; null if there is nothing to check.
        """
        return self._read("headers", _HEADERS_SCHEMA)

    def payloads(self) -> DataFrame:
        """Return each ``payload`` with its ``address``. Reading a payload fails on a checksum mismatch."""
        address = F.col("address")
        payload = F.col("payload")
        checksum_error = F.raise_error(
            F.concat(F.lit("damaged payload "), F.hex(address))
        )
        verified = F.when(F.unhex(F.sha2(payload, 256)) == address, payload).otherwise(
            checksum_error
        )
        return self._read("payloads", _PAYLOADS_SCHEMA).withColumn("payload", verified)

    def records(self) -> DataFrame:
        """Reconstruct each ``record`` byte for byte, with its ``position`` in the uncompressed source ``file``."""
        joined = self.headers().join(self.payloads(), "address", "left")
        payload = F.coalesce(
            "payload",
            F.raise_error(F.concat(F.lit("missing payload "), F.hex("address"))),
        )
        return joined.select(
            "file",
            "position",
            F.concat("header", payload, F.lit(RECORD_END)).alias("record"),
        )

    def captures(self) -> DataFrame:
        """Return each record's ``header``, ``record_type``, full ``payload``, ``payload_bytes`` and ``payload_sha1``.

        For revisit records, the payload columns and ``original_header`` come from the referenced record,
        and are null if that record is not in the archive.
        """
        headers = self.headers().withColumn(
            "record_type", header_field("header", "WARC-Type")
        )
        is_revisit = F.col("record_type").eqNullSafe("revisit")
        originals = (
            headers.where(~is_revisit)
            .groupBy(header_field("header", "WARC-Record-ID").alias("original_id"))
            .agg(
                F.min(
                    F.struct("address", F.col("header").alias("original_header"))
                ).alias("original")
            )
        )
        revisits = headers.where(is_revisit).withColumn(
            "original_id", header_field("header", "WARC-Refers-To")
        )
        resolved = skew_join(revisits, originals, "original_id", "left").select(
            "header", "record_type", "original.*"
        )
        non_revisits = headers.where(~is_revisit).select(
            "header", "record_type", "address"
        )
        metadata = {
            "payload_bytes": F.length("payload").cast("bigint"),
            "sha1": F.sha1("payload"),
        }
        joined = resolved.unionByName(non_revisits, True).join(
            self.payloads().withColumns(metadata), "address", "left"
        )
        return joined.withColumn("payload_sha1", _base32(F.col("sha1"))).drop("sha1")

    def _read(self, table: str, schema: pa.Schema) -> DataFrame:
        filesystem.make_folder(self.spark, f"{self.root}/{table}")
        return self.spark.read.schema(from_arrow_schema(schema)).parquet(
            f"{self.root}/{table}"
        )

    def _append(self, table: str, df: DataFrame) -> None:
        with shuffles_released(self.spark):
            writer = df.write.options(**filesystem.isolated_commit_options())
            writer.parquet(f"{self.root}/{table}", mode="append", compression="zstd")


def _header_rows(source: TaskFolder, name: str) -> Iterator[tuple]:
    for position, (header, payload) in enumerate(read_records(source, name)):
        declared_sha1 = _DECLARED_SHA1.search(header) if payload else None
        intact = declared_sha1 and declared_sha1[1].decode().upper() == sha1_base32(
            payload
        )
        yield f"{source.uri}/{name}", position, header, hashlib.sha256(
            payload
        ).digest(), intact


def _payload_rows(
    source: TaskFolder, uri: str, addresses: dict[int, bytes]
) -> Iterator[tuple]:
    for position, (_, payload) in enumerate(
        read_records(source, uri.rpartition("/")[2])
    ):
        if (
            position in addresses
            and hashlib.sha256(payload).digest() == addresses[position]
        ):
            yield addresses.pop(position), payload
    if addresses:
        raise ValueError(f"{uri} changed while it was being added")


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _base32(sha1_hex: Column) -> Column:
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)
