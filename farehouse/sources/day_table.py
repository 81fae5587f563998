"""Date-partitioned tables, stored as one directory per day."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.sources import filesystem
from farehouse.sources.dataset import conform_to_schema, create_empty_df
from farehouse.sources.summary_table import SummaryTable


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct dates, sorted. Dates have low cardinality, so they are safe to collect."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


@dataclass(frozen=True)
class DayTable:
    """A file-based table with an explicit schema, partitioned by ``day_column``. Not safe for concurrent writers."""

    spark: SparkSession
    path: str
    schema: str
    day_column: str
    format: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def create(self) -> None:
        """Create the table directory so it can be read before the first write. Existing data is preserved."""
        filesystem.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the whole table. Raises if the table does not exist."""
        return self._load([self.path])

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing any other partition."""
        paths = [
            path
            for path in map(self.folder, days)
            if filesystem.exists(self.spark, path)
        ]
        return self._load(paths) if paths else create_empty_df(self.spark, self.schema)

    def files_by_day(self) -> dict[date, list[str]]:
        """Return each partition's sorted file names. Names are unique per write, so they change with the data."""
        file_names = defaultdict(list)
        for file in sorted(self.read().inputFiles()):
            partition_dir, file_name = file.split("/")[-2:]
            file_names[date.fromisoformat(partition_dir.partition("=")[2])].append(
                file_name
            )
        return dict(file_names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is preserved if the write fails."""
        with self._superseding(self.read):
            self.replace_days(df)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._writer(df).save(
            self.path, mode="append", **filesystem.isolated_commit_options()
        )

    def missing(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in the target partitions.

        The scan is limited to the min/max range of the last key column in ``df``. If that column
        increases over time, Parquet statistics let Spark skip all data written by earlier batches.
        """
        if not filesystem.exists(
            self.spark, self.path
        ) or not filesystem.list_subfolders(self.spark, self.path):
            return df
        days, min_key, max_key = df.agg(
            F.collect_set(self.day_column), F.min(keys[-1]), F.max(keys[-1])
        ).first()
        return df.join(
            self.read_days(days).filter(F.col(keys[-1]).between(min_key, max_key)),
            list(keys),
            "left_anti",
        )

    def append_missing(self, df: DataFrame, *keys: str) -> None:
        """Append only the :meth:`missing` rows, making the call idempotent."""
        self.append(self.missing(df, *keys))

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.path, mode="overwrite"
        )

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, even if it is empty. Existing data is preserved if the write fails."""
        with self._superseding(lambda: self.read_days([day])):
            partition_df = conform_to_schema(df, self.schema).withColumn(
                self.day_column, F.lit(day)
            )
            writer = partition_df.write.option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(self.day_column)
            writer.save(self.path, self.format, "overwrite", **self.write_options)
        if not self.is_complete(day):
            filesystem.write_note(self.spark, f"{self.folder(day)}/_SUCCESS")

    def refresh(
        self, versions: Mapping[date, str], build_fn: Callable[[list[date]], DataFrame]
    ) -> DataFrame:
        """Rebuild stale partitions and return the rows for all dates in ``versions`` (date to input version).

        ``build_fn`` is called once, with the dates that are incomplete or were built from another input version.
        It may read their existing rows, which remain until all new rows are written.
        """
        markers = {
            day: self._version_note(day, version) for day, version in versions.items()
        }
        if stale_days := [
            day
            for day, marker in markers.items()
            if not filesystem.exists(self.spark, marker)
        ]:
            with self._superseding(lambda: self.read_days(stale_days)):
                self.replace_days(build_fn(stale_days))
            for day in stale_days:
                filesystem.write_note(self.spark, markers[day], self._file_names(day))
        return self.read_days(versions)

    def is_built_from(self, day: date, version: str) -> bool:
        """Return whether :meth:`refresh` last built the partition from ``version`` and its file list is unchanged."""
        recorded_files = filesystem.read_text_file(
            self.spark, self._version_note(day, version)
        )
        return recorded_files is not None and recorded_files == self._file_names(day)

    def clear_day(self, day: date) -> None:
        """Truncate the partition for ``day`` if it exists."""
        if filesystem.exists(self.spark, self.folder(day)):
            self._write_no_rows(self.folder(day))

    def is_complete(self, day: date) -> bool:
        """Return whether the last :meth:`replace_day` for this partition completed."""
        return filesystem.exists(self.spark, f"{self.folder(day)}/_SUCCESS")

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Rewrite the partitions in ``updates_df`` by applying ``merge_fn`` to the union of existing and new rows.

        The result is staged before any partition is overwritten, so an interrupted merge loses no data:
        the next merge publishes the staged result first. Updates with a ``load_id`` are merged
        exactly once, so ``merge_fn`` may safely sum them.
        """
        staging_table = SummaryTable(self.spark, f"{self.path}/_merge", self.schema)
        self._publish(staging_table)
        if load_id in staging_table.loads():
            return
        existing_df = self.read_days(
            collect_distinct_dates(updates_df, self.day_column)
        )
        staging_table.commit(
            merge_fn(existing_df.unionByName(updates_df)), [load_id] if load_id else []
        )
        self._publish(staging_table)

    @contextmanager
    def _superseding(self, read_existing: Callable[[], DataFrame]) -> Iterator[None]:
        """After the block succeeds, truncate the partitions of ``read_existing()`` that it did not overwrite."""
        self.create()
        old_files = set(read_existing().inputFiles())
        yield
        stale_files = old_files and old_files.intersection(read_existing().inputFiles())
        for partition_dir in {file.split("/")[-2] for file in stale_files}:
            self._write_no_rows(f"{self.path}/{partition_dir}")

    def _version_note(self, day: date, version: str) -> str:
        return f"{self.folder(day)}/_built_from_{version}"

    def _file_names(self, day: date) -> str:
        return repr(
            sorted(
                file.rpartition("/")[2] for file in self.read_days([day]).inputFiles()
            )
        )

    def _write_no_rows(self, path: str) -> None:
        create_empty_df(self.spark, self.schema).drop(self.day_column).write.save(
            path, self.format, "overwrite"
        )

    def _publish(self, staging_table: SummaryTable) -> None:
        snapshot_path = staging_table.current_folder()
        if snapshot_path and not filesystem.exists(
            self.spark, f"{snapshot_path}/_published"
        ):
            self.replace_days(staging_table.read())
            filesystem.write_note(self.spark, f"{snapshot_path}/_published")

    def _load(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.load(paths, self.format, self.schema, basePath=self.path)
        return df.select(StructType.fromDDL(self.schema).names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small date partition into one file and still splits a large one across tasks.
        writer = (
            conform_to_schema(df, self.schema).hint("rebalance", self.day_column).write
        )
        return (
            writer.format(self.format)
            .options(**self.write_options)
            .partitionBy(self.day_column)
        )
