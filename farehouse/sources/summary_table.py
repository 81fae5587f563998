"""Summary tables that apply each load exactly once."""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.sources import filesystem
from farehouse.sources.dataset import create_empty_df

_NUM_SNAPSHOTS = 3
_LOAD_IDS_PATH = "_ledger/ids"


@dataclass(frozen=True)
class SummaryTable:
    """A Parquet summary table, such as totals per route, that tracks which loads have been applied.

    A commit overwrites the oldest of three snapshots, then writes a commit marker with its version and
    load IDs. Until the marker exists, readers see the previous snapshot and the loads count as not
    applied. Not safe for concurrent writers.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first commit."""
        path = self.current_folder()
        return (
            self.spark.read.schema(self.schema).parquet(path)
            if path
            else create_empty_df(self.spark, self.schema)
        )

    def current_folder(self) -> str | None:
        """Return the path of the current snapshot, or None before the first commit."""
        version, _ = self._latest()
        return self._folder(version) if version else None

    def loads(self) -> set[str]:
        """Return the IDs of the loads included in the current snapshot."""
        return set(self._latest()[1])

    def ledger(self) -> DataFrame:
        """Read the current snapshot's ``load_id`` table, used when there are too many IDs for the commit marker."""
        path = self.current_folder()
        if path and filesystem.exists(self.spark, f"{path}/{_LOAD_IDS_PATH}"):
            return self.spark.read.schema("load_id string").parquet(
                f"{path}/{_LOAD_IDS_PATH}"
            )
        return create_empty_df(self.spark, "load_id string")

    def commit(self, df: DataFrame, new_load_ids: Collection[str] = ()) -> None:
        """Commit ``df`` as the current snapshot. It may be derived from :meth:`read`.

        A stream replays only its last batch, so a ``<stream>#<batch>`` ID replaces that stream's previous ID.
        """
        stream_prefixes = tuple(
            load_id.rpartition("#")[0] + "#"
            for load_id in new_load_ids
            if "#" in load_id
        )
        self.restart(
            df,
            {
                load_id
                for load_id in self.loads()
                if not load_id.startswith(stream_prefixes)
            }.union(new_load_ids),
        )

    def restart(
        self,
        df: DataFrame,
        load_ids: Iterable[str] = (),
        load_ids_df: DataFrame | None = None,
    ) -> None:
        """Like :meth:`commit`, but reset the applied loads to ``load_ids`` or those in ``load_ids_df``."""
        version = self._latest()[0] + 1
        df.write.parquet(self._folder(version), mode="overwrite")
        if load_ids_df is not None:
            load_ids_df.write.parquet(f"{self._folder(version)}/{_LOAD_IDS_PATH}")
        filesystem.write_note(
            self.spark,
            f"{self._folder(version)}/_commit",
            json.dumps([version, sorted(load_ids)]),
        )

    def apply_once(
        self, load_id: str, transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform_fn`` to the current snapshot and commit, unless ``load_id`` was already applied."""
        if load_id not in self.loads():
            self.commit(transform_fn(self.read()), [load_id])

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys``."""
        existing_df = self.read()
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            df.withColumn("is_new", F.lit(True))
        )
        latest_row = F.max_by(F.struct(*existing_df.columns), "is_new")
        self.commit(
            combined_df.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")
        )

    def _latest(self) -> tuple[int, list[str]]:
        markers = (
            filesystem.read_text_file(self.spark, f"{self._folder(slot)}/_commit")
            for slot in range(_NUM_SNAPSHOTS)
        )
        return max(
            (tuple(json.loads(marker)) for marker in markers if marker), default=(0, [])
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/copy-{version % _NUM_SNAPSHOTS}"
