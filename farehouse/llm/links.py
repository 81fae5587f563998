"""Link counts and connected components for a similarity join, without materializing the matching pairs.

The join compares rows in tiles of bounded size, with each pair in at most one tile. For each linked
row, a tile emits only its local link count and the smallest id in its local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.components import connected_components
from farehouse.operators.skew import skew_join
from farehouse.sources.scratch import materialize

LINK_COUNTS_SCHEMA = "member bigint, n_links bigint, root bigint"


class LinkCounter:
    """Link counts and union-find state for one tile. Each member represents ``copies`` exact duplicates."""

    def __init__(self, tile: pa.Table):
        self._members = tile["member"].to_numpy()
        self._copies = tile["copies"].to_numpy()
        self._n_links = np.zeros(len(tile), np.int64)
        self._parents = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the tile's rows ``left[i]`` and ``right[i]``."""
        np.add.at(self._n_links, left, self._copies[right])
        np.add.at(self._n_links, right, self._copies[left])
        parents = self._parents
        while (unmerged := parents[left] != parents[right]).any():
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while (parents != parents[parents]).any():
                parents[:] = parents[parents]

    def table(self) -> pa.Table:
        min_ids = self._members.copy()
        np.minimum.at(min_ids, self._parents, self._members)
        link_counts = pa.table(
            {
                "member": self._members,
                "n_links": self._n_links,
                "root": min_ids[self._parents],
            }
        )
        return link_counts.filter(self._n_links > 0)


def with_components(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to (``member``, ``copies``) rows. Exact duplicates count as linked."""
    link_counts = materialize(link_counts)
    totals = link_counts.groupBy("member").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("node")
    )
    # Components only need merging where a member has different roots in different tiles.
    root_edges = (
        link_counts.join(totals, "member")
        .filter(F.col("root") != F.col("node"))
        .select("root", "node")
    )
    linked = skew_join(totals, connected_components(root_edges), "node", "left")
    return members.join(linked, "member", "left").select(
        *members.columns,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node", "member").alias("component_id"),
    )
