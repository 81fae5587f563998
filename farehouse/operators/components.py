"""Connected components of a graph, such as the route network, by randomised contraction.

Each node merges into the lowest-hash node among itself and its neighbours, with a new seed per iteration.
The graph shrinks by a constant fraction each time, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.skew import skew_join
from farehouse.schemas import ROUTE_KEYS
from farehouse.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_and_count,
)

_ENDPOINT_COLUMNS = ("source", "target")


def connected_networks(quotes: DataFrame) -> DataFrame:
    """Return each airport's connected network, identified by its smallest airport code, and the network's size."""
    return connected_components(quotes.select(ROUTE_KEYS)).toDF(
        "airport_cd", "network_id", "n_airports"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (smallest node) and size ``n_nodes``."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    bidirectional = (
        edges.toDF(*_ENDPOINT_COLUMNS)
        .distinct()
        .select(F.inline(F.array(F.struct(*_ENDPOINT_COLUMNS), reverse_edge)))
    )
    graph, n_edges = materialize_and_count(bidirectional)
    if not n_edges:
        return (
            graph.select(*_ENDPOINT_COLUMNS, F.lit(0).cast("bigint"))
            .toDF("node", "component", "n_nodes")
            .limit(0)
        )

    merges = []
    while n_edges:
        merges.append(_assign_leaders(graph, seed=len(merges)))
        previous_graph, (graph, n_edges) = graph, materialize_and_count(
            _contract_edges(graph, merges[-1])
        )
        delete_materialized(previous_graph)

    # Resolve merges in reverse order, smallest first, so the joins grow only as fast as the graph shrank.
    members = merges[-1]
    for leaders in reversed(merges[:-1]):
        resolved = skew_join(leaders, members.toDF("leader", "root"), "leader", "left")
        members = resolved.select("node", F.coalesce("root", "leader").alias("leader"))
    members = materialize(members)
    delete_materialized(graph, *merges)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("n_nodes")
    )
    return skew_join(members, components, "leader").drop("leader")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hash node among itself and its neighbours."""
    candidates = [
        F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("code"))
        for name in _ENDPOINT_COLUMNS
    ]
    return materialize(
        edges.groupBy("source")
        .agg(F.min(F.least(*candidates)).code)
        .toDF("node", "leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for name in _ENDPOINT_COLUMNS:
        edges = (
            edges.join(leaders.toDF(name, "leader"), name)
            .drop(name)
            .withColumnRenamed("leader", name)
        )
    return edges.filter(F.col("source") != F.col("target")).distinct()
