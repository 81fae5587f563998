"""PageRank over the route network.

Dangling nodes (airports without outgoing edges) distribute their score uniformly, which only rescales
the solution of ``x = 1 + damping * (incoming contributions)``. That system is therefore solved instead,
with one join and one partial aggregation per iteration, and normalised once at the end.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.skew import skew_join
from farehouse.schemas import ROUTE_KEYS
from farehouse.sources.scratch import delete_materialized, materialize

_STEPS_PER_CHECKPOINT = 6


def airport_rank(
    quotes: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each airport's PageRank over the distinct routes, with a relative error of at most ``tolerance``."""
    routes = materialize(quotes.select(ROUTE_KEYS).toDF("source", "target").distinct())
    not_self_loop = F.col("source") != F.col("target")
    endpoints = routes.select(
        not_self_loop.alias("moves"),
        F.posexplode(F.array("source", "target")).alias("end", "airport_cd"),
    )
    airports = endpoints.groupBy("airport_cd").agg(
        F.count_if(F.col("moves") & (F.col("end") == 1)).alias("n_incoming"),
        F.count_if(F.col("moves") & (F.col("end") == 0)).alias("n_outgoing"),
    )
    outgoing = skew_join(
        routes.filter(not_self_loop), airports, F.col("source") == F.col("airport_cd")
    )
    weighted_edges = outgoing.select(
        "source", "target", (damping / F.col("n_outgoing")).alias("share")
    )
    # Zero-weight self-loops preserve every airport and its earlier scores across iterations.
    edges = materialize(
        weighted_edges.union(airports.select("airport_cd", "airport_cd", F.lit(0.0)))
    )

    scores = edges.filter(~not_self_loop).select("source", F.lit(1.0).alias("x0"))
    error = math.inf
    to_delete = []
    while error > tolerance:
        iterates = materialize(_run_power_iterations(edges, scores))
        delete_materialized(*to_delete)
        (scores, error), to_delete = _best_estimate(iterates), [iterates]
    delete_materialized(edges)
    normalised = scores.select("source", F.col("x0") / scores.agg(F.sum("x0")).scalar())
    return normalised.toDF("airport_cd", "score").join(airports, "airport_cd")


def _score(step: int) -> Column:
    return F.col(f"x{step}")


def _run_power_iterations(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Run power iterations from the scores ``x0``, adding the results as columns ``x1``, ``x2`` and so on."""
    is_self_loop = F.col("source") == F.col("target")
    for step in range(_STEPS_PER_CHECKPOINT):
        previous_scores = [
            F.max(F.when(is_self_loop, _score(n))) for n in range(step + 1)
        ]
        next_score = 1 + F.sum(F.col("share") * _score(step))
        updated = (
            skew_join(edges, scores, "source")
            .groupBy("target")
            .agg(*previous_scores, next_score)
        )
        scores = updated.toDF(*scores.columns, f"x{step + 1}")
    return scores


def _best_estimate(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the extrapolated or latest scores, whichever have the smaller residual, and an error bound.

    If an iteration changed each score by between ``least`` and ``most``, the results are between
    ``1 - most`` and ``1 - least`` times the solution. After normalisation only the ratio of the two matters.
    """
    deltas = [_score(step + 1) - _score(step) for step in range(_STEPS_PER_CHECKPOINT)]
    weights = _extrapolation_weights(iterates, deltas)
    extrapolated_delta = sum(weight * delta for weight, delta in zip(weights, deltas))
    extrapolated_stats, last_stats = iterates.agg(
        _change_stats(extrapolated_delta), _change_stats(deltas[-1])
    ).first()
    if extrapolated_stats.total < last_stats.total:
        score = sum(weight * _score(step) for step, weight in enumerate(weights, 1))
        stats = extrapolated_stats
    else:
        score = _score(_STEPS_PER_CHECKPOINT)
        stats = last_stats
    error = (
        (stats.most - stats.least) / (1 - stats.most) if stats.most < 1 else math.inf
    )
    return iterates.select("source", score.alias("x0")), error


def _extrapolation_weights(iterates: DataFrame, deltas: list[Column]) -> list[float]:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimise the combined residual.

    Combining the iterates with these weights roughly halves the number of iterations needed.
    """
    n = len(deltas)
    products = iterates.agg(
        *(
            F.sum(a * b / F.greatest(_score(n), F.lit(1)))
            for a in deltas
            for b in deltas
        )
    )
    gram = np.reshape([total or 0.0 for total in products.first()], (n, n))
    weights = np.linalg.solve(
        gram / (np.trace(gram) or 1) + 1e-13 * np.eye(n), np.ones(n)
    )
    return (weights / weights.sum()).tolist()


def _change_stats(delta: Column) -> Column:
    stats = {"total": F.sum(F.abs(delta)), "least": F.min(delta), "most": F.max(delta)}
    return F.struct(*(F.zeroifnull(stat).alias(name) for name, stat in stats.items()))
