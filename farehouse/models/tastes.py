"""Movie rating prediction by matrix factorisation.

A rating is modelled as the global mean, plus rater and movie biases, plus the dot product of their
latent factors, fitted by alternating least squares. Each step needs only sums over ratings, which
tolerates skew: a movie with a third of all ratings is aggregated in parallel like any other,
whereas MLlib's ALS would place its ratings in one block.
"""

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.sources.scratch import delete_materialized, materialize

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0

# Ridge penalties. The bias penalty is equivalent to this many additional ratings at the mean.
_BIAS_PENALTY, _TASTE_PENALTY = 3.0, 2.0


def predict_ratings(
    typed_ratings: DataFrame,
    cutoff: datetime,
    n_factors: int = 4,
    n_iterations: int = 4,
    seed: int = 123,
) -> DataFrame:
    """Return ``rating`` and ``predicted_rating`` for each rater-movie pair first rated at or after ``cutoff``.

    Only earlier ratings are used for training. Unseen raters and movies have zero bias and zero factors.
    """
    train_rating = F.when(F.col("timestamp") < cutoff, _clip_rating(F.col("rating")))
    pairs = materialize(
        typed_ratings.dropna()
        .groupBy("rater_id", "movie_id")
        .agg(F.avg("rating").alias("rating"), F.avg(train_rating).alias("known"))
    )
    mean = pairs.agg(F.avg("known")).first()[0] or (LOWEST_RATING + HIGHEST_RATING) / 2
    training = pairs.dropna(subset="known").withColumn(
        "above_mean", F.col("known") - mean
    )

    # A profile is the array [bias, *factors]. Initialise movies with a bias-only estimate and random factors.
    initial_factors = (
        F.pmod(F.xxhash64("movie_id", F.lit(seed + n)), 1000) / 1000 - 0.5
        for n in range(n_factors)
    )
    bias = F.sum("above_mean") / (F.count("*") + _BIAS_PENALTY)
    movies = materialize(
        training.groupBy("movie_id").agg(
            F.array(bias, *initial_factors).alias("profile")
        )
    )
    to_delete = [movies]
    for _ in range(n_iterations):
        raters = _fit_latent_factors(
            training.join(movies, "movie_id"), "rater_id", n_factors
        )
        delete_materialized(*to_delete)
        movies = _fit_latent_factors(
            training.join(raters, "rater_id"), "movie_id", n_factors
        )
        to_delete = [raters, movies]

    rater, movie = F.col("rater"), F.col("film")
    terms = [
        rater[0],
        movie[0],
        *(rater[n] * movie[n] for n in range(1, n_factors + 1)),
    ]
    predicted = _clip_rating(mean + sum(F.coalesce(term, F.lit(0.0)) for term in terms))
    return (
        pairs.filter(F.col("known").isNull())
        .join(raters.toDF("rater_id", "rater"), "rater_id", "left")
        .join(movies.toDF("movie_id", "film"), "movie_id", "left")
        .select("rater_id", "movie_id", "rating", predicted.alias("predicted_rating"))
    )


def _fit_latent_factors(ratings: DataFrame, key: str, n_factors: int) -> DataFrame:
    """Solve for the bias and latent factors of each ``key``, holding the other side's ``profile`` fixed."""
    size = n_factors + 1
    penalty = np.diag([_BIAS_PENALTY] + [_TASTE_PENALTY] * n_factors)

    @F.arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(size)
        sums = equations.flatten().to_numpy().reshape(-1, len(rows) + size)
        gram = np.empty((len(sums), size, size))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, :-size]
        profiles = np.linalg.solve(gram + penalty, sums[:, -size:, None])
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * size, profiles.ravel()
        )

    fixed_profile = F.col("profile")
    inputs = [F.lit(1.0), *(fixed_profile[n] for n in range(1, size))]
    products = [a * b for a, b in combinations_with_replacement(inputs, 2)]
    products += [value * (F.col("above_mean") - fixed_profile[0]) for value in inputs]
    return materialize(
        ratings.groupBy(key).agg(solve(F.array(*map(F.sum, products))).alias("profile"))
    )


def _clip_rating(rating: Column) -> Column:
    return F.greatest(F.least(rating, F.lit(HIGHEST_RATING)), F.lit(LOWEST_RATING))
