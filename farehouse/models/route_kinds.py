"""Route clustering by fare level, volatility and share of direct flights."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.totals import filter_positive_prices
from farehouse.schemas import ROUTE_KEYS
from farehouse.sources.scratch import materialize

FEATURE_COLUMNS = ["mean_log_price", "sd_log_price", "direct_share"]

# Features with a lower standard deviation across routes vary only by rounding error and are ignored.
_MIN_STDDEV = 1e-12


def route_features(quotes: DataFrame) -> DataFrame:
    """Compute each route's log price mean and population standard deviation, and its share of direct flights."""
    log_price = F.log("quote_price")
    is_constant = F.min("quote_price") == F.max("quote_price")
    return (
        filter_positive_prices(quotes)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.avg(log_price).alias("mean_log_price"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop(log_price))
            .alias("sd_log_price"),
            F.avg(F.col("direct_flight").cast("double")).alias("direct_share"),
        )
    )


def cluster_routes(
    quotes: DataFrame, n_clusters: int = 5, seed: int = 123
) -> DataFrame:
    """Add a ``cluster_id`` to :func:`route_features` using k-means on the features scaled to unit variance."""
    routes = materialize(route_features(quotes))
    stddevs = (
        routes.agg(*(F.stddev_pop(name).alias(name) for name in FEATURE_COLUMNS))
        .first()
        .asDict()
    )
    scaled = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled:
        return routes.withColumn("cluster_id", F.lit(0))
    # Round so that floating-point summation order cannot separate otherwise identical routes.
    points = routes.withColumn(
        "features", array_to_vector(F.array(*(F.round(value, 9) for value in scaled)))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    ).fit(points)
    return model.transform(points).drop("features")
