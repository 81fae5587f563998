"""Movie rating reports."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators import ratings
from farehouse.sources.dataset import read_table


def top_titles_per_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most-rated titles per genre with their mean rating."""
    typed_ratings = ratings.type_ratings(read_table(spark, data_dir, "ratings"))
    return ratings.top_titles_per_genre(
        typed_ratings, read_table(spark, data_dir, "movies"), n
    )
