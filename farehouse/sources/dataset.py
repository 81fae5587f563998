"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse import schemas
from farehouse.session import configure
from farehouse.sources import filesystem

TABLE_SCHEMAS = {
    "route_lists": schemas.ROUTE_LISTS,
    "raw_responses": schemas.LANDED_FILES,
    "quote_fact": schemas.QUOTES,
    "reseller_quotes": schemas.RESELLER_QUOTES,
    "price_checks": schemas.PRICE_CHECKS,
    "fare_offers": schemas.OFFERS,
    "subscribed_users": schemas.SUBSCRIBERS,
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS_TEXT,
}

# By default, the streaming file source skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 2**38
) -> DataFrame:
    """Read an input table as a file stream with no file age limit, up to 256 GiB per micro-batch by default."""
    path = f"{data_dir}/{name}.parquet"
    if not filesystem.is_folder(spark, path):
        # The streaming file source requires a directory or glob, so match a single file with a glob pattern.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=max_bytes_per_trigger, **NO_FILE_AGE_LIMIT_OPTIONS
    ).parquet(path)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the columns of ``schema``, in order, and cast them to their declared types."""
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can be pruned from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
