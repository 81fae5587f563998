"""Ad hoc SQL over the fare tables."""

from pyspark.sql import DataFrame, SparkSession

# One airport's deals on a run date. Both parameters are pushed down as scan filters.
AIRPORT_DEALS_SQL = """
    WITH routes AS (
        SELECT origin_airport_cd, destination_airport_cd,
               max_by(quote_price, struct(date_of_api_pull_key, -quote_price)) AS quote_price,
               cast(sum(quote_price) / count(*) AS decimal(12,2)) AS average_price,
               min(quote_price) AS min_price, max(quote_price) AS max_price
        FROM quote_fact
        WHERE origin_airport_cd = :airport AND date_of_api_pull_key < :run_date
        GROUP BY ALL
    )
    SELECT origin_airport_cd, destination_airport_cd, quote_price, average_price, :run_date AS deal_date,
           try_cast(try_divide(average_price - quote_price, average_price) AS decimal(12,2)) AS deal_value,
           min_price, max_price
    FROM routes
"""


def run_sql(
    spark: SparkSession, query: str, tables: dict[str, DataFrame], **parameters: object
) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run a SQL query.

    ``parameters`` are bound to named markers such as ``:airport``, never interpolated into the query.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=parameters)
