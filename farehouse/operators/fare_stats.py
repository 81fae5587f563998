"""Fare trend and comparison statistics.

Quotes are first aggregated to one row per route and day, weekend or lead time. Windows run only on
those rows, so partition size is bounded by the date range regardless of a route's quote count.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import dates, prices
from farehouse.operators.totals import (
    aggregate_daily_totals,
    merged_price_aggregates,
    price_aggregates,
    filter_positive_prices,
    aggregate_weekend_min_prices,
    with_weekend_start,
)
from farehouse.schemas import (
    DESTINATION,
    ORIGIN,
    PRICE_TYPE,
    PRICE_TOTAL_TYPE,
    PULL_DATE,
    ROUTE_KEYS,
    ROUTE_WEEKEND_KEYS,
)


def price_drops(quotes: DataFrame, min_drop: Decimal = Decimal("0.2")) -> DataFrame:
    """Return pulls where a route's minimum price for a weekend fell by at least the fraction ``min_drop``."""
    pull_window = Window.partitionBy(*ROUTE_WEEKEND_KEYS).orderBy("pull_date")
    price = F.col("quote_price")
    previous_price = F.col("previous_price")
    return (
        aggregate_weekend_min_prices(filter_positive_prices(quotes))
        .withColumn("previous_date", F.lag("pull_date").over(pull_window))
        .withColumn("previous_price", F.lag(price).over(pull_window))
        .filter(price <= previous_price * F.lit(1 - min_drop))
        .withColumn("saving", (previous_price - price).cast(PRICE_TYPE))
    )


def rolling_fares(quotes: DataFrame) -> DataFrame:
    """Compute each route's daily minimum price and rolling statistics over that day and the previous six."""
    week_window = Window.partitionBy(*ROUTE_KEYS).orderBy("day_no").rangeBetween(-6, 0)
    n_quotes = F.sum("n_quotes").over(week_window)
    return (
        aggregate_daily_totals(quotes)
        .withColumn("day_no", F.unix_date("pull_date"))
        .select(
            *ROUTE_KEYS,
            "pull_date",
            F.col("min_price").alias("day_low"),
            n_quotes.alias("n_quotes"),
            prices.mean_price(
                F.sum("total_price").over(week_window).cast(PRICE_TOTAL_TYPE), n_quotes
            ).alias("week_average"),
            F.min("min_price").over(week_window).alias("week_low"),
            F.max("max_price").over(week_window).alias("week_high"),
        )
    )


def booking_curve(quotes: DataFrame) -> DataFrame:
    """Compute the mean fare per origin and lead time in days, both absolute and relative to each route's mean."""
    lead_days = F.datediff(dates.departure_date(), PULL_DATE)
    route_window = Window.partitionBy(*ROUTE_KEYS)
    n_quotes = F.sum("n")
    return (
        filter_positive_prices(quotes)
        .groupBy(*ROUTE_KEYS, lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("quote_price").cast("double")).alias("total"),
        )
        .withColumn(
            "route_mean",
            F.sum("total").over(route_window) / n_quotes.over(route_window),
        )
        .groupBy(ORIGIN, "lead_days")
        .agg(
            n_quotes.alias("n_quotes"),
            (F.sum("total") / n_quotes).alias("mean_price"),
            (F.sum(F.col("total") / F.col("route_mean")) / n_quotes).alias(
                "mean_relative_price"
            ),
        )
    )


def fare_rollup(quotes: DataFrame) -> DataFrame:
    """Aggregate fares by route and departure month, with route and origin subtotals and a grand total.

    Pull dates are encoded as 64-day bitmasks. These merge like sums, so quotes are pre-aggregated once,
    before the four grouping sets expand the rows, and the distinct day count stays exact.
    """
    keys = [*ROUTE_KEYS, "departure_month"]
    day = F.unix_date(PULL_DATE)
    month = (F.col("date_departure_key") / 100).cast("int")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, 64))
    monthly_totals = (
        quotes.withColumns({"departure_month": month, "span": F.shiftright(day, 6)})
        .groupBy(*keys, "span")
        .agg(
            *price_aggregates(),
            F.count_if("direct_flight").alias("n_direct"),
            F.bit_or(day_bit).alias("days"),
        )
    )
    aggregates = [*merged_price_aggregates(), F.sum("n_direct").alias("n_direct")]
    grain = (
        F.when(F.grouping(ORIGIN) == 1, "all")
        .when(F.grouping(DESTINATION) == 1, "origin")
        .when(F.grouping("departure_month") == 1, "route")
        .otherwise("month")
    )
    average_price = prices.mean_price("total_price", "n_quotes").alias("average_price")
    return (
        monthly_totals.groupingSets(
            [["span", *keys[:depth]] for depth in range(len(keys) + 1)], "span", *keys
        )
        .agg(grain.alias("grain"), *aggregates, F.bit_or("days").alias("days"))
        .groupBy("grain", *keys)
        .agg(*aggregates, F.sum(F.bit_count("days")).alias("n_pull_days"))
        .select(
            "grain",
            *keys,
            "n_quotes",
            "n_direct",
            "n_pull_days",
            "min_price",
            "max_price",
            average_price,
        )
    )


def weekend_fare_matrix(quotes: DataFrame) -> DataFrame:
    """Pivot minimum prices by upcoming weekend for each route and pull date, and identify the cheapest weekend."""
    weekends = range(1, dates.WEEKENDS_AHEAD + 1)
    min_price = F.least(*(f"price_{n}" for n in weekends))
    return (
        quotes.withColumn(
            "weekend_no", dates.weekend_number(PULL_DATE, dates.departure_date())
        )
        .groupBy(*ROUTE_KEYS, F.col(PULL_DATE).alias("pull_date"))
        .agg(
            *(
                F.min(F.when(F.col("weekend_no") == n, F.col("quote_price"))).alias(
                    f"price_{n}"
                )
                for n in weekends
            )
        )
        .filter(min_price.isNotNull())
        .withColumn(
            "best_weekend_no",
            F.coalesce(
                *(F.when(F.col(f"price_{n}") == min_price, n) for n in weekends)
            ),
        )
    )


def direct_flight_premium(quotes: DataFrame) -> DataFrame:
    """Compute each route's direct-flight premium over weekends that have both direct and connecting fares."""
    is_direct = F.col("direct_flight")
    price = F.col("quote_price")
    n_weekends = F.count("*")
    return (
        with_weekend_start(filter_positive_prices(quotes))
        .groupBy(*ROUTE_WEEKEND_KEYS)
        .agg(
            F.min(F.when(is_direct, price)).alias("direct"),
            F.min(F.when(~is_direct, price)).alias("connecting"),
        )
        .dropna(subset=["direct", "connecting"])
        .groupBy(*ROUTE_KEYS)
        .agg(
            n_weekends.alias("n_weekends"),
            prices.mean_price(F.sum("direct"), n_weekends).alias("direct_price"),
            prices.mean_price(F.sum("connecting"), n_weekends).alias(
                "connecting_price"
            ),
        )
        .withColumn(
            "premium",
            (F.col("direct_price") - F.col("connecting_price")).cast(PRICE_TYPE),
        )
    )


def price_trends(quotes: DataFrame) -> DataFrame:
    """Fit a least-squares line to each route's daily minimum prices, with day 0 at its first pull date."""
    day = F.unix_date("pull_date").cast("double")
    min_price = F.col("min_price").cast("double")
    slope = F.regr_slope(min_price, day)
    mean_day_offset = (F.sum(day) - F.count("*") * F.min(day)) / F.count("*")
    return (
        aggregate_daily_totals(filter_positive_prices(quotes))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("n_days"),
            _snap_to_zero(slope).alias("slope"),
            _snap_to_zero(F.avg(min_price) - slope * mean_day_offset).alias(
                "intercept"
            ),
        )
        .filter(F.col("n_days") >= 2)
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
