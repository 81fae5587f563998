"""Model training and inference over the input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.models import fares, mistakes, route_kinds, tastes
from farehouse.models.buy_or_wait import fall_probabilities
from farehouse.operators.deals import compute_deals, pulled_before
from farehouse.operators.ratings import type_ratings
from farehouse.plans import defaults
from farehouse.sources.dataset import read_table


def predict_fares(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FARE_CUTOFF
) -> DataFrame:
    """Predict each recent quote's price from its route, dates and direct-flight flag."""
    return fares.predict_fares(read_table(spark, data_dir, "quote_fact"), cutoff)


def buy_or_wait(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.PRICE_DROP_CUTOFF
) -> DataFrame:
    """Estimate the probability that a weekend's fare drops within seven days."""
    return fall_probabilities(read_table(spark, data_dir, "quote_fact"), cutoff)


def forecast_route_fares(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.FARE_CUTOFF
) -> DataFrame:
    """Forecast each route's daily minimum fare over a one-week horizon."""
    return fares.forecast_lows(read_table(spark, data_dir, "quote_fact"), cutoff)


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into five clusters by price level, volatility and share of direct flights."""
    return route_kinds.cluster_routes(read_table(spark, data_dir, "quote_fact"))


def detect_mistake_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each quote is a mistake fare rather than a sale."""
    return mistakes.score_mistakes(read_table(spark, data_dir, "quote_fact"))


def detect_reseller_mistakes(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.PRICE_DROP_CUTOFF
) -> DataFrame:
    """Train on spot checks to distinguish the reseller's minor and major pricing errors from genuine sales."""
    quotes, checks = (
        read_table(spark, data_dir, name)
        for name in ("reseller_quotes", "price_checks")
    )
    return mistakes.score_by_checks(quotes, checks, cutoff)


def false_deals_removed(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.PRICE_DROP_CUTOFF
) -> DataFrame:
    """Count the false and genuine reseller deals removed by mistake-fare filtering per holdout day."""
    return mistakes.vetting_outcomes(detect_reseller_mistakes(spark, data_dir, cutoff))


def vetted_deals(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Score deals after filtering out mistake fares, so those fares are not served and do not skew averages."""
    scored_quotes = mistakes.score_mistakes(
        pulled_before(read_table(spark, data_dir, "quote_fact"), run_date)
    )
    return compute_deals(scored_quotes.filter(~scored_quotes.is_mistake), run_date)


def vetting_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.PRICE_DROP_CUTOFF
) -> DataFrame:
    """Count the false and genuine reseller deals removed by the unsupervised model used in ``vetted_deals``."""
    quotes, checks = (
        read_table(spark, data_dir, name)
        for name in ("reseller_quotes", "price_checks")
    )
    return mistakes.vetting_outcomes(
        mistakes.with_check_labels(mistakes.score_mistakes(quotes, cutoff), checks)
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: datetime = defaults.RATING_CUTOFF
) -> DataFrame:
    """Predict ratings for the rater-movie pairs first rated after the cutoff."""
    return tastes.predict_ratings(
        type_ratings(read_table(spark, data_dir, "ratings")), cutoff
    )
