"""Mailing list validation, deduplication and deal coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.schemas import ORIGIN

_ADDRESS = r"\A[^@ ]++@[^@ ]++\z"


def has_usable_address() -> Column:
    """Return whether the trimmed ``email`` has no spaces and exactly one ``@`` with text on both sides."""
    return F.col("email").isNotNull() & F.trim("email").rlike(_ADDRESS)


def current_subscriptions(signups: DataFrame) -> DataFrame:
    """Deduplicate sign-ups by valid, lower-cased email, keeping the latest user ID and home airport."""
    latest_signup = F.max(F.struct("subscribed_at", "user_id", "home_airport_id"))
    return (
        signups.filter(has_usable_address())
        .groupBy(F.lower(F.trim("email")).alias("email"))
        .agg(latest_signup.alias("latest"), F.count("*").alias("n_signups"))
        .select("email", "latest.user_id", "latest.home_airport_id", "n_signups")
    )


def subscriber_coverage(
    subscribers: DataFrame, route_lists: DataFrame, deals: DataFrame
) -> DataFrame:
    """Count subscribers and scored deals per home airport, with a ``status`` giving the reason if there are no deals."""
    home_key = "home_airport_id"
    subscriber_counts = (
        subscribers.fillna({home_key: ""})
        .groupBy(home_key)
        .agg(F.count("*").alias("n_subscribers"))
    )
    deal_counts = deals.groupBy(F.col(ORIGIN).alias(home_key)).agg(
        F.count("deal_value").alias("n_deals")
    )
    searched_airports = (
        route_lists.select(F.col("home_airport").alias(home_key))
        .distinct()
        .withColumn("searched", F.lit(True))
    )
    status = (
        F.when(F.col(home_key) == "", "no_home")
        .when(F.col("n_deals") > 0, "served")
        .when(F.col("searched"), "searched_no_deals")
        .otherwise("not_searched")
    )
    return (
        subscriber_counts.join(deal_counts, home_key, "left")
        .join(searched_airports, home_key, "left")
        .fillna({"n_deals": 0})
        .select(home_key, "n_subscribers", "n_deals", status.alias("status"))
    )
