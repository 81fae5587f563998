"""Fare prediction and forecasts of each route's daily minimum price.

Both models predict the deviation of the log price from the route's baseline, with coefficients shared
across routes. Training mirrors inference: the last week before the cutoff provides the labels and the
earlier weeks provide the historical features.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions import dates
from farehouse.models.linear import Features, clip, fit_linear
from farehouse.operators.skew import skew_join
from farehouse.operators.totals import aggregate_daily_totals, filter_positive_prices
from farehouse.schemas import PULL_DATE, ROUTE_KEYS, ROUTE_WEEKEND_KEYS
from farehouse.sources.scratch import materialize

HORIZON_DAYS = 7

# Clip log deviations at about a factor of two to limit the influence of pricing errors.
_MAX_DEVIATION = 0.7


def rush(lead_days: Column) -> Column:
    """Return an exponential decay of lead time, 1 on the departure day. Models the rise in fares near departure."""
    return F.exp(-F.greatest(lead_days, F.lit(0)) / 6)


def predict_fares(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Return a ``predicted_price`` for each positive-price quote pulled on or after ``cutoff``.

    Only earlier prices are used for training. Routes without history use the global mean as their baseline.
    """
    departure = dates.departure_date()
    fares = filter_positive_prices(quotes).select(
        "quote_id",
        "quote_price",
        *ROUTE_KEYS,
        F.col(PULL_DATE).alias("pull_date"),
        dates.weekend_start(departure).alias("weekend_start"),
        F.log("quote_price").alias("log_price"),
        rush(F.datediff(departure, PULL_DATE)).alias("rush"),
        F.col("direct_flight").cast("double").alias("direct"),
        (dates.days_since_friday(departure) == 1).cast("double").alias("saturday"),
    )
    feature_cols = ["rush", "direct", "saturday"]

    def with_history(targets: DataFrame, as_of: date) -> DataFrame:
        history = fares.filter(F.col("pull_date") < as_of)
        baseline = history.groupBy(*ROUTE_KEYS).agg(
            _weighted_profile(feature_cols, F.lit(1.0)).alias("usual")
        )
        recent = history.groupBy(*ROUTE_WEEKEND_KEYS).agg(
            _weighted_profile(feature_cols, _fading(as_of, 2)).alias("recent")
        )
        enriched = skew_join(
            skew_join(targets, baseline, ROUTE_KEYS, "left"),
            recent,
            ROUTE_WEEKEND_KEYS,
            "left",
        )
        return enriched.withColumn("days_ahead", F.datediff("pull_date", F.lit(as_of)))

    features = _features(feature_cols, ["recent"])
    train_start = cutoff - timedelta(days=HORIZON_DAYS)
    last_week = fares.filter(
        (F.col("pull_date") >= train_start) & (F.col("pull_date") < cutoff)
    )
    model = fit_linear(
        with_history(last_week, train_start).dropna(subset="usual"),
        features,
        _deviation(),
    )

    global_mean = (
        fares.filter(F.col("pull_date") < cutoff).agg(F.avg("log_price")).scalar()
    )
    predicted = F.exp(
        F.coalesce("usual.log_price", global_mean, F.lit(0.0)) + model.value(features)
    )
    targets = with_history(fares.filter(F.col("pull_date") >= cutoff), cutoff)
    return targets.select("quote_id", "quote_price", predicted.alias("predicted_price"))


def forecast_lows(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Return each known route's daily ``forecast_low`` for the week from ``cutoff``, with ``actual_low`` if any."""
    last_day = cutoff + timedelta(days=HORIZON_DAYS - 1)
    daily_totals = aggregate_daily_totals(
        filter_positive_prices(quotes).filter(F.col(PULL_DATE) <= last_day)
    )
    lows = materialize(
        daily_totals.select(
            *ROUTE_KEYS, "pull_date", F.col("min_price").alias("actual_low")
        )
    )
    # Daily lows rise during the week and drop on Friday, when a new, distant weekend enters the search window.
    derived_cols = {
        "log_price": F.log("actual_low"),
        "weekday": dates.days_since_friday("pull_date") / 6,
    }
    feature_cols = ["weekday"]
    decay_days = {"recent": 1.5, "lately": 10}

    def build_forecast_inputs(as_of: date) -> DataFrame:
        profiles = [
            _weighted_profile(feature_cols, _fading(as_of, days)).alias(name)
            for name, days in decay_days.items()
        ]
        return (
            lows.filter(F.col("pull_date") < as_of)
            .withColumns(derived_cols)
            .groupBy(*ROUTE_KEYS)
            .agg(_weighted_profile(feature_cols, F.lit(1.0)).alias("usual"), *profiles)
            .withColumn(
                "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
            )
            .withColumn("pull_date", F.date_add(F.lit(as_of), "days_ahead"))
            .join(
                lows.filter(F.col("pull_date") >= as_of),
                [*ROUTE_KEYS, "pull_date"],
                "left",
            )
            .withColumns(derived_cols)
        )

    features = _features(feature_cols, list(decay_days))
    training = build_forecast_inputs(cutoff - timedelta(days=HORIZON_DAYS)).dropna(
        subset="actual_low"
    )
    forecast = F.exp(
        F.col("usual.log_price")
        + fit_linear(training, features, _deviation()).value(features)
    )
    return build_forecast_inputs(cutoff).select(
        *ROUTE_KEYS,
        F.col("pull_date").alias("forecast_date"),
        "actual_low",
        forecast.alias("forecast_low"),
    )


def _fading(as_of: date, decay_days: float) -> Column:
    """Return a pull's weight: 1 on the day before ``as_of``, decaying exponentially with age."""
    return F.exp((F.datediff("pull_date", F.lit(as_of)) + 1) / decay_days)


def _weighted_profile(feature_cols: list[str], weight: Column) -> Column:
    """Return the weighted means of log price and features, plus ``trust``, a 0-1 shrinkage factor from total weight."""
    total = F.sum(weight)
    means = (
        F.try_divide(F.sum(weight * F.col(name)), total).alias(name)
        for name in ["log_price", *feature_cols]
    )
    return F.struct(*means, (total / (total + 0.2)).alias("trust"))


def _deviation() -> Column:
    return clip(F.col("log_price") - F.col("usual.log_price"), _MAX_DEVIATION)


def _features(feature_cols: list[str], profiles: list[str]) -> Features:
    """Build features from the deviations of a row and its recent profiles from the route's baseline."""
    baseline = F.col("usual")
    features = {name: clip(F.col(name) - baseline[name], 1.0) for name in feature_cols}
    for profile in profiles:
        for name in ["log_price", *feature_cols]:
            delta = clip(
                (F.col(profile)[name] - baseline[name]) * F.col(profile).trust,
                _MAX_DEVIATION,
            )
            features[f"{profile}_{name}"] = delta
            features[f"{profile}_{name}_fading"] = delta * F.exp(
                -F.col("days_ahead") / 3
            )
    return features
