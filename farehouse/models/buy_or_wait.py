"""Model of the probability that a weekend's fare drops within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.models.fares import HORIZON_DAYS, rush
from farehouse.models.linear import Features, clip, fit_logistic
from farehouse.operators.totals import (
    filter_positive_prices,
    aggregate_weekend_min_prices,
)
from farehouse.schemas import ROUTE_KEYS, ROUTE_WEEKEND_KEYS
from farehouse.sources.scratch import materialize


def fall_probabilities(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Return the prediction ``p_fall`` and label ``fell`` for minimum fares pulled in the week from ``cutoff``.

    Only fares quoted again within the horizon are included. To avoid leakage, the model trains only on
    examples whose label window ends before the cutoff, and features use only data known at the pull date.
    """
    horizon = timedelta(days=HORIZON_DAYS)
    examples = materialize(
        _build_examples(quotes).filter(
            F.col("fell").isNotNull() & (F.col("pull_date") < cutoff + horizon)
        )
    )
    features = _features()
    model = fit_logistic(
        examples.filter(F.col("pull_date") < cutoff - horizon), features, F.col("fell")
    )
    return examples.filter(F.col("pull_date") >= cutoff).select(
        *ROUTE_WEEKEND_KEYS,
        "pull_date",
        "quote_price",
        "fell",
        model.probability(features).alias("p_fall")
    )


def _build_examples(quotes: DataFrame) -> DataFrame:
    """Return the minimum fare per route, weekend and pull date, with point-in-time features and the label."""
    route_window = (
        Window.partitionBy(*ROUTE_KEYS)
        .orderBy("day_no")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    weekend_window = Window.partitionBy(*ROUTE_WEEKEND_KEYS).orderBy("day_no")
    log_price = F.col("log_price")
    lead_days = F.datediff("weekend_start", "pull_date")
    return (
        aggregate_weekend_min_prices(filter_positive_prices(quotes))
        .withColumns(
            {
                "day_no": F.unix_date("pull_date"),
                "log_price": F.log("quote_price"),
                "lead_days": lead_days,
            }
        )
        .withColumns(
            {
                "above_route": log_price - F.avg(log_price).over(route_window),
                "usual_rush": F.avg(rush(lead_days)).over(route_window),
                "n_seen": F.count("*").over(route_window),
            }
        )
        .withColumns(
            {
                "above_weekend": log_price - F.avg(log_price).over(weekend_window),
                "days_since_pull": F.col("day_no")
                - F.lag("day_no").over(weekend_window),
                "fell": F.min("quote_price").over(
                    weekend_window.rangeBetween(1, HORIZON_DAYS)
                )
                < F.col("quote_price"),
            }
        )
    )


def _features() -> Features:
    above_route = clip(F.col("above_route"), 1.0)
    # A weekend is no longer searched from its Friday on, so short lead times leave fewer pulls to observe a drop.
    remaining_pulls = F.least(
        F.greatest(F.col("lead_days") - 1, F.lit(1)), F.lit(HORIZON_DAYS)
    )
    return {
        "above_route": above_route,
        "above_thin_route": above_route / F.sqrt("n_seen"),
        "above_weekend": clip(F.col("above_weekend"), 1.0),
        "rush": rush(F.col("lead_days")),
        "early_rush": F.sqrt(rush(F.col("lead_days"))),
        "usual_rush": F.col("usual_rush"),
        "pulls_left": F.log(remaining_pulls),
        "days_since_pull": F.log(F.coalesce("days_since_pull", F.lit(1))),
    }
