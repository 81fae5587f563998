"""Classifiers that distinguish pricing errors from real sales.

Spot checks of the checkout price are the best labels. Without them, labels are inferred from later
pulls: a sale persists, whereas an error appears suddenly and reverts within two pulls. Neither model
uses features from later pulls, so both can score the quotes about to be served.
"""

import math
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.models.linear import clip, fit_logistic
from farehouse.operators.distributions import route_medians
from farehouse.operators.skew import skew_join, top_per_group
from farehouse.operators.totals import filter_positive_prices, with_weekend_start
from farehouse.schemas import PULL_DATE, ROUTE_KEYS, ROUTE_WEEKEND_KEYS
from farehouse.sources.scratch import materialize

# A price counts as corrected if it differs by this factor, in one direction, from its route median and nearby pulls.
CORRECTION_FACTOR = 1.5
# A spot-checked price is labelled wrong if the checkout price differs from it by more than this factor.
CHECKOUT_FACTOR = 1.3
# The baseline rule that a model must outperform flags prices beyond this factor of their route's median.
RULE_FACTOR = 4

_OUTPUT_COLUMNS = [
    "quote_id",
    *ROUTE_KEYS,
    PULL_DATE,
    "quote_price",
    "median_price",
    "held_out",
]
_GAP_COLUMNS = ["to_median", "to_before", "to_others"]
_MAX_GAP = 2.0


def score_mistakes(quotes: DataFrame, cutoff: date = date.max) -> DataFrame:
    """Return each quote's id, route, pull date and price, with ``median_price``, ``p_mistake`` and ``is_mistake``.

    The model is trained on labels inferred from price corrections before ``cutoff``; ``held_out`` marks
    the remaining pulls. Non-positive prices are always flagged.
    """
    price_gaps = materialize(_compute_price_gaps(quotes, cutoff))
    gap_cols = ["to_median", "to_before", "to_later"]
    threshold = math.log(CORRECTION_FACTOR)
    was_corrected = (F.least(*gap_cols) > threshold) | (
        F.greatest(*gap_cols) < -threshold
    )
    return _fit_and_score(
        price_gaps, F.when(F.col("to_later").isNotNull(), was_corrected)
    )


def score_by_checks(quotes: DataFrame, checks: DataFrame, cutoff: date) -> DataFrame:
    """Score quotes like :func:`score_mistakes`, but train on labels from ``checks``, added as ``was_wrong``."""
    return _fit_and_score(
        materialize(with_check_labels(_compute_price_gaps(quotes, cutoff), checks)),
        F.col("was_wrong"),
    )


def with_check_labels(quotes: DataFrame, checks: DataFrame) -> DataFrame:
    """Add the ``was_wrong`` label by comparing quoted and checkout prices; null if there is no checkout price."""
    checkout = F.col("checkout_price")
    price = F.col("quote_price")
    return (
        quotes.join(checks.select("quote_id", checkout).distinct(), "quote_id", "left")
        .withColumn(
            "was_wrong",
            (checkout > price * CHECKOUT_FACTOR) | (price > checkout * CHECKOUT_FACTOR),
        )
        .drop("checkout_price")
    )


def vetting_outcomes(scored: DataFrame) -> DataFrame:
    """Count the false and valid deals that vetting removes, per held-out ``pull_date`` of scored, labelled quotes.

    A route's lowest fare in a pull is the price of its next deal. Spot checks of that price label the deal
    ``false`` or ``sound`` (valid); unchecked deals are neither. A deal is removed if all quotes at its price
    are flagged. The ``_by_rule`` counts use the four-times-median baseline, for comparison.
    """
    price = F.col("quote_price")
    median = F.col("median_price")
    route_day_keys = [*ROUTE_KEYS, PULL_DATE]
    violates_rule = (
        (price <= 0) | (price * RULE_FACTOR < median) | (price > median * RULE_FACTOR)
    )
    fares = (
        scored.filter("held_out")
        .groupBy(*route_day_keys, price)
        .agg(
            F.bool_or("was_wrong").alias("is_false"),
            F.bool_and("is_mistake").alias("removed"),
            F.bool_and(violates_rule).alias("removed_by_rule"),
        )
    )
    label_conditions = {"false": F.col("is_false"), "sound": ~F.col("is_false")}
    counts = [
        F.count_if(condition).alias(f"n_{label}")
        for label, condition in label_conditions.items()
    ]
    counts += [
        F.count_if(condition & F.col(outcome)).alias(f"n_{label}_{outcome}")
        for outcome in ("removed", "removed_by_rule")
        for label, condition in label_conditions.items()
    ]
    deals = top_per_group(fares, route_day_keys, [price], 1, "price_rank")
    return deals.groupBy(F.col(PULL_DATE).alias("pull_date")).agg(
        F.count("*").alias("n_deals"), *counts
    )


def _compute_price_gaps(quotes: DataFrame, cutoff: date) -> DataFrame:
    """Compute each quote's log price gaps to its route median, its previous pull and the day's other weekends.

    ``to_later`` is the gap to the pull after next, or to the next if that is the last. Both it and the
    median exclude held-out pulls to avoid data leakage.
    """
    dated = with_weekend_start(quotes).withColumn(
        "held_out", F.col(PULL_DATE) >= cutoff
    )
    log_price = F.log("quote_price")
    level = F.col("level")
    is_training = ~F.col("held_out")
    day_window = Window.partitionBy(*ROUTE_KEYS, PULL_DATE)
    pull_window = Window.partitionBy(*ROUTE_WEEKEND_KEYS).orderBy(PULL_DATE)
    pulls = (
        filter_positive_prices(dated)
        .groupBy(*ROUTE_WEEKEND_KEYS, PULL_DATE, "held_out")
        .agg(F.avg(log_price).alias("level"))
        .select(
            *ROUTE_WEEKEND_KEYS,
            PULL_DATE,
            F.lag(level).over(pull_window).alias("before"),
            F.coalesce(
                *(
                    F.lead(F.when(is_training, level), n).over(pull_window)
                    for n in (2, 1)
                )
            ).alias("later"),
            F.try_divide(
                F.sum(level).over(day_window) - level,
                F.count(level).over(day_window) - 1,
            ).alias("others"),
        )
        .join(
            route_medians(filter_positive_prices(dated).filter(is_training)),
            ROUTE_KEYS,
            "left",
        )
    )
    to_median = log_price - F.log("median_price")
    return skew_join(dated, pulls, [*ROUTE_WEEKEND_KEYS, PULL_DATE], "left").select(
        *_OUTPUT_COLUMNS,
        to_median.alias("to_median"),
        *(
            F.coalesce(log_price - F.col(name), to_median).alias(f"to_{name}")
            for name in ("before", "others")
        ),
        (log_price - F.col("later")).alias("to_later"),
    )


def _fit_and_score(price_gaps: DataFrame, label: Column) -> DataFrame:
    """Train on labelled rows that are not held out, then score every quote and drop the gap columns."""
    features = {
        f"{side} {' and '.join(names)}": _min_positive_gap(
            [sign * F.col(name) for name in names]
        )
        for side, sign in (("above", 1), ("below", -1))
        for n in (1, 2, 3)
        for names in combinations(_GAP_COLUMNS, n)
    }
    # Rounded gaps have low cardinality, so fit on aggregated counts instead of individual quotes.
    rounded = (
        F.round(clip(F.col(name), _MAX_GAP), 1).alias(name) for name in _GAP_COLUMNS
    )
    labelled = filter_positive_prices(price_gaps).filter(
        ~F.col("held_out") & label.isNotNull()
    )
    training = labelled.groupBy(*rounded, label.alias("label")).count()
    model = fit_logistic(training, features, F.col("label"), times="count")

    p_mistake = F.when(F.col("quote_price") > 0, model.probability(features)).otherwise(
        1.0
    )
    scored = price_gaps.withColumn("p_mistake", p_mistake).withColumn(
        "is_mistake", F.col("p_mistake") > 0.5
    )
    return scored.drop(*_GAP_COLUMNS, "to_later")


def _min_positive_gap(gaps: list[Column]) -> Column:
    """Return the smallest clipped log price gap, floored at zero. Null gaps count as zero."""
    return F.greatest(
        F.lit(0.0), F.array_min(F.array(*(clip(gap, _MAX_GAP) for gap in gaps)))
    )
