"""Deal scoring against each route's price history."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions import dates
from farehouse.operators.skew import skew_join, with_row_number, with_running_aggregates
from farehouse.operators.totals import (
    aggregate_daily_totals,
    merge_totals,
    route_totals,
    with_score,
)
from farehouse.schemas import (
    DESTINATION,
    ORIGIN,
    PRICE_TOTAL_TYPE,
    PULL_DATE,
    ROUTE_KEYS,
)

DEAL_COLUMNS = [
    *ROUTE_KEYS,
    "quote_price",
    "average_price",
    "deal_date",
    "deal_value",
    "min_price",
    "max_price",
]


def pulled_before(quotes: DataFrame, day: date) -> DataFrame:
    """Return the quotes pulled before ``day``, the history available to a run on that date."""
    return quotes.filter(F.col(PULL_DATE) < day)


def pulled_on(quotes: DataFrame, day: date) -> DataFrame:
    """Return the quotes pulled on ``day``."""
    return quotes.filter(F.col(PULL_DATE) == day)


def compute_deals(quotes: DataFrame, run_date: date) -> DataFrame:
    """Score the lowest fare in each route's latest pull before ``run_date`` against all pulls before that date.

    A positive ``deal_value`` is the fraction by which that fare is below the route's average.
    """
    return deals_from_totals(route_totals(pulled_before(quotes, run_date)), run_date)


def deals_from_totals(totals: DataFrame, run_date: date) -> DataFrame:
    """Compute the deals for ``run_date`` from the route totals of earlier pulls."""
    return (
        with_score(totals).withColumn("deal_date", F.lit(run_date)).select(DEAL_COLUMNS)
    )


def deals_on_dates(quotes: DataFrame, run_dates: Collection[date]) -> DataFrame:
    """Compute the deals for a small set of run dates in a single scan of the history."""
    next_run = F.coalesce(
        *(F.when(F.col(PULL_DATE) < day, F.lit(day)) for day in sorted(run_dates))
    )
    partial_totals = route_totals(
        pulled_before(quotes, max(run_dates)), [*ROUTE_KEYS, next_run.alias("next_run")]
    )
    exploded = partial_totals.withColumn(
        "deal_date", F.explode(F.array(*map(F.lit, set(run_dates))))
    )
    totals = merge_totals(
        exploded.filter(F.col("deal_date") >= F.col("next_run")),
        [*ROUTE_KEYS, "deal_date"],
    )
    return with_score(totals).select(DEAL_COLUMNS)


def deal_periods(quotes: DataFrame) -> DataFrame:
    """Return one deal per route and pull date, valid from the next day through ``next_pull_date`` inclusive."""
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("pull_date")
    cumulative_window = route_window.rowsBetween(Window.unboundedPreceding, 0)
    return with_score(
        aggregate_daily_totals(quotes).select(
            *ROUTE_KEYS,
            "pull_date",
            F.col("min_price").alias("quote_price"),
            F.sum("n_quotes").over(cumulative_window).alias("n_quotes"),
            F.sum("total_price")
            .over(cumulative_window)
            .cast(PRICE_TOTAL_TYPE)
            .alias("total_price"),
            F.min("min_price").over(cumulative_window).alias("min_price"),
            F.max("max_price").over(cumulative_window).alias("max_price"),
            F.lead("pull_date").over(route_window).alias("next_pull_date"),
            F.lead("min_price").over(route_window).alias("next_price"),
        )
    )


def compute_daily_deals(quotes: DataFrame) -> DataFrame:
    """Compute the deals for every run date from the day after the first pull to the day after the last."""
    last_run = F.date_add(quotes.agg(F.max(PULL_DATE)).scalar(), 1)
    return (
        deal_periods(quotes)
        .withColumn("stands_until", F.coalesce("next_pull_date", last_run))
        .withColumn(
            "age",
            F.explode(F.sequence(F.lit(1), F.datediff("stands_until", "pull_date"))),
        )
        .withColumn("deal_date", F.date_add("pull_date", "age"))
        .select(DEAL_COLUMNS)
    )


def backtest(quotes: DataFrame) -> DataFrame:
    """Count, per score band, the deals whose price held, rose or was missing in the pull on their run date.

    A deal is unchanged until its route is pulled again, so its run dates are counted rather than exploded.
    """
    pulls = quotes.agg(F.sort_array(F.collect_set(PULL_DATE)).alias("days"))
    calendar = pulls.select(
        F.size("days").alias("n_days"),
        F.posexplode("days").alias("position", "pull_date"),
    )
    calendar = calendar.select(
        "pull_date", (F.col("n_days") - F.col("position") - 1).alias("later_pulls")
    )
    later_pulls = F.col("later_pulls")
    n_runs = later_pulls - F.lead(later_pulls, default=0).over(
        Window.partitionBy(*ROUTE_KEYS).orderBy("pull_date")
    )
    return (
        deal_periods(quotes)
        # The calendar has one row per day, so it is small enough to broadcast.
        .join(F.broadcast(calendar), "pull_date")
        .withColumn("n_runs", n_runs)
        .filter((F.col("n_runs") > 0) & F.col("deal_value").isNotNull())
        .groupBy(F.floor("deal_value", 1).cast("decimal(12,1)").alias("score_band"))
        .agg(
            F.sum("n_runs").alias("n_deals"),
            F.count_if(F.col("next_price") <= F.col("quote_price")).alias("n_held"),
            F.count_if(F.col("next_price") > F.col("quote_price")).alias("n_dearer"),
            (F.sum("n_runs") - F.count("next_price")).alias("n_gone"),
        )
    )


def quotes_with_route_stats(quotes: DataFrame, run_date: date) -> DataFrame:
    """Return each quote pulled before ``run_date`` with its route statistics, score and 1-based recency rank."""
    history = pulled_before(quotes, run_date).select(
        "quote_id", *ROUTE_KEYS, PULL_DATE, "quote_price"
    )
    totals = route_totals(history).drop("last_pull_date", "quote_price")
    ranked = with_row_number(
        history,
        ROUTE_KEYS,
        [F.desc(PULL_DATE), "quote_price", "quote_id"],
        "recency_no",
    )
    return with_score(skew_join(ranked, totals, ROUTE_KEYS)).select(
        *history.columns,
        "average_price",
        "min_price",
        "max_price",
        "deal_value",
        "recency_no",
    )


def score_offers_as_of(offers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Score each priced offer against its route's quotes as of the time the offer was seen.

    Offers and quote loads are unioned into one timeline per route. Quotes loaded before the first offer,
    which are most of the history, are pre-aggregated into a single row per route.
    """
    route_cols = [
        F.col("home_airport").alias(ORIGIN),
        F.col("destination_airport").alias(DESTINATION),
    ]
    offer_events = offers.dropna(subset="price").select(
        *route_cols, F.col("seen_at").alias("at"), "offer_id", "price"
    )
    first_seen, last_seen = (
        F.timestamp_micros(F.lit(micros).cast("bigint"))
        for micros in offer_events.agg(
            F.unix_micros(F.min("at")), F.unix_micros(F.max("at"))
        ).first()
    )
    load_events = (
        quotes.filter(F.col("quote_datetime") <= last_seen)
        .groupBy(*ROUTE_KEYS, F.greatest("quote_datetime", first_seen).alias("at"))
        .agg(F.count("*").alias("n_loaded"), F.sum("quote_price").alias("price_loaded"))
    )
    recent = quotes.filter(F.col("quote_datetime").between(first_seen, last_seen))
    # Load events have a null offer_id, so they sort before offers with the same timestamp.
    timeline = with_running_aggregates(
        offer_events.distinct().unionByName(load_events, allowMissingColumns=True),
        ROUTE_KEYS,
        ["at", F.asc_nulls_first("offer_id")],
        sums={
            "n_quotes": F.coalesce("n_loaded", F.lit(0)),
            "total_price": F.col("price_loaded"),
        },
        sized_by=offer_events.select(ROUTE_KEYS).unionByName(recent.select(ROUTE_KEYS)),
    )
    totals = timeline.dropna(subset="offer_id").withColumn(
        "total_price", F.col("total_price").cast(PRICE_TOTAL_TYPE)
    )
    return with_score(totals, "price").select(
        "offer_id", "price", "n_quotes", "average_price", "deal_value"
    )


def bookable_weekend_deals(quotes: DataFrame, run_date: date) -> DataFrame:
    """Score the day's cheapest quote per route and weekend against earlier quotes the same number of weekends ahead."""
    keys = [*ROUTE_KEYS, "weekend_no"]
    weekend_quotes = quotes.withColumn(
        "weekend_no", dates.weekend_number(PULL_DATE, dates.departure_date())
    )
    candidates = pulled_on(weekend_quotes, run_date).filter(
        F.col("weekend_no").between(1, dates.WEEKENDS_AHEAD)
    )
    deals = _score_cheapest_candidates(
        candidates, pulled_before(weekend_quotes, run_date), keys
    )
    return deals.select(
        *keys, "quote_id", "quote_price", "deep_link", "average_price", "deal_value"
    )


def weekly_picks(quotes: DataFrame, week_start: date) -> DataFrame:
    """Score each route's cheapest quote pulled during the week and departing after it against earlier pulls."""
    week_end = week_start + timedelta(days=6)
    upcoming = quotes.filter(
        F.col(PULL_DATE).between(week_start, week_end)
        & (F.col("date_departure_key") > dates.to_date_key(F.lit(week_end)))
    )
    return _score_cheapest_candidates(
        upcoming, pulled_before(quotes, week_start), ROUTE_KEYS
    )


def _score_cheapest_candidates(
    candidates: DataFrame, history: DataFrame, keys: list[str]
) -> DataFrame:
    """Score the cheapest candidate per key against that key's history. ``deep_link`` is read only for candidates."""
    min_quote = F.min(
        F.struct("quote_price", "quote_id", "date_departure_key", "deep_link")
    )
    cheapest = (
        candidates.groupBy(*keys).agg(min_quote.alias("pick")).select(*keys, "pick.*")
    )
    totals = route_totals(history, keys).select(*keys, "n_quotes", "total_price")
    return with_score(cheapest.join(totals, keys, "left")).drop(
        "n_quotes", "total_price"
    )
