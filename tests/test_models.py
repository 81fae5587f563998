"""Test that models beat simple baselines on held-out data, avoid data leakage, and handle sparse input."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.models import fares, mistakes, route_kinds
from farehouse.models.buy_or_wait import fall_probabilities
from farehouse.plans import predictions
from farehouse.plans.common_sql import DATED_QUOTES
from farehouse.plans.defaults import PRICE_DROP_CUTOFF, FARE_CUTOFF, RATING_CUTOFF
from farehouse.plans.ratings_sql import TYPED_RATINGS
from farehouse.schemas import PULL_DATE, ROUTE_KEYS
from farehouse.sources.dataset import read_table
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    make_quote,
    collect_sorted_rows,
    run_duckdb,
    table,
)


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def training(sample_dir):
    quotes = pd.read_parquet(f"{sample_dir}/quote_fact.parquet")
    quotes = quotes[(quotes.quote_price > 0) & (quotes[PULL_DATE] < FARE_CUTOFF)]
    return quotes.assign(log_price=log(quotes.quote_price))


@pytest.fixture
def awkward_quotes(spark, awkward_dir):
    return read_table(spark, awkward_dir, "quote_fact")


def log(prices):
    return np.log(prices.astype(float))


def root_mean_square(errors):
    return np.sqrt((errors**2).mean())


def raise_prices_from(quotes, start_date):
    factor = F.when(
        F.col(PULL_DATE) >= start_date, F.pmod("quote_id", F.lit(5)) + 2
    ).otherwise(1)
    return quotes.withColumn(
        "quote_price", (F.col("quote_price") * factor).cast(schemas.PRICE_TYPE)
    )


def collect_by_key(df, *columns):
    return {row[:-1]: row[-1] for row in collect_sorted_rows(df, *columns)}


def test_fare_predictions_beat_route_mean_baseline(spark, sample_dir, training):
    routes = pd.read_parquet(
        f"{sample_dir}/quote_fact.parquet", columns=["quote_id", *ROUTE_KEYS]
    )
    results = predictions.predict_fares(spark, sample_dir).toPandas().merge(routes)
    results = results.merge(
        training.groupby(ROUTE_KEYS, as_index=False).log_price.mean()
    )
    actual = log(results.quote_price)
    assert (log(results.predicted_price) - actual).abs().mean() < 0.85 * (
        results.log_price - actual
    ).abs().mean()


def test_fare_predictions_cover_held_out_quotes_without_leakage(awkward_quotes):
    predicted, perturbed = (
        collect_by_key(
            fares.predict_fares(quotes, FARE_CUTOFF), "quote_id", "predicted_price"
        )
        for quotes in (awkward_quotes, raise_prices_from(awkward_quotes, FARE_CUTOFF))
    )
    held_out = awkward_quotes.where(
        (F.col(PULL_DATE) >= FARE_CUTOFF) & (F.col("quote_price") > 0)
    )
    assert list(predicted) == collect_sorted_rows(held_out, "quote_id")
    assert all(0 < price < np.inf for price in predicted.values())
    assert perturbed == pytest.approx(predicted)


def test_forecasts_beat_last_value_baseline(spark, sample_dir, training):
    last_lows = (
        training.groupby([*ROUTE_KEYS, PULL_DATE])
        .log_price.min()
        .groupby(ROUTE_KEYS)
        .last()
        .reset_index()
    )
    results = predictions.forecast_route_fares(spark, sample_dir).toPandas()
    assert len(results) == 7 * len(last_lows)
    results = results.dropna().merge(last_lows)
    actual = log(results.actual_low)
    assert root_mean_square(
        log(results.forecast_low) - actual
    ) < 0.9 * root_mean_square(results.log_price - actual)


def test_forecasts_do_not_leak_future_prices(awkward_quotes):
    forecast, perturbed = (
        collect_by_key(
            fares.forecast_lows(quotes, FARE_CUTOFF),
            *ROUTE_KEYS,
            "forecast_date",
            "forecast_low",
        )
        for quotes in (awkward_quotes, raise_prices_from(awkward_quotes, FARE_CUTOFF))
    )
    assert all(0 < low < np.inf for low in forecast.values())
    assert perturbed == pytest.approx(forecast)


def test_fare_models_train_on_single_old_quote(spark):
    quotes = table(
        spark,
        [make_quote("A-B", "1990-01-01", 80), make_quote("C-D", "2024-02-23", 5)],
        schemas.QUOTES,
    )
    assert collect_sorted_rows(
        fares.predict_fares(quotes, FARE_CUTOFF), "predicted_price"
    ) == [(pytest.approx(80),)]
    assert (
        collect_sorted_rows(fares.forecast_lows(quotes, FARE_CUTOFF), "forecast_low")
        == [(pytest.approx(80),)] * 7
    )


def test_price_drop_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    results = predictions.buy_or_wait(spark, sample_dir).toPandas()
    n_drops = results.fell.sum()
    auc = (results.p_fall.rank()[results.fell].mean() - (n_drops + 1) / 2) / (
        len(results) - n_drops
    )
    assert auc > 0.7
    assert results.p_fall.mean() == pytest.approx(results.fell.mean(), abs=0.03)


def test_price_drop_labels_use_next_seven_days_without_leakage(
    awkward_quotes, awkward_dir
):
    join_keys = ", ".join(schemas.ROUTE_WEEKEND_KEYS)
    labels_sql = f"""
        WITH quotes AS (FROM ({DATED_QUOTES}) WHERE quote_price > 0)
        SELECT {join_keys}, today.pull_date, min(today.quote_price) AS quote_price,
               min(later.quote_price) < min(today.quote_price) AS fell
        FROM quotes AS today JOIN quotes AS later USING ({join_keys})
        WHERE later.pull_date - today.pull_date BETWEEN 1 AND 7
            AND today.pull_date BETWEEN '2024-02-15' AND '2024-02-21'
        GROUP BY ALL
    """
    scored = fall_probabilities(awkward_quotes, PRICE_DROP_CUTOFF)
    assert_matches_sql(scored.drop("p_fall"), labels_sql, awkward_dir)

    perturbed = fall_probabilities(
        raise_prices_from(awkward_quotes, PRICE_DROP_CUTOFF + timedelta(1)),
        PRICE_DROP_CUTOFF,
    )
    probabilities, perturbed_probabilities = (
        collect_by_key(
            df.where(F.col("pull_date") == PRICE_DROP_CUTOFF),
            *schemas.ROUTE_WEEKEND_KEYS,
            "p_fall",
        )
        for df in (scored, perturbed)
    )
    assert probabilities and perturbed_probabilities == pytest.approx(probabilities)


def test_route_clusters_are_compact_and_non_empty(spark, sample_dir):
    routes = predictions.cluster_routes(spark, sample_dir).toPandas()
    points = routes[route_kinds.FEATURE_COLUMNS] / routes[
        route_kinds.FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = points.groupby(routes.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == routes.cluster_id).mean() > 0.97
    assert (
        distances[routes.index, routes.cluster_id].sum()
        < 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("prices", "n_kinds"),
    [(["33.33"], 1), (["33.33", "33.33"], 1), (["10", "10", "900"], 2)],
)
def test_clustering_handles_few_or_identical_routes(spark, prices, n_kinds):
    rows = [
        make_quote(f"A-B{n}", "2024-01-01", price)
        for n, price in enumerate(prices)
        for _ in range(3 + 4 * n)
    ]
    routes = route_kinds.cluster_routes(table(spark, rows, schemas.QUOTES)).collect()
    assert {route.sd_log_price for route in routes} == {0.0}
    assert len({route.cluster_id for route in routes}) == n_kinds


def test_flags_injected_mistake_fares_but_not_half_price_sales(spark, tmp_path):
    rng = random.Random(7)
    rows = []
    injected_ids = set()
    for route in range(40):
        base_price = rng.uniform(60, 600)
        sale_day = rng.randint(1, 27)
        for day in range(1, 28):
            error_factor = (
                0.1
                if (route, day) == (0, 27)
                else rng.choices([1, 0, 0.1, 20], [200, 1, 2, 1])[0]
            )
            price = (
                base_price
                * rng.uniform(0.85, 1.15)
                * (0.5 if 0 <= day - sale_day < 3 else 1)
                * error_factor
            )
            rows.append(make_quote(f"A-B{route}", f"2024-02-{day:02d}", round(price)))
            injected_ids |= {rows[-1]["quote_id"]} if error_factor != 1 else set()

    flagged = mistakes.score_mistakes(table(spark, rows, schemas.QUOTES)).where(
        "is_mistake"
    )
    assert {
        quote_id for (quote_id,) in collect_sorted_rows(flagged, "quote_id")
    } == injected_ids
    deals = predictions.vetted_deals(
        spark, write_tables(tmp_path, quote_fact=[tuple(row.values()) for row in rows])
    )
    assert deals.count() == 40
    assert 0.4 < deals.agg(F.max("deal_value")).first()[0] < 0.65


def score_reseller_by_hindsight(spark, data_dir):
    scored = mistakes.score_mistakes(
        read_table(spark, data_dir, "reseller_quotes"), PRICE_DROP_CUTOFF
    )
    return mistakes.with_check_labels(
        scored, read_table(spark, data_dir, "price_checks")
    )


@pytest.mark.parametrize(
    "score", [predictions.detect_reseller_mistakes, score_reseller_by_hindsight]
)
def test_mistake_models_beat_median_ratio_baseline_on_held_out_data(
    spark, data_root, score
):
    scored = score(spark, str(data_root / "sf0.1"))
    held_out = scored.where("held_out AND quote_price > 0").dropna().toPandas()
    ratio = held_out.quote_price.astype(float) / held_out.median_price.astype(float)

    def f1_score(flagged):
        return (
            2
            * (flagged & held_out.was_wrong).sum()
            / (flagged.sum() + held_out.was_wrong.sum())
        )

    assert f1_score(held_out.is_mistake) > f1_score(~ratio.between(0.25, 4)) + 0.15


def test_deal_is_lowest_route_fare_and_removed_only_if_all_its_quotes_are_flagged(
    spark,
):
    schema = f"""
        {schemas.DESTINATION} string, quote_price double, is_mistake boolean, was_wrong boolean, held_out boolean,
        {schemas.ORIGIN} string, {schemas.PULL_DATE} date, median_price double
    """
    quotes = [
        ("MILD", 60, True, True, True),
        ("MILD", 900, True, True, True),
        ("GROSS", 5, True, True, True),
        ("SALE", 24, False, False, True),
        ("TWICE", 25, True, True, True),
        ("TWICE", 25, False, None, True),
        ("UNCHECKED", 1, True, None, True),
        ("LEARNT", 1, True, True, False),
    ]
    scored = table(
        spark, [(*row, "A", PRICE_DROP_CUTOFF, 100) for row in quotes], schema
    )
    (metrics,) = mistakes.vetting_outcomes(scored).collect()
    assert (metrics.pull_date, metrics.n_deals, metrics.n_false, metrics.n_sound) == (
        PRICE_DROP_CUTOFF,
        5,
        3,
        1,
    )
    assert (metrics.n_false_removed, metrics.n_sound_removed) == (2, 0)
    assert (metrics.n_false_removed_by_rule, metrics.n_sound_removed_by_rule) == (1, 1)


def test_rating_predictions_beat_mean_baseline_by_more_than_bias_only_model(
    spark, sample_dir
):
    non_null_sql = f"FROM ({TYPED_RATINGS}) WHERE COLUMNS(*) IS NOT NULL"
    [(mean,)] = run_duckdb(
        f"""SELECT avg(rating) {non_null_sql} AND "timestamp" < '2024-01-01'""",
        sample_dir,
    )[1]
    results = predictions.predict_ratings(spark, sample_dir).toPandas()
    assert root_mean_square(
        results.predicted_rating - results.rating
    ) < 0.78 * root_mean_square(mean - results.rating)
