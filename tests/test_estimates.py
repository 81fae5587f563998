"""Tests for the accuracy guarantees of samples and sketches."""

import math
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from farehouse import schemas
from farehouse.operators import sampling, sketches
from farehouse.plans import estimates
from farehouse.sources.dataset import read_table
from tests.support import collect_sorted_rows, run_duckdb


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_stratified_sample_takes_exact_fraction_per_route(spark, data_dir):
    quotes = read_table(spark, data_dir, "quote_fact")
    sample = estimates.stratified_quote_sample(spark, data_dir)
    sampled_rows = sample.collect()
    all_rows = quotes.select(sample.columns[:-1]).collect()
    assert len({row[:-1] for row in sampled_rows} & set(all_rows)) == len(sampled_rows)
    route_counts = Counter(row[1:3] for row in all_rows)
    assert Counter(row[1:3] for row in sampled_rows) == {
        route: (n + 9) // 10 for route, n in route_counts.items()
    }
    assert all(
        row.weight == route_counts[row[1:3]] / ((route_counts[row[1:3]] + 9) // 10)
        for row in sampled_rows
    )

    cutoff = date(2024, 2, 10)
    error = sum(row.weight for row in sampled_rows if row[3] < cutoff) - sum(
        row[3] < cutoff for row in all_rows
    )
    assert abs(error) / len(all_rows) < 3 / math.sqrt(len(sampled_rows))


def test_stratified_sample_depends_on_seed_not_partitioning(
    spark, awkward_dir, request
):
    def collect_sample(quotes, seed):
        return collect_sorted_rows(
            sampling.stratified_sample(
                quotes, schemas.ROUTE_KEYS, "quote_id", seed=seed
            )
        )

    quotes = read_table(spark, awkward_dir, "quote_fact")
    baseline = collect_sample(quotes, 1)
    request.getfixturevalue("like_a_cluster")
    assert (
        baseline
        == collect_sample(quotes.repartition(5), 1)
        != collect_sample(quotes, 2)
    )


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    prices = defaultdict(list)
    quotes = read_table(spark, data_dir, "quote_fact")
    for origin, price in sorted(quotes.select(schemas.ORIGIN, "quote_price").collect()):
        prices[origin].append(price)
    estimated = estimates.approx_fare_percentiles(spark, data_dir).collect()
    assert {origin: n for origin, n, *_ in estimated} == {
        origin: len(fares) for origin, fares in prices.items()
    }
    for origin, n, *percentiles in estimated:
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            lower_rank = bisect_left(prices[origin], value)
            upper_rank = bisect_right(prices[origin], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * n
                and upper_rank >= (quantile - 0.01) * n
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(
        """
        SELECT coalesce(monday, 'all'), count(*), count(DISTINCT route), count(DISTINCT (route, date_departure_key))
        FROM (
            SELECT strftime(date_trunc('week', date_of_api_pull_key), '%Y-%m-%d') AS monday,
                   [origin_airport_cd, destination_airport_cd] AS route, date_departure_key
            FROM quote_fact
        )
        GROUP BY ROLLUP (monday)
        """,
        data_dir,
    )
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=3) for count in row[2:]))
        for row in exact
    ]
    assert (
        collect_sorted_rows(estimates.approx_distinct_routes(spark, data_dir))
        == expected
    )


def assert_frequent_values(rows, exact_counts):
    n = exact_counts.total()
    assert {value for value, count in exact_counts.items() if count >= 0.002 * n} <= {
        row[0] for row in rows
    }
    for value, estimate, n_total in rows:
        assert (
            exact_counts[value] >= 0.001 * n
            and abs(estimate - exact_counts[value]) <= 0.0004 * n
            and n_total == n
        )


def test_finds_most_rated_movies(spark, data_dir):
    counts = Counter(
        movie_id
        for (movie_id,) in read_table(spark, data_dir, "ratings")
        .select("movie_id")
        .collect()
        if movie_id
    )
    assert_frequent_values(
        estimates.approx_most_rated_movies(spark, data_dir).collect(), counts
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = F.when(F.col("id") % 3 == 0, F.floor(F.pow(1000, F.rand(1)))).otherwise(
        -F.col("id")
    )
    df = spark.range(300_000, numPartitions=6).select(value.alias("value"))
    counts = Counter(df.toArrow()["value"].to_pylist())
    assert_frequent_values(
        sketches.frequent_values(df, "value", 0.002).collect(), counts
    )
