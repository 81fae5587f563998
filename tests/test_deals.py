"""Tests for scoring and serving deals, with hand-calculated expected values."""

import io
import json
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from farehouse import schemas
from farehouse.operators import ad_hoc
from farehouse.operators.deals import compute_deals, deals_on_dates
from farehouse.plans import subscribers as subscriber_queries
from farehouse.plans.subscribers_sql import SUBSCRIBER_DIGEST
from tests.support import make_quote, collect_sorted_rows, run_duckdb, table

FARES = {
    ("BOS-MIA", "2021-03-03"): [28, 20, 20, 20],
    ("BOS-MIA", "2021-03-05"): [25, 25, 25, 25],
    ("BOS-BHB", "2021-03-03"): [76, 76, 76, 76],
    ("BOS-BHB", "2021-03-05"): [77, 77, 77, 77],
    ("BOS-TYS", "2021-03-03"): [81, 41, 45, 41],
    ("BOS-TYS", "2021-03-05"): [42, 45, 45, 42],
}
FRIDAY = date(2021, 3, 5)
SATURDAY = date(2021, 3, 6)


@pytest.fixture
def quotes(spark):
    return table(
        spark,
        [make_quote(*pull, price) for pull, fares in FARES.items() for price in fares],
        schemas.QUOTES,
    )


@pytest.fixture
def users(spark):
    home_airports = ["BOS", "BOS", "bos", "NYC", None]
    return table(
        spark,
        [(n, None, airport, None) for n, airport in enumerate(home_airports, 1)],
        schemas.SUBSCRIBERS,
    )


def summary(deals):
    columns = [
        "destination_airport_cd",
        "quote_price",
        "average_price",
        "deal_value",
        "min_price",
        "max_price",
    ]
    return [" ".join(map(str, row)) for row in collect_sorted_rows(deals, *columns)]


def test_excludes_quotes_pulled_on_run_date(quotes):
    assert summary(compute_deals(quotes, date(2021, 3, 3))) == []
    assert summary(compute_deals(quotes, FRIDAY)) == [
        "BHB 76.00 76.00 0.00 76.00 76.00",
        "MIA 20.00 22.00 0.09 20.00 28.00",
        "TYS 41.00 52.00 0.21 41.00 81.00",
    ]


def test_scores_lowest_fare_of_latest_pull_regardless_of_partitioning(quotes):
    assert summary(compute_deals(quotes.repartition(7), SATURDAY)) == [
        "BHB 77.00 76.50 -0.01 76.00 77.00",
        "MIA 25.00 23.50 -0.06 20.00 28.00",
        "TYS 42.00 47.75 0.12 41.00 81.00",
    ]


def test_score_uses_rounded_average(spark):
    low_price_quotes = table(
        spark,
        [make_quote("A-B", "2021-03-03", price) for price in ("0.01", "0.02")],
        schemas.QUOTES,
    )
    assert summary(compute_deals(low_price_quotes, FRIDAY)) == [
        "B 0.01 0.02 0.50 0.01 0.02"
    ]


def test_multi_date_run_matches_single_date_runs(quotes):
    days = [SATURDAY, date(2021, 3, 1), FRIDAY, date(2021, 3, 4)]
    expected = [
        row for day in days for row in collect_sorted_rows(compute_deals(quotes, day))
    ]
    assert sorted(collect_sorted_rows(deals_on_dates(quotes, days))) == sorted(expected)


def test_parameter_binding_prevents_sql_injection(spark, quotes):
    def query_deals(airport):
        return ad_hoc.run_sql(
            spark,
            ad_hoc.AIRPORT_DEALS_SQL,
            {"quote_fact": quotes},
            airport=airport,
            run_date=SATURDAY,
        )

    assert collect_sorted_rows(query_deals("BOS")) == collect_sorted_rows(
        compute_deals(quotes, SATURDAY)
    )
    assert collect_sorted_rows(query_deals("BOS' OR '1' = '1")) == []


@pytest.mark.parametrize("sample", [False, True])
def test_column_payloads_match_subscriber_digest(spark, awkward_dir, data_root, sample):
    data_dir = str(data_root / "sf0.01") if sample else awkward_dir
    columns, digest_rows = run_duckdb(SUBSCRIBER_DIGEST, data_dir)
    rows_by_user = defaultdict(list)
    for row in sorted(digest_rows, key=lambda row: (row[2], row[-1] or "")):
        rows_by_user[row[0]].append(
            dict(zip(columns, row)) | {"deal_date": 1709078400000}
        )

    encoded = subscriber_queries.column_layout_payloads(spark, data_dir).collect()
    assert [(len(encoded),)] == run_duckdb(
        "SELECT count(*) FROM subscribed_users", data_dir
    )[1]
    for user_id, n_rows, payload in encoded:
        expected = [
            (name, {str(n): row[name] for n, row in enumerate(rows_by_user[user_id])})
            for name in columns[3:]
        ]
        assert [*json.loads(payload, parse_float=Decimal).items()] == expected
        assert n_rows == len(rows_by_user[user_id])

    staged = subscriber_queries.stage_payloads(spark, data_dir)
    assert set(collect_sorted_rows(staged)) == {
        (f"deals/28-02-2024/deal_{row.user_id}.json", True, row.payload)
        for row in encoded
    }
