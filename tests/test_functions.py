"""Tests that compare column expressions with plain Python equivalents."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.functions import dates, documents, names, prices
from tests.support import parse_utc, table

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
price_strategy = st.decimals("-9999999999.99", "9999999999.99", places=2)


def evaluate(spark, expression, schema, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value for (value,) in table(spark, rows, schema).select(expression).collect()
    ]


def round_to_hundredths(value: Fraction) -> Decimal:
    return (
        Decimal(
            math.floor(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
        )
        / 100
    )


def test_first_friday_is_strictly_after_input_date(spark):
    days = [date(2021, 12, 24) + timedelta(days=n) for n in range(14)]
    expected = [
        next(
            day + timedelta(n)
            for n in range(1, 8)
            if (day + timedelta(n)).weekday() == 4
        )
        for day in days
    ]
    assert (
        evaluate(spark, dates.nth_friday("day", F.lit(1)), "day date", days) == expected
    )
    assert evaluate(spark, dates.nth_friday("day", F.lit(4)), "day date", days) == [
        d + timedelta(21) for d in expected
    ]
    assert evaluate(spark, dates.weekend_start("day"), "day date", days) == [
        d - timedelta(7) for d in expected
    ]


def test_weekend_number_relative_to_friday_pull_date(spark):
    trip_dates = [
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 7),
        date(2024, 3, 8),
        date(2024, 4, 1),
    ]
    assert evaluate(
        spark,
        dates.weekend_number(F.lit(date(2024, 3, 1)), "day"),
        "day date",
        trip_dates,
    ) == [-1, 0, 0, 1, 4]


def test_epoch_to_utc_date_ignores_session_time_zone(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    expected = {
        -62135596801: None,
        -62135596800: date(1, 1, 1),
        -1: date(1969, 12, 31),
        86399: date(1970, 1, 1),
        253402300799: date(9999, 12, 31),
        253402300800: None,
        2**63 - 1: None,
    }
    assert evaluate(
        spark, dates.utc_date(dates.from_epoch(F.col("s"))), "s bigint", expected
    ) == [*expected.values()]
    max_timestamp = [parse_utc("9999-12-31 23:59:59.999999")]
    assert evaluate(spark, dates.utc_date("at"), "at timestamp", max_timestamp) == [
        date(9999, 12, 31)
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.dates(), price_strategy), min_size=30))
def test_recency_key_orders_and_round_trips_dates_and_prices(spark, pairs):
    pairs = [
        *pairs,
        (date.min, Decimal("9999999999.99")),
        (date.max, Decimal("-9999999999.99")),
    ]
    key = prices.recency_key(F.col("day"), F.col("price"))
    parts = F.struct(
        key, prices.day_from_recency_key(key), prices.price_from_recency_key(key)
    )
    keyed_rows = evaluate(spark, parts, "day date, price decimal(12,2)", pairs)
    assert [row[1:] for row in sorted(keyed_rows)] == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1])
    )


@hypothesis_settings
@given(st.lists(st.dates(), min_size=30))
def test_date_keys_round_trip(spark, days):
    assert (
        evaluate(spark, dates.from_date_key(dates.to_date_key("day")), "day date", days)
        == days
    )


@hypothesis_settings
@given(st.lists(st.tuples(price_strategy, st.integers(1, 10**12)), min_size=30))
def test_mean_price_rounds_exactly(spark, cases):
    cases = [
        *cases,
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (Decimal("4999999999.99"), 10**12),
    ]
    expected = [round_to_hundredths(Fraction(total) / n) for total, n in cases]
    assert (
        evaluate(
            spark,
            prices.mean_price("total", "n"),
            "total decimal(22,2), n bigint",
            cases,
        )
        == expected
    )


@hypothesis_settings
@given(st.lists(price_strategy, min_size=1))
def test_prices_sum_exactly(spark, amounts):
    assert evaluate(
        spark, prices.sum_prices(F.col("price")), "price decimal(12,2)", amounts
    ) == [sum(amounts)]


def test_sum_prices_does_not_overflow_when_cents_exceed_bigint(spark):
    max_price = Decimal("9999999999.99")
    n = 20_000_000
    assert (
        spark.range(n).agg(prices.sum_prices(F.lit(max_price))).first()[0]
        == max_price * n
    )


def test_deal_value_rounds_half_away_from_zero(spark):
    cases = [
        (Decimal(average), Decimal(price))
        for average, price in [(8, 7), (8, 9), (8, 8), (0, 0), (3, 1)]
    ]
    score = prices.deal_value(F.col("a"), F.col("p")).cast("string")
    assert evaluate(spark, score, "a decimal(12,2), p decimal(12,2)", cases) == [
        "0.13",
        "-0.13",
        "0.00",
        None,
        "0.67",
    ]


def test_parses_response_paths(spark):
    leap_day = date(2024, 2, 29)
    expected = {
        "29-02-2024/bos_MIA_4.json": (leap_day, "bos", "MIA", 4),
        "29-02-2024/__1.json": (leap_day, "", "", 1),
        "29-02-2024/BOS_MIA_5.json": (leap_day, None, None, None),
        "29-02-2024/A_B_C_1.json": (leap_day, None, None, None),
        "29-02-2024/.json": (leap_day, None, None, None),
    }
    invalid_paths = [
        "29-02-2023/x.json",
        "29-02-1500/x.json",
        "01-01-0000/x.json",
        "29-02-2024/x.JSON",
        "",
        "x.json",
    ]
    invalid_paths += [
        "29-02-2024/x.json\n",
        "29-02-2024/old/x.json",
        "old/29-02-2024/x.json",
    ]
    expected |= dict.fromkeys(invalid_paths, (None, None, None, None))
    parts = F.struct(
        names.parse_pull_date(F.col("path")),
        *names.parse_request_key(F.col("path")).values(),
    )
    assert (
        dict(zip(expected, evaluate(spark, parts, "path string", expected))) == expected
    )


def test_parse_document_accepts_only_single_strict_json_document(spark):
    valid = [
        "{}",
        ' \r\n{"a": 1}\t',
        "[]",
        "null",
        "7",
        '"x"',
        '{"a": 1, "a": 2}',
        json.dumps({"a": "x" * 2_000_000}),
    ]
    # Synthetic documents, deliberately malformed.
    invalid = [
        "",
        " ",
        "{}{}",
        "{} {}",
        "{},{}",
        "{}]",
        "{},0]",
        "{} x",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "<p>",
        None,
    ]
    parsed = evaluate(
        spark,
        documents.parse_document(F.col("body")).isNotNull(),
        "body string",
        valid + invalid,
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("schema", "expected"),
    [
        ("string", ["12", None, None, None, None, None, None, None]),
        ("bigint", [None, 12, None, None, None, None, None, None]),
        ("decimal(12,2)", [None, 12, Decimal("1.01"), 100, None, None, None, None]),
        ("boolean", [None, None, None, None, True, None, None, None]),
        ("array<int>", [None, None, None, None, None, None, [1, None], None]),
        ("struct<a int>", [None, None, None, None, None, None, None, (1,)]),
    ],
)
def test_json_type_mismatch_returns_null(spark, schema, expected):
    bodies = [
        '"12"',
        "12",
        "1.005",
        "1e2",
        "true",
        "null",
        '[1, "2"]',
        '{"A": 2, "a": 1}',
    ]
    value = documents.value_at(documents.parse_document(F.col("body")), "$", schema)
    assert evaluate(spark, value, "body string", bodies) == expected
